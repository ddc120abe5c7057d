"""Approximate reports, sampling and CSV export, checked against brute force and round trips."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import duck, same_multiset
from parcelstar.operators.monitoring import sample_rows
from parcelstar.plans import reports
from parcelstar.session import new_run_dir
from parcelstar.sources.export import export_csv
from parcelstar.sources.tables import read_input

DELAYS = """
SELECT hub_id, CAST(date_sub('minute', promised_drop_utc, actual_drop_utc) AS INTEGER) AS delay
FROM raw_deliveries
WHERE is_valid = 1 AND promised_drop_utc IS NOT NULL AND actual_drop_utc IS NOT NULL"""

DISTINCT_PER_DAY = """
SELECT CAST(promised_drop_utc AS DATE) AS full_date, count(DISTINCT delivery_id) AS deliveries,
       count(*) AS events
FROM raw_deliveries WHERE is_valid = 1 AND promised_drop_utc IS NOT NULL GROUP BY 1"""


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_delay_quantiles_are_within_one_percent_of_rank(spark, folder):
    delays = duck(folder).execute(DELAYS).df()
    got = {r.hub_id: r for r in reports.delay_quantiles_by_hub_job(spark, folder).collect()}
    groups = {None if isinstance(k, float) and math.isnan(k) else k: g["delay"].sort_values().tolist()
              for k, g in delays.groupby("hub_id", dropna=False)}
    assert set(got) == set(groups)
    for hub, values in groups.items():
        n = len(values)
        assert got[hub].delays_counted == n
        for q, v in ((0.5, got[hub].p50_delay), (0.9, got[hub].p90_delay)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_deliveries_per_day_are_close_and_exact_when_small(spark, folder):
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(DISTINCT_PER_DAY).fetchall()}
    got = {r.full_date: (r.deliveries, r.events) for r in
           reports.distinct_deliveries_by_day_approx_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (n, events) in exact.items():
        assert got[day][1] == events
        assert got[day][0] == n if n < 100 else abs(got[day][0] - n) <= 0.05 * n


def test_sample_is_distinct_repeatable_and_seeded(spark, sf001):
    raw = read_input(spark, sf001, "raw_orders")
    a = [tuple(r) for r in sample_rows(raw, "raw_order_id", 5, 7, ["raw_order_id", "order_id"]).collect()]
    b = [tuple(r) for r in sample_rows(raw.repartition(5), "raw_order_id", 5, 7,
                                       ["raw_order_id", "order_id"]).collect()]
    c = [tuple(r) for r in sample_rows(raw, "raw_order_id", 5, 8, ["raw_order_id", "order_id"]).collect()]
    assert len(a) == 5 and len({x[0] for x in a}) == 5
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert raw.where(F.col("raw_order_id").isin([x[0] for x in a])).count() == 5
    assert sample_rows(raw.limit(3), "raw_order_id", 5, 7, ["raw_order_id"]).count() == 3


def test_sample_draws_every_row_about_equally(spark):
    ids = spark.range(0, 200).withColumnRenamed("id", "raw_order_id")
    hits = pd.Series(0, index=range(200))
    for seed in range(100):
        for r in sample_rows(ids, "raw_order_id", 15, seed, ["raw_order_id"]).collect():
            hits[r.raw_order_id] += 1
    # 1500 draws over 200 rows: each row expects 7.5. Under uniform draws the chi-square
    # statistic has mean 199 and standard deviation about 20.
    chi2 = float(((hits - 7.5) ** 2 / 7.5).sum())
    assert chi2 < 199 + 4 * 20 and hits.max() <= 25


def test_csv_export_reads_back_equal(spark, sf001):
    view = reports.kpi_daily_by_hub_job(spark, sf001)
    folder = new_run_dir(spark, "test-csv")
    written = export_csv(view, folder)
    back = spark.read.option("header", True).schema(view.schema).csv(folder)
    assert written == view.count()
    assert same_multiset(back.collect(), view.collect())
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    text = "".join(open(os.path.join(local, f)).read() for f in os.listdir(local) if f.endswith(".csv"))
    assert "E-" not in text and "E+" not in text and text.startswith("full_date,hub_id,")
