"""Jobs whose rows carry load-time stamps: compared without the stamps (and fact ids)."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import deliveries, delivery, ts
from helpers import duck, same_multiset
from parcelstar.operators.facts import build_fact
from parcelstar.operators.staging import stage_deliveries
from parcelstar.plans import reports

NEW_KEYS = """
SELECT {key}, {id}, {name}, is_active FROM {dim}
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {dim}) + row_number() OVER (ORDER BY {id}), {id}, NULL, 1
FROM (SELECT DISTINCT {id} FROM raw_deliveries WHERE is_valid = 1 AND {id} IS NOT NULL
      AND {id} NOT IN (SELECT {id} FROM {dim}))"""

HUBS = NEW_KEYS.format(key="hub_key", id="hub_id", name="hub_name", dim="dim_hub")
COURIERS = NEW_KEYS.format(key="courier_key", id="courier_id", name="courier_name", dim="dim_courier")

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_hub_dimension(spark, folder):
    got = reports.dim_hub_job(spark, folder)
    assert same_multiset(got.drop("created_at").collect(), duck(folder).execute(HUBS).fetchall())
    known = {r[0] for r in duck(folder).execute("SELECT hub_id FROM dim_hub").fetchall()}
    stamps = {r.created_at for r in got.collect() if r.hub_id not in known}
    assert len(stamps) == 1  # every row of one load carries the same load time


def test_courier_dimension(spark, folder):
    got = reports.dim_courier_job(spark, folder).drop("created_at").collect()
    assert same_multiset(got, duck(folder).execute(COURIERS).fetchall())


def test_fact_table(spark, folder):
    fact = reports.fact_delivery_job(spark, folder)
    events = duck(folder).execute("SELECT count(*) FROM raw_deliveries WHERE is_valid = 1").fetchone()[0]
    assert fact.count() == fact.select("fact_id").distinct().count() == events


def test_fact_rows_of_known_unknown_and_missing_ids(spark):
    # Made-up events: on time with a missing cost part, 95 s late without a courier, and never dropped at a hub unknown so far.
    rows = [
        delivery(11, "DEL_11", "bike-7", "north", "delivered", ts(28, 23, 50), ts(28, 23, 50), (5, None, "0.25")),
        delivery(12, "DEL_12", None, "north", "returned", ts(29, 8, 0), ts(29, 8, 1, 35), (2, 1, 1)),
        delivery(13, "DEL_13", "bike-7", "pier", "assigned", None, None, (None, None, None)),
    ]
    hubs = spark.createDataFrame([("north", 40)], "hub_id string, hub_key bigint")
    couriers = spark.createDataFrame([("bike-7", 9)], "courier_id string, courier_key bigint")
    now = dt.datetime(2025, 1, 1)
    fact = build_fact(stage_deliveries(deliveries(spark, rows)), hubs, couriers, now, fact_id_base=100)
    columns = ["fact_id", "hub_key", "courier_key", "date_key", "delay_minutes", "is_on_time", "total_cost"]
    assert sorted(tuple(r) for r in fact.select(columns).collect()) == [
        (111, 40, 9, 20241228, 0, 1, Decimal("5.25")),
        (112, 40, None, 20241229, 1, 0, Decimal("4.00")),
        (113, None, 9, None, None, 0, Decimal("0.00")),
    ]
    assert build_fact(stage_deliveries(deliveries(spark, rows)), None, couriers, now).where("hub_key IS NOT NULL").isEmpty()
