"""Landed rows stay when another writer lands; sums, JSON and CSV keep odd values whole."""

import csv
import glob
import os
from decimal import Decimal

from builders import deliveries
from pyspark.sql import functions as F

from parcelstar.functions.checks import is_valid_json
from parcelstar.operators.kpis import kpi_overall
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.plans.landing import delivery_log, land_delivery_batch, quarantine_log
from parcelstar.session import new_run_dir
from parcelstar.sources.export import export_csv
from parcelstar.sources.tables import read_input
from parcelstar.streaming import jobs


def test_a_stream_keeps_what_others_landed_on_the_same_log(spark, sf001):
    root = new_run_dir(spark, "test-writers")
    feed = read_input(spark, sf001, "delivery_feed")
    log, quarantine = delivery_log(spark, [], root), quarantine_log(spark, root, "d")
    land_delivery_batch(feed.where("batch_id < 4"), log, quarantine)
    first = {r[0] for r in log.read().select("delivery_id").collect()}
    for name, rows in (("a", feed.where("batch_id between 4 and 8")), ("b", feed.where("batch_id > 8"))):
        rows.write.parquet(f"{root}/in-{name}")
        before = log.read().count()
        jobs.stream_deliveries(spark, f"{root}/in-{name}", log, quarantine, f"{root}/checkpoint-{name}").awaitTermination()
        assert log.read().count() > before
    landed = log.read()
    assert first <= {r[0] for r in landed.select("delivery_id").collect()}
    assert landed.count() == landed.select("raw_delivery_id").distinct().count()
    assert landed.count() == landed.select("delivery_id", "event_ts_utc", "event_type").distinct().count()


def test_costs_that_fit_alone_but_not_together_are_counted(spark):
    money = lambda x: F.lit(Decimal(x)).cast("decimal(12,2)")
    rows = deliveries(spark).limit(1).withColumns(
        {"base_cost": money("9999999999.99"), "fuel_surcharge": money("1.00"), "other_cost": money("0.00"), "is_valid": F.lit(1)})
    metrics = delivery_metrics(rows)
    assert metrics.first()["total_cost"] == Decimal("10000000000.99")
    assert kpi_overall(metrics).first()["avg_delivery_cost"] == 10000000000.99


def test_text_after_a_value_is_not_json(spark):
    # Made-up payloads: the second closes the array that the check wraps around it.
    texts = ['{"a": 1}', '1,"\\u0000end-of-payload"] junk', "[1, 2]", "{'a': 1}", '"x" y', "3"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", is_valid_json(F.col("t")).alias("ok"))
    assert [r["ok"] for r in got.orderBy("i").collect()] == [True, False, True, False, False, True]


def test_exported_text_reads_back_through_a_standard_reader(spark):
    ids = ['a"b', "c,d", "e\\f", ' g\\"h ', 'i""']
    path = new_run_dir(spark, "test-csv")
    assert export_csv(spark.createDataFrame([(x,) for x in ids], "hub_id string").coalesce(1), path) == len(ids)
    with open(glob.glob(os.path.join(path.removeprefix("file:"), "part-*.csv"))[0], newline="") as f:
        assert [r["hub_id"] for r in csv.DictReader(f)] == ids
