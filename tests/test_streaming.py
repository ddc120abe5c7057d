"""Streaming jobs equal their batch counterparts, across micro-batches and restarts."""

import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from helpers import same_multiset
from parcelstar.operators import kpis
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.operators.staging import stage_deliveries
from parcelstar.plans.landing import delivery_log, land_delivery_batch, order_log, land_order_batch, quarantine_log
from parcelstar.session import new_run_dir
from parcelstar.sources.tables import TableStore, read_input
from parcelstar.streaming import jobs
from parcelstar.sources.logs import LandedLog
from parcelstar.streaming.state import (
    ORDER_CHANGES,
    compact_order_state,
    current_order_state,
    kpis_from_sum_table,
    order_state,
)


def local(path):
    """The local-disk form of a ``file:`` URI (tests run on one machine)."""
    return path[len("file:"):] if path.startswith("file:") else path


def split_by(df, col, folder, groups):
    """Write ``df`` as one Parquet file per value range of ``col``, in order, with rising mtimes."""
    folder = local(folder)
    os.makedirs(folder, exist_ok=True)
    scratch = tempfile.mkdtemp(prefix="split-")
    for i, (lo, hi) in enumerate(groups):
        out = os.path.join(scratch, f"g{i}")
        df.where((F.col(col) >= lo) & (F.col(col) < hi)).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(out, part), os.path.join(folder, f"part-{lo:06d}.parquet"))
        time.sleep(0.05)


def _no_id(df, id_col):
    return df.drop(id_col).collect()


def test_delivery_feed_stream_with_restart_equals_batch_landing(spark, sf001):
    root = new_run_dir(spark, "test-stream-feed")
    src = os.path.join(root, "incoming")
    feed = read_input(spark, sf001, "delivery_feed")
    base = [os.path.join(sf001, "raw_deliveries.parquet")]

    # The first run sees batches 0-11, one file per micro-batch, and stops when drained.
    split_by(feed, "batch_id", src, [(b, b + 1) for b in range(0, 12)])
    log = delivery_log(spark, base, f"{root}/stream")
    quarantine = quarantine_log(spark, f"{root}/stream", "d")
    jobs.stream_deliveries(spark, src, log, quarantine, f"{root}/ckpt",
                           max_files_per_trigger=1).awaitTermination()
    # Later batches arrive; the restarted query resumes from its checkpoint.
    split_by(feed, "batch_id", src, [(b, b + 1) for b in range(12, 24)])
    jobs.stream_deliveries(spark, src, log, quarantine, f"{root}/ckpt",
                           max_files_per_trigger=5).awaitTermination()
    streamed = log.read_batches()

    batch_log = delivery_log(spark, base, f"{root}/batch")
    batched = land_delivery_batch(feed, batch_log, quarantine_log(spark, f"{root}/batch", "d"))
    assert same_multiset(_no_id(streamed, "raw_delivery_id"), _no_id(batched, "raw_delivery_id"))
    ids = [r.raw_delivery_id for r in streamed.collect()]
    assert len(ids) == len(set(ids))


def test_order_feed_stream_lands_a_replayed_batch_once(spark, sf001):
    root = new_run_dir(spark, "test-stream-orders")
    src = os.path.join(root, "incoming")
    feed = read_input(spark, sf001, "order_feed")
    split_by(feed, "batch_id", src, [(b, b + 4) for b in range(0, 24, 4)])
    base = [os.path.join(sf001, "raw_orders.parquet")]
    log = order_log(spark, base, f"{root}/stream")
    jobs.stream_orders(spark, src, log, quarantine_log(spark, f"{root}/stream", "o"), f"{root}/ckpt",
                       max_files_per_trigger=1).awaitTermination()
    batched = land_order_batch(feed, order_log(spark, base, f"{root}/batch"),
                               quarantine_log(spark, f"{root}/batch", "o"))
    assert same_multiset(_no_id(log.read_batches(), "raw_order_id"), _no_id(batched, "raw_order_id"))


def test_hub_kpi_stream_equals_batch_kpis(spark, sf001):
    root = new_run_dir(spark, "test-stream-kpi")
    raw = read_input(spark, sf001, "raw_deliveries")
    src = os.path.join(root, "raw")
    split_by(raw, "raw_delivery_id", src, [(lo, lo + 2500) for lo in range(0, 10000, 2500)])
    store = TableStore(spark, root)
    jobs.stream_kpi_sums(spark, src, store, "hub_sums", "hub_id", f"{root}/ckpt").awaitTermination()
    streamed = kpis_from_sum_table(store.read("hub_sums"), ["hub_id"]).collect()
    batch = kpis.kpi_table(delivery_metrics(stage_deliveries(raw)), ["hub_id"]).collect()
    assert same_multiset(streamed, batch)


def test_order_state_stream_equals_batch_staging(spark, sf001):
    from parcelstar.operators.staging import stage_orders

    root = new_run_dir(spark, "test-stream-state")
    raw = read_input(spark, sf001, "raw_orders")
    src = os.path.join(root, "raw")
    # Files are written newest ids first, so later files carry older events.
    split_by(raw, "raw_order_id", src, [(lo, lo + 1500) for lo in range(6000, -1, -1500)])
    # One file per trigger, newest events first, so later triggers carry older events.
    changes = LandedLog(spark, ORDER_CHANGES, [], f"{root}/changes")
    jobs.stream_order_state(spark, src, changes, f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    assert len(changes.written_by(f"{root}/ckpt").batches()) == 5
    got = current_order_state(changes.read_batches()).drop("_raw_order_id").collect()
    assert same_multiset(got, stage_orders(raw).collect())


def test_order_state_compaction_equals_the_changelog(spark, sf001):
    from parcelstar.operators.staging import stage_orders

    root = new_run_dir(spark, "test-stream-compaction")
    raw = read_input(spark, sf001, "raw_orders")
    src = os.path.join(root, "raw")
    changes = LandedLog(spark, ORDER_CHANGES, [], f"{root}/changes")
    store = TableStore(spark, root)
    split_by(raw, "raw_order_id", src, [(lo, lo + 1500) for lo in range(6000, 2999, -1500)])
    jobs.stream_order_state(spark, src, changes, f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    compact_order_state(changes, store)
    # Older events arrive after the compaction; the snapshot plus newer changes stay exact.
    split_by(raw, "raw_order_id", src, [(lo, lo + 1500) for lo in range(1500, -1, -1500)])
    jobs.stream_order_state(spark, src, changes, f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    want = stage_orders(raw).collect()
    assert same_multiset(order_state(changes, store).drop("_raw_order_id").collect(), want)
    snapshot = compact_order_state(changes, store)
    assert same_multiset(snapshot.drop("_raw_order_id", "_upto").collect(), want)
    assert compact_order_state(changes, store).count() == snapshot.count()


def test_two_order_state_streams_share_a_changelog(spark, sf001):
    from parcelstar.operators.staging import stage_orders

    root = new_run_dir(spark, "test-two-streams")
    raw = read_input(spark, sf001, "raw_orders")
    changes, store = LandedLog(spark, ORDER_CHANGES, [], f"{root}/changes"), TableStore(spark, root)
    for name, part in (("a", "raw_order_id < 3000"), ("b", "raw_order_id >= 3000")):
        raw.where(part).coalesce(1).write.parquet(f"{root}/{name}")
        jobs.stream_order_state(spark, f"{root}/{name}", changes, f"{root}/ckpt-{name}").awaitTermination()
        snapshot = compact_order_state(changes, store)
    assert same_multiset(snapshot.drop("_raw_order_id", "_upto").collect(), stage_orders(raw).collect())


def test_fact_stream_with_restart_keys_every_row_by_the_final_dimensions(spark, sf001):
    from parcelstar.operators.staging import stage_deliveries
    from parcelstar.schemas import FACT_DELIVERY

    root = new_run_dir(spark, "test-stream-fact")
    raw = read_input(spark, sf001, "raw_deliveries")
    src = os.path.join(root, "raw")
    seed_hubs, seed_couriers = read_input(spark, sf001, "dim_hub"), read_input(spark, sf001, "dim_courier")
    store = TableStore(spark, root)
    facts = LandedLog(spark, FACT_DELIVERY, [], f"{root}/facts")
    # Two runs over one checkpoint: the second sees only the files added after the first stopped.
    split_by(raw, "raw_delivery_id", src, [(lo, lo + 2000) for lo in range(0, 4000, 2000)])
    jobs.stream_facts(spark, src, store, facts, seed_hubs, seed_couriers, f"{root}/ckpt",
                      max_files_per_trigger=1).awaitTermination()
    split_by(raw, "raw_delivery_id", src, [(lo, lo + 2000) for lo in range(4000, 10000, 2000)])
    jobs.stream_facts(spark, src, store, facts, seed_hubs, seed_couriers, f"{root}/ckpt",
                      max_files_per_trigger=1).awaitTermination()

    stg = stage_deliveries(raw)
    hubs, couriers = store.read("dim_hub"), store.read("dim_courier")
    got = facts.read_batches()
    assert got.count() == stg.count() and got.select("fact_id").distinct().count() == stg.count()
    joined = (got.join(stg.select(F.col("raw_delivery_id").alias("fact_id"), "hub_id", "courier_id"), "fact_id")
              .join(hubs.select("hub_id", F.col("hub_key").alias("want_hub")), "hub_id", "left")
              .join(couriers.select("courier_id", F.col("courier_key").alias("want_courier")), "courier_id", "left"))
    assert joined.where(~F.col("hub_key").eqNullSafe(F.col("want_hub"))).count() == 0
    assert joined.where(~F.col("courier_key").eqNullSafe(F.col("want_courier"))).count() == 0
    assert hubs.select("hub_key").distinct().count() == hubs.count()
    kept = seed_hubs.join(hubs, ["hub_key", "hub_id"], "left_anti").count()
    assert kept == 0  # every seeded hub keeps its key


def test_daily_kpi_stream_with_restart_equals_batch(spark, sf001):
    root = new_run_dir(spark, "test-stream-daily")
    raw = read_input(spark, sf001, "raw_deliveries")
    src = os.path.join(root, "raw")
    store = TableStore(spark, root)
    day = F.to_date("promised_drop_utc").alias("full_date")
    split_by(raw, "raw_delivery_id", src, [(0, 5000)])
    jobs.stream_kpi_sums(spark, src, store, "day_sums", day, f"{root}/ckpt").awaitTermination()
    split_by(raw, "raw_delivery_id", src, [(5000, 10000)])
    jobs.stream_kpi_sums(spark, src, store, "day_sums", day, f"{root}/ckpt").awaitTermination()
    streamed = kpis_from_sum_table(store.read("day_sums").where(F.col("full_date").isNotNull()), ["full_date"])
    metrics = delivery_metrics(stage_deliveries(raw)).where(F.col("promised_drop_utc").isNotNull())
    batch = kpis.kpi_table(metrics.withColumn("full_date", F.to_date("promised_drop_utc")), ["full_date"])
    assert same_multiset(streamed.collect(), batch.collect())


def test_order_stream_drops_exact_repeats_only(spark, sf001):
    root = new_run_dir(spark, "test-stream-repeats")
    src = os.path.join(root, "incoming")
    feed = read_input(spark, sf001, "order_feed").where(F.col("batch_id") == 3)
    log = order_log(spark, [], f"{root}/stream")
    quarantine = quarantine_log(spark, f"{root}/stream", "o")
    split_by(feed, "batch_id", src, [(3, 4)])
    jobs.stream_orders(spark, src, log, quarantine, f"{root}/ckpt").awaitTermination()
    first = log.read_batches().count()
    assert first > 0
    # A later file repeats batch 3 row for row, and also sends it again under another batch
    # number: the exact repeats are dropped, the renumbered rows are new rows and land.
    renumbered = feed.withColumn("batch_id", F.lit(99).cast("bigint"))
    split_by(feed.unionByName(renumbered), "batch_id", src, [(0, 100)])
    jobs.stream_orders(spark, src, log, quarantine, f"{root}/ckpt").awaitTermination()
    assert log.read_batches().count() == 2 * first


def test_a_replayed_batch_from_another_run_replaces_it_without_deleting_it(spark, sf001):
    root = new_run_dir(spark, "test-replay")
    feed = read_input(spark, sf001, "delivery_feed")
    base = [os.path.join(sf001, "raw_deliveries.parquet")]
    first_run = delivery_log(spark, base, f"{root}/log")
    land_delivery_batch(feed, first_run, quarantine_log(spark, f"{root}/log", "d"), batch=0)
    landed = sorted(tuple(r) for r in first_run.read_batches().collect())
    # A later run (a new log object over the same folder) lands batch 0 again.
    second_run = delivery_log(spark, base, f"{root}/log")
    land_delivery_batch(feed, second_run, quarantine_log(spark, f"{root}/log", "d"), batch=0)
    assert sorted(tuple(r) for r in second_run.read_batches().collect()) == landed
    assert sorted(tuple(r) for r in first_run.read_batches().collect()) == landed
    attempts = os.listdir(os.path.join(local(root), "log", "raw_deliveries", "batch=0"))
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2  # the first run's files stay
