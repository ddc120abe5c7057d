"""Structured Streaming jobs over the feeds and the landed logs.

Sources are folders (or files) of Parquet read with their declared schema;
each query keeps its progress in a checkpoint folder, so it resumes after a
stop where it left off. No query uses a watermark: late events are always
accepted and old days keep updating.

Exactly-once landing comes from writing each micro-batch to its own batch
folder (``foreachBatch`` with the epoch id): a replayed epoch rewrites the
same folder, and is checked against every other batch, never against
itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelstar.functions.measures import kpi_sums, reported_cost
from parcelstar.operators.dimensions import distinct_keys, load_dim_courier, load_dim_hub
from parcelstar.operators.facts import build_fact
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.operators.staging import ORDER_STATE_COLUMNS, stage_deliveries, valid_only
from parcelstar.plans.landing import (
    delivery_log,
    land_delivery_batch,
    land_order_batch,
    order_log,
    quarantine_log,
    seen_feed_log,
)
from parcelstar.schemas import DELIVERY_FEED, FACT_DELIVERY, ORDER_FEED, RAW_DELIVERIES, RAW_ORDERS
from parcelstar.session import load_time, new_run_dir
from parcelstar.sources.logs import LandedLog
from parcelstar.sources.tables import TableStore, is_file, read_input
from parcelstar.plans.reports import KPI_SQL_COLUMNS
from parcelstar.streaming.state import (
    ORDER_CHANGES,
    compact_order_state,
    kpis_from_sum_table,
    latest_per_order,
    order_state,
)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files under ``path``, oldest files first.

    ``path`` may also name one file: its folder is watched, restricted to
    files of that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_query(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ------------------------------------------------------------------ landing


def stream_deliveries(spark: SparkSession, feed_path: str, log: LandedLog, quarantine: LandedLog,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Land delivery events continuously; the event key holds across batches and restarts."""
    log, quarantine = log.written_by(checkpoint), quarantine.written_by(checkpoint)

    def land(batch: DataFrame, epoch: int) -> None:
        land_delivery_batch(batch, log, quarantine, batch=epoch)

    stream = file_stream(spark, feed_path, DELIVERY_FEED, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(land), checkpoint, available_now, interval)


def stream_orders(spark: SparkSession, feed_path: str, log: LandedLog, quarantine: LandedLog,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True, interval: str = "1 minute",
                  seen: LandedLog | None = None) -> StreamingQuery:
    """Land order events continuously; a batch delivered twice lands once.

    ``seen`` remembers the feed rows taken in (by default beside ``log``), so
    a row equal in every column to an earlier one is dropped in any batch.
    """
    seen = (seen or seen_feed_log(spark, log.root)).written_by(checkpoint)
    log, quarantine = log.written_by(checkpoint), quarantine.written_by(checkpoint)

    def land(batch: DataFrame, epoch: int) -> None:
        land_order_batch(batch, log, quarantine, batch=epoch, seen=seen)

    stream = file_stream(spark, feed_path, ORDER_FEED, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(land), checkpoint, available_now, interval)


# ------------------------------------------------------------ warehouse


def stream_staging(spark: SparkSession, raw_path: str, out_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   interval: str = "1 minute") -> StreamingQuery:
    """Append valid delivery events to the staging folder (exactly-once file sink)."""
    staged = stage_deliveries(file_stream(spark, raw_path, RAW_DELIVERIES, max_files_per_trigger))
    writer = staged.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


def stream_kpi_sums(spark: SparkSession, raw_path: str, store: TableStore, table: str,
                    group_col, checkpoint: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep per-group KPI sums current in ``store``; rates are computed on read.

    The streaming aggregate's state holds one row of sums per group, and
    every trigger publishes the whole (small) table as a new version; give
    the store a ``keep_versions`` so a long-running stream does not pile
    them up.
    """
    metrics = delivery_metrics(stage_deliveries(
        file_stream(spark, raw_path, RAW_DELIVERIES, max_files_per_trigger)))
    sums = metrics.groupBy(group_col).agg(*kpi_sums())

    def publish(batch: DataFrame, epoch: int) -> None:
        store.write(batch, table)

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish)
    return start_query(writer, checkpoint, available_now, interval)


def stream_facts(spark: SparkSession, raw_path: str, store: TableStore, facts: LandedLog,
                 seed_hubs: DataFrame, seed_couriers: DataFrame, checkpoint: str,
                 now: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Per batch: add new hubs and couriers to the dimensions, then append its facts.

    A dimension is stored anew only when a batch brings ids that it lacks.
    """
    facts = facts.written_by(checkpoint)

    def grown(stg: DataFrame, name: str, id_col: str, seed: DataFrame, grow, stamp: dt.datetime) -> DataFrame:
        known = store.exists(name)
        current = store.read(name, seed.schema) if known else seed
        if known and distinct_keys(stg, id_col).join(current, id_col, "left_anti").isEmpty():
            return current
        return store.write(grow(stg, current, stamp), name)

    def load(batch: DataFrame, epoch: int) -> None:
        stamp = now or load_time()
        stg = stage_deliveries(batch).persist()
        hubs = grown(stg, "dim_hub", "hub_id", seed_hubs, load_dim_hub, stamp)
        couriers = grown(stg, "dim_courier", "courier_id", seed_couriers, load_dim_courier, stamp)
        facts.write_batch(build_fact(stg, hubs, couriers, stamp), epoch)
        stg.unpersist()

    stream = file_stream(spark, raw_path, RAW_DELIVERIES, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(load), checkpoint, available_now, interval)


def stream_order_state(spark: SparkSession, raw_path: str, changes: LandedLog, checkpoint: str,
                       store: TableStore | None = None, fold_every: int = 1, max_files_per_trigger: int | None = None, available_now: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep each order's latest state current; late, older events never replace newer state.

    Each trigger appends the latest of its own events per order to
    ``changes`` as one batch, so the stream keeps no state and a trigger costs
    what its events cost. With a ``store``, every ``fold_every``-th batch also
    folds the changes into its ``stg_orders``, which costs what that table
    costs; :func:`order_state` adds the changes that are newer than the table.
    """
    changes = changes.written_by(checkpoint)

    def record(batch: DataFrame, epoch: int) -> None:
        changes.write_batch(latest_per_order(valid_only(batch)), epoch)
        if store is not None and (epoch + 1) % fold_every == 0:
            compact_order_state(changes, store)

    stream = file_stream(spark, raw_path, RAW_ORDERS, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(record), checkpoint, available_now, interval)


# ------------------------------------------- jobs over a folder of inputs


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_delivery_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery feed into the delivery log until drained; the rows it appended."""
    root = new_run_dir(spark, "stream-deliveries")
    log = delivery_log(spark, [_input_path(data_dir, "raw_deliveries")], root)
    stream_deliveries(spark, _input_path(data_dir, "delivery_feed"), log,
                      quarantine_log(spark, root, "deliveries"), f"{root}/_checkpoint").awaitTermination()
    return log.read_batches()


def stream_order_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into the order log until drained; the rows it appended."""
    root = new_run_dir(spark, "stream-orders")
    log = order_log(spark, [_input_path(data_dir, "raw_orders")], root)
    stream_orders(spark, _input_path(data_dir, "order_feed"), log,
                  quarantine_log(spark, root, "orders"), f"{root}/_checkpoint").awaitTermination()
    return log.read_batches()


def stream_stage_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-staging")
    out = f"{root}/stg_deliveries"
    stream_staging(spark, _input_path(data_dir, "raw_deliveries"), out, f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(out)


def stream_kpi_by_hub_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-kpi-hub")
    store = TableStore(spark, root, keep_versions=2)
    stream_kpi_sums(spark, _input_path(data_dir, "raw_deliveries"), store, "hub_sums", "hub_id",
                    f"{root}/_checkpoint").awaitTermination()
    kpis = kpis_from_sum_table(store.read("hub_sums"), ["hub_id"])
    return kpis.select("hub_id", "total_deliveries", "on_time_rate_pct",
                       F.col("avg_delivery_cost").alias("avg_cost"),
                       F.col("avg_delay_minutes").alias("avg_delay"))


def stream_kpi_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-kpi-daily")
    store = TableStore(spark, root, keep_versions=2)
    day = F.to_date("promised_drop_utc").alias("full_date")
    stream_kpi_sums(spark, _input_path(data_dir, "raw_deliveries"), store, "day_sums", day,
                    f"{root}/_checkpoint").awaitTermination()
    return kpis_from_sum_table(store.read("day_sums").where(F.col("full_date").isNotNull()),
                               ["full_date"])


def stream_fact_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-fact")
    store = TableStore(spark, root, keep_versions=2)
    facts = LandedLog(spark, FACT_DELIVERY, [], f"{root}/fact_delivery")
    stream_facts(spark, _input_path(data_dir, "raw_deliveries"), store, facts,
                 read_input(spark, data_dir, "dim_hub"), read_input(spark, data_dir, "dim_courier"),
                 f"{root}/_checkpoint").awaitTermination()
    return reported_cost(facts.read_batches())


def stream_stage_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log into the stored ``stg_orders`` until drained; its orders."""
    root = new_run_dir(spark, "stream-orders-state")
    changes, store = LandedLog(spark, ORDER_CHANGES, [], f"{root}/stg_orders_changes"), TableStore(spark, root, keep_versions=2)
    stream_order_state(spark, _input_path(data_dir, "raw_orders"), changes,
                       f"{root}/_checkpoint", store).awaitTermination()
    return order_state(changes, store).select("order_id", "latest_event_ts", *ORDER_STATE_COLUMNS)


# DuckDB statement of the expected result of the drained daily KPI stream: KPIs per promised UTC
# day over every valid event with a promise (no calendar involved).
KPI_BY_PROMISED_DAY_SQL = """
WITH metrics AS (
    SELECT CAST(promised_drop_utc AS DATE) AS full_date,
        CAST(date_sub('minute', promised_drop_utc, actual_drop_utc) AS INTEGER) AS delay_minutes,
        CASE WHEN actual_drop_utc <= promised_drop_utc THEN 1 ELSE 0 END AS is_on_time,
        CAST(COALESCE(base_cost, 0) + COALESCE(fuel_surcharge, 0) + COALESCE(other_cost, 0)
             AS DECIMAL(12,2)) AS total_cost
    FROM raw_deliveries WHERE is_valid = 1 AND promised_drop_utc IS NOT NULL
)
SELECT full_date, """ + KPI_SQL_COLUMNS + """ FROM metrics GROUP BY full_date"""
