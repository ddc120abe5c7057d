"""Landing feeds into the event logs, with rejected rows quarantined.

One landing is one numbered batch of the target log. Accepted rows and
quarantined rows are both written per batch, so running the same batch
again (after a failure or a stream restart) replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from parcelstar.operators.ingest import Landing, land_deliveries, land_orders, row_digest
from parcelstar.schemas import RAW_DELIVERIES, RAW_ORDERS
from parcelstar.sources.logs import LandedLog

QUARANTINE = StructType([
    StructField("feed", StringType()), StructField("batch_id", LongType()),
    StructField("arrival_ts", TimestampNTZType()), StructField("order_id", StringType()),
    StructField("delivery_id", StringType()), StructField("reason", StringType()),
    StructField("row_json", StringType()),
])
SEEN_ROWS = StructType([StructField("row_digest", StringType()), StructField("event_ts_utc", TimestampNTZType())])

EVENT_MONTH = "event_month"


def event_month() -> Column:
    """First day of the UTC month of ``event_ts_utc``: the layout of landed delivery batches."""
    return F.trunc(F.to_date("event_ts_utc"), "month")


def delivery_log(spark: SparkSession, base_paths: list[str], root: str) -> LandedLog:
    """The delivery log, its landed batches laid out by the month of the event time.

    The event key includes the event time, so a key check only needs the
    history folders of the months in the feed. Months rather than days keep a
    micro-batch of late events to a few folders and files.
    """
    layout = (EVENT_MONTH, event_month(), DateType())
    return LandedLog(spark, RAW_DELIVERIES, base_paths, f"{root}/raw_deliveries", layout)


def order_log(spark: SparkSession, base_paths: list[str], root: str) -> LandedLog:
    return LandedLog(spark, RAW_ORDERS, base_paths, f"{root}/raw_orders")


def quarantine_log(spark: SparkSession, root: str, feed: str) -> LandedLog:
    return LandedLog(spark, QUARANTINE, [], f"{root}/quarantine_{feed}")


def _store(landing: Landing, log: LandedLog, quarantine: LandedLog, batch: int) -> DataFrame:
    quarantine.write_batch(landing.rejects, batch)
    return log.write_batch(landing.accepted, batch)


def land_delivery_batch(feed: DataFrame, log: LandedLog, quarantine: LandedLog,
                        batch: int | None = None) -> DataFrame:
    """Land delivery events as batch ``batch`` of ``log`` and return the stored rows.

    The batch is checked against every other batch and the base history, so
    a key lands once across batches and a replayed batch lands as before.
    """
    batch = log.next_batch() if batch is None else batch
    prune = None if log.layout is None else (log.layout[0], log.layout[1])
    history = log.read(exclude_batch=batch, with_layout=prune is not None)
    landing = land_deliveries(feed, history, log.max_id(exclude_batch=batch), prune)
    return _store(landing, log, quarantine, batch)


def seen_feed_log(spark: SparkSession, root: str) -> LandedLog:
    """Digests of the feed rows a stream has already taken in, laid out by event month.

    A digest is of the row exactly as it arrived (all columns), so "equal in
    every column" is decided on the feed's own values, not on the rounded
    values that get stored. Rows without an event time go to a fixed month.
    """
    month = F.coalesce(event_month(), F.lit("1900-01-01").cast("date"))
    return LandedLog(spark, SEEN_ROWS, [], f"{root}/seen_feed", (EVENT_MONTH, month, DateType()))


def unseen_rows(feed: DataFrame, seen: LandedLog, batch: int) -> DataFrame:
    """Distinct rows of ``feed``, with ``row_digest``, that no other batch of ``seen`` took in.

    Only digests of the months present in the batch are read.
    """
    name, month, _ = seen.layout
    rows = feed.dropDuplicates().withColumn("row_digest", row_digest(feed.columns))
    months = [r[0] for r in feed.select(month).distinct().collect()]
    earlier = seen.read(exclude_batch=batch, with_layout=True).where(F.col(name).isin(months))
    return rows.join(earlier.select("row_digest"), "row_digest", "left_anti")


def land_order_batch(feed: DataFrame, log: LandedLog, quarantine: LandedLog,
                     batch: int | None = None, seen: LandedLog | None = None) -> DataFrame:
    """Land order events as batch ``batch`` of ``log`` and return the stored rows.

    With ``seen`` (see :func:`seen_feed_log`), a feed row equal in every
    column to one an earlier batch took in (a feed batch delivered twice) is
    left out, and the batch's new rows are remembered. A replayed batch is
    compared with every batch but itself, so it lands as before.
    """
    batch = log.next_batch() if batch is None else batch
    if seen is not None:
        new = unseen_rows(feed, seen, batch)
        seen.write_batch(new, batch)
        feed = new.select(*feed.columns)
    landing = land_orders(feed, log.read(exclude_batch=batch), log.max_id(exclude_batch=batch))
    return _store(landing, log, quarantine, batch)
