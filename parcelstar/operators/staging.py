"""Staging: valid events only, business columns only.

Both stagings are narrow scans: the validity filter and the column list
reach the Parquet reader, so ``payload_json`` (the widest column) is never
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.schemas import STG_DELIVERY_COLUMNS, STG_ORDER_COLUMNS

ORDER_STATE_COLUMNS = ["customer_id", "store_id", "order_value", "payment_method", "promised_eta_min"]


def valid_only(raw: DataFrame) -> DataFrame:
    """Rows flagged valid (``is_valid = 1``)."""
    return raw.filter(F.col("is_valid") == 1)


def stage_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """Valid delivery events with their business columns, one row per event.

    Nothing is trimmed, case-folded or deduplicated: a delivery with three
    events stays three rows, and ``raw_delivery_id`` is kept for lineage.
    """
    return valid_only(raw_deliveries).select(*STG_DELIVERY_COLUMNS)


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order holding the state of its latest valid event.

    The latest event is the one with the largest ``event_ts_utc``; equal
    times go to the larger ``raw_order_id``. All state columns come from that
    single event, NULLs included, and a cancel does not remove the order.

    ``max_by`` is an ordinary aggregate, so Spark reduces each order map-side
    before the shuffle; an order with millions of events costs no more
    shuffle than one with a single event.
    """
    latest = F.max_by(
        F.struct(*[F.col(c) for c in ORDER_STATE_COLUMNS]),
        F.struct(F.col("event_ts_utc"), F.col("raw_order_id")),
    )
    return (
        valid_only(raw_orders)
        .groupBy("order_id")
        .agg(F.max("event_ts_utc").alias("latest_event_ts"), latest.alias("_s"))
        .select("order_id", "latest_event_ts", *[F.col("_s." + c).alias(c) for c in ORDER_STATE_COLUMNS])
        .select(*STG_ORDER_COLUMNS)
    )
