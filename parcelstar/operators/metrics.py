"""Per-event delivery metrics: delay, on-time flag and total cost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelstar.functions.measures import delay_minutes, is_on_time, total_cost
from parcelstar.operators.monitoring import preview

METRIC_COLUMNS = [
    "delivery_id", "order_id", "courier_id", "hub_id", "status", "promised_drop_utc",
    "actual_drop_utc", "delay_minutes", "is_on_time", "total_cost", "currency",
]


def with_measures(stg: DataFrame) -> DataFrame:
    """Add ``delay_minutes``, ``is_on_time`` and ``total_cost`` to staged events."""
    return stg.select(
        "*",
        delay_minutes().alias("delay_minutes"),
        is_on_time().alias("is_on_time"),
        total_cost().alias("total_cost"),
    )


def delivery_metrics(stg: DataFrame, keep_raw_id: bool = False) -> DataFrame:
    """The delivery metrics view: one row per staged event with its measures."""
    cols = (["raw_delivery_id"] if keep_raw_id else []) + METRIC_COLUMNS
    return with_measures(stg).select(*cols)


def metrics_preview(stg: DataFrame, n: int = 10) -> DataFrame:
    """Metrics of the ``n`` staged events with the smallest ``raw_delivery_id``.

    A repeatable preview: the order is total because the id is unique, and
    Spark plans the sort plus limit as a per-partition top-n.
    """
    return preview(delivery_metrics(stg, keep_raw_id=True), ["raw_delivery_id"], n)
