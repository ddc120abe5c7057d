"""Operational views over the landed logs: arrivals, volumes, lag and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.measures import delay_minutes, ratio2
from parcelstar.functions.times import ist_to_utc, millis_between
from parcelstar.operators.staging import valid_only

FEED_COLUMNS = ["table_name", "raw_id", "order_id", "event_type", "event_ts_utc", "ingest_ts_ist"]


def recent_raw(raw_orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Both logs as one feed, valid or not, tagged ``orders`` or ``deliveries``."""
    orders = raw_orders.select(
        F.lit("orders").alias("table_name"), F.col("raw_order_id").alias("raw_id"),
        "order_id", "event_type", "event_ts_utc", "ingest_ts_ist")
    deliveries = raw_deliveries.select(
        F.lit("deliveries").alias("table_name"), F.col("raw_delivery_id").alias("raw_id"),
        "order_id", "event_type", "event_ts_utc", "ingest_ts_ist")
    return orders.unionByName(deliveries)


def newest_first(feed: DataFrame) -> DataFrame:
    """Order a feed by ingest time, newest first, with a total tie-break."""
    return feed.orderBy(F.desc("ingest_ts_ist"), F.asc("table_name"), F.desc("raw_id"))


def recent_arrivals(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of the feed (a per-partition top-n, then a merge)."""
    return newest_first(feed).limit(n)


def latest_rows(raw: DataFrame, id_col: str, n: int, cols: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the largest storage id, valid or not."""
    return raw.orderBy(F.desc(id_col)).limit(n).select(*cols)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """A bounded, repeatable look at ``df``: its first ``n`` rows by ``order_by`` (a total order)."""
    return df.orderBy(*order_by).limit(n)


def sample_rows(raw: DataFrame, id_col: str, n: int, seed: int, cols: Sequence[str]) -> DataFrame:
    """``n`` distinct rows drawn uniformly without replacement, repeatable by seed.

    Each row's rank is a seeded hash of its unique id, so the draw depends on
    neither partitioning nor executor count, and only the ``n`` smallest
    hashes per partition travel to the final merge.
    """
    return (raw.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
            .limit(n).select(*cols))


def event_counts_by_source(raw_orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Rows per log, source system, event type and validity flag."""
    cols = ["src_system", "event_type", "is_valid"]
    both = (raw_orders.select(F.lit("orders").alias("log"), *cols)
            .unionByName(raw_deliveries.select(F.lit("deliveries").alias("log"), *cols)))
    return both.groupBy("log", *cols).agg(F.count(F.lit(1)).alias("events"))


def ingest_lag_by_source(raw_orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """How late events reach each log, per source system, in milliseconds.

    Lag is arrival (the IST ingest time brought back to UTC) minus event time;
    it can be negative when a producer's clock runs ahead.
    """
    def lags(df: DataFrame, log: str) -> DataFrame:
        lag = millis_between(F.col("event_ts_utc"), ist_to_utc(F.col("ingest_ts_ist")))
        return df.select(F.lit(log).alias("log"), "src_system", lag.alias("lag_ms"))

    both = lags(raw_orders, "orders").unionByName(lags(raw_deliveries, "deliveries"))
    return both.groupBy("log", "src_system").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
    )


def late_arrivals_by_source(raw_orders: DataFrame, raw_deliveries: DataFrame,
                            late_after_ms: int = 86_400_000) -> DataFrame:
    """Per log and source system: events, and those arriving more than ``late_after_ms`` late.

    ``late_share_pct`` is the late events' share, rounded half away from zero
    to 2 places. A producer whose share climbs is holding events back.
    """
    def lags(df: DataFrame, log: str) -> DataFrame:
        lag = millis_between(F.col("event_ts_utc"), ist_to_utc(F.col("ingest_ts_ist")))
        return df.select(F.lit(log).alias("log"), "src_system", lag.alias("lag_ms"))

    both = lags(raw_orders, "orders").unionByName(lags(raw_deliveries, "deliveries"))
    late = F.count(F.when(F.col("lag_ms") > late_after_ms, F.lit(1)))
    return (both.groupBy("log", "src_system")
            .agg(F.count(F.lit(1)).alias("events"), late.alias("late_events"))
            .select("log", "src_system", "events", "late_events",
                    ratio2(F.col("late_events") * 100, F.col("events")).alias("late_share_pct")))


def orphan_deliveries(raw_deliveries: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Orders named by valid delivery events that have no valid order event.

    Deliveries are first reduced to one row per order, then anti-joined with
    the distinct valid order ids. Both sides come out of an aggregation
    already hash-partitioned by ``order_id``, so the join adds no shuffle.
    """
    per_order = valid_only(raw_deliveries).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("delivery_events"),
        F.countDistinct("delivery_id").alias("deliveries"),
    )
    known = valid_only(raw_orders).select("order_id").distinct()
    return per_order.join(known, "order_id", "left_anti")


def delay_quantiles_by_hub(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile delay per hub, exact counts.

    ``percentile_approx`` keeps a mergeable sketch per hub and partition, so
    a hot hub is summarised map-side; with the default accuracy the rank
    error is at most 1/10000 of the group size.
    """
    rows = stg.where(F.col("promised_drop_utc").isNotNull() & F.col("actual_drop_utc").isNotNull())
    q = F.percentile_approx(delay_minutes(), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return rows.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("delays_counted"), q.alias("_q")
    ).select(
        "hub_id", "delays_counted",
        F.col("_q")[0].cast("int").alias("p50_delay"),
        F.col("_q")[1].cast("int").alias("p90_delay"),
    )


def distinct_deliveries_by_day_approx(stg: DataFrame, log2_size: int = 14) -> DataFrame:
    """Distinct deliveries per promised UTC day, by one theta sketch per day.

    A sketch counts exactly up to ``2 ** log2_size`` deliveries; beyond that its
    standard error is below 1 in 100. Sketches merge, so a hot day is
    summarised map-side.
    """
    # Sketches pass over empty strings, so every id gets a character in front.
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), "delivery_id"), log2_size)
    return (stg.where(F.col("promised_drop_utc").isNotNull())
            .groupBy(F.to_date("promised_drop_utc").alias("full_date"))
            .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("events")))
