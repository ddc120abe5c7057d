"""Deliveries and orders followed over all their events, instead of event by event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.measures import delay_minutes, is_on_time, total_cost, whole_minutes
from parcelstar.operators.staging import valid_only

#: Attributes that events correct or complete over time.
FINAL_COLUMNS = ["order_id", "courier_id", "hub_id", "status", "promised_drop_utc", "actual_drop_utc", "currency",
                 "base_cost", "fuel_surcharge", "other_cost"]


def latest_known(columns: Sequence[str]) -> list[Column]:
    """For each column its value in the latest event that has one.

    Events are ordered by their time, then by storage id. ``max_by`` skips events whose order is NULL, so
    one aggregate finds all columns, and reduces each delivery before the shuffle.
    """
    order = F.struct("event_ts_utc", "raw_delivery_id")
    return [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns]


def time_of(event_type: str, pick=F.min) -> Column:
    """The earliest (or latest) time of an event of that type; NULL without one."""
    return pick(F.when(F.col("event_type") == event_type, F.col("event_ts_utc")))


def delivery_lifecycle(raw_deliveries: DataFrame) -> DataFrame:
    """One row per delivery: milestones, drop attempts, final state, delay and final cost.

    A later value of a column replaces earlier ones, costs included, and an event without a value leaves
    it as it is. Invalid events are left out; late arrival makes no difference.
    """
    found = valid_only(raw_deliveries).groupBy("delivery_id").agg(
        *latest_known(FINAL_COLUMNS), time_of("assign").alias("assigned_utc"), time_of("pickup").alias("picked_up_utc"),
        F.count_if(F.col("event_type") == "drop").alias("drop_attempts"))
    return found.select(
        "delivery_id", "order_id", "courier_id", "hub_id", "status", "assigned_utc", "picked_up_utc", "promised_drop_utc",
        "actual_drop_utc", "drop_attempts", delay_minutes().cast("bigint").alias("delay_minutes"), is_on_time().alias("is_on_time"),
        total_cost().alias("total_cost"), "currency")


def order_fulfilment(raw_orders: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """One row per order, from placement to the door.

    Both logs are reduced to one row per order before they are joined. Orders without a delivery stay;
    deliveries of orders that the log doesn't have are left out.
    """
    latest = F.max_by(F.struct("event_type", "store_id", "order_value", "promised_eta_min"), F.struct("event_ts_utc", "raw_order_id"))
    orders = valid_only(raw_orders).groupBy("order_id").agg(F.min("event_ts_utc").alias("placed_utc"), latest.alias("last"))
    arrived = F.when(F.lower("status") == "delivered", F.col("actual_drop_utc"))
    sent = lifecycle.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("*").alias("deliveries"), F.min(arrived).alias("delivered_utc"), F.sum("total_cost").alias("delivery_cost"))
    due = F.col("placed_utc") + F.make_dt_interval(mins=F.col("last.promised_eta_min"))
    return orders.join(sent, "order_id", "left").select(
        "order_id", "placed_utc", F.col("last.event_type").alias("last_event"), "last.store_id", "last.order_value", "last.promised_eta_min",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"), "delivered_utc",
        whole_minutes(F.col("placed_utc"), F.col("delivered_utc")).alias("minutes_to_door"),
        F.when(F.col("delivered_utc") <= due, 1).otherwise(0).alias("eta_kept"),
        F.coalesce("delivery_cost", F.lit(0)).cast("decimal(24,2)").alias("delivery_cost"))


def hub_backlog(raw_deliveries: DataFrame) -> DataFrame:
    """Deliveries that each hub has in hand at the end of each hour in which one came or went.

    A delivery opens with its first event. It closes with its last drop, or its last cost if it has no
    drop, or never. The running totals are over hours, not deliveries: even the busiest hub has a few
    thousand of these a year, however many deliveries it handles.
    """
    spans = valid_only(raw_deliveries).groupBy("delivery_id").agg(
        *latest_known(["hub_id"]), F.min("event_ts_utc").alias("opened"),
        F.coalesce(time_of("drop", F.max), time_of("cost_posted", F.max)).alias("closed"))
    change = lambda at, opened, closed: F.struct(F.col(at).alias("at"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    moves = spans.select("hub_id", F.explode(F.array(change("opened", 1, 0), change("closed", 0, 1))).alias("move")).where("move.at is not null")
    hourly = moves.groupBy("hub_id", F.date_trunc("hour", "move.at").cast("timestamp_ntz").alias("hour_utc")).agg(
        F.sum("move.opened").alias("opened"), F.sum("move.closed").alias("closed"))
    so_far = Window.partitionBy("hub_id").orderBy("hour_utc").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far))
