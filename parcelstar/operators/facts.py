"""The delivery fact table and its checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.times import date_key
from parcelstar.operators.metrics import with_measures

FACT_COLUMNS = [
    "fact_id", "delivery_id", "order_id", "hub_key", "courier_key", "date_key", "status",
    "delay_minutes", "is_on_time", "total_cost", "currency", "created_at",
]


def build_fact(stg: DataFrame, hubs: DataFrame | None, couriers: DataFrame | None, now: dt.datetime,
               fact_id_base: int = 0) -> DataFrame:
    """One fact row per staged event, with surrogate keys, date key and measures.

    Hub and courier keys are looked up with left joins, so an event with a
    NULL or unknown id keeps a NULL key instead of disappearing. Without a
    dimension its key is NULL everywhere. Spark broadcasts stored dimensions
    by their size, so the events aren't shuffled. ``date_key`` is computed from the
    promised UTC date, not looked up. ``fact_id`` is ``raw_delivery_id`` plus
    ``fact_id_base`` (the table's current maximum when appending): unique,
    and found without a shuffle.
    """
    rows = with_measures(stg)
    for dim, id_col, key in ((hubs, "hub_id", "hub_key"), (couriers, "courier_id", "courier_key")):
        rows = (rows.withColumn(key, F.lit(None).cast("bigint")) if dim is None
                else rows.join(dim.select(id_col, key), id_col, "left"))
    return rows.select(
        (F.col("raw_delivery_id") + F.lit(fact_id_base).cast("bigint")).alias("fact_id"),
        "delivery_id", "order_id", "hub_key", "courier_key",
        date_key(F.to_date("promised_drop_utc")).alias("date_key"),
        "status", "delay_minutes", "is_on_time", "total_cost", "currency",
        F.lit(now).cast("timestamp").alias("created_at"),
    )


def fact_detail(fact: DataFrame, hubs: DataFrame, couriers: DataFrame) -> DataFrame:
    """Fact rows joined back to their hub and courier ids (inner star joins)."""
    return (
        fact.join(hubs.select("hub_key", "hub_id"), "hub_key", "inner")
        .join(couriers.select("courier_key", "courier_id"), "courier_key", "inner")
        .select("delivery_id", "hub_id", "courier_id", "delay_minutes", "is_on_time", "total_cost")
    )


def reconcile_counts(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with the staging and fact row counts side by side.

    Both tables are counted in one job by tagging and summing their rows,
    with no join between them.
    """
    tagged = stg.select(F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        fact.select(F.lit(0).alias("s"), F.lit(1).alias("f"))
    )
    return tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("staging_rows"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def fact_key_gaps(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Counts of fact rows that star joins lose, by cause.

    ``date_key_missing`` counts rows whose date key is set but absent from
    the calendar (an early drop before midnight can end the calendar before
    the promised day).
    """
    cal = dates.select("date_key", F.lit(1).alias("_in_cal"))
    rows = fact.select("hub_key", "courier_key", "date_key").join(cal, "date_key", "left")

    def count_if(cond, name):
        return F.count(F.when(cond, F.lit(1))).alias(name)

    return rows.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        count_if(F.col("hub_key").isNull(), "null_hub_key"),
        count_if(F.col("courier_key").isNull(), "null_courier_key"),
        count_if(F.col("date_key").isNull(), "null_date_key"),
        count_if(F.col("date_key").isNotNull() & F.col("_in_cal").isNull(), "date_key_missing"),
    )
