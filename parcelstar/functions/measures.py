"""Delivery measures and the KPI aggregate, as JVM-side Column expressions.

The measures are defined once and shared by the direct metrics, the fact
load and the streaming jobs, so every path computes identical numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.schemas import COST, MONEY


def delay_minutes(promised: str = "promised_drop_utc", actual: str = "actual_drop_utc") -> Column:
    """Signed whole minutes from promised to actual, truncated toward zero.

    Interval arithmetic on zone-less timestamps never consults the session
    time zone, so a daylight-saving gap cannot shift the result. NULL when
    either time is NULL.
    """
    return whole_minutes(F.col(promised), F.col(actual)).cast("int")


def whole_minutes(start: Column, end: Column) -> Column:
    """Signed whole minutes between two zone-less times, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")


def is_on_time(promised: str = "promised_drop_utc", actual: str = "actual_drop_utc") -> Column:
    """1 when the drop happened at or before the promise, else 0 (also for NULLs).

    Compares full timestamps, so 40 seconds late is late even though its
    delay rounds to 0 minutes. The delivery status is deliberately ignored.
    """
    return F.when(F.col(actual) <= F.col(promised), F.lit(1)).otherwise(F.lit(0))


def total_cost(*parts: str) -> Column:
    """Sum of the cost parts with a missing part counted as 0, to 2 decimals.

    The type has room for the sum of any three parts that fit :data:`MONEY`.
    """
    parts = parts or ("base_cost", "fuel_surcharge", "other_cost")
    total = None
    for p in parts:
        c = F.coalesce(F.col(p), F.lit(0).cast(MONEY))
        total = c if total is None else total + c
    return F.round(total, 2).cast(COST)


def reported_cost(df: DataFrame) -> DataFrame:
    """``df`` with ``total_cost`` as :data:`MONEY`; NULL where the sum doesn't fit that type."""
    return df.withColumn("total_cost", F.col("total_cost").try_cast(MONEY))


def ratio2(numerator: Column, denominator: Column) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to 2 places.

    Spark's ``avg`` rounds decimals to 6 places (and integers go through
    double) before a final ``round``, which can flip a half-cent. Dividing
    exact decimals keeps 18 places, enough that no ratio of counts below
    10**15 lands on a false tie. NULL when the numerator is NULL (nothing
    to average) or the denominator is 0.
    """
    den = F.when(denominator != 0, denominator)
    q = numerator.cast("decimal(20,2)") / den.cast("decimal(15,0)")
    return F.round(q, 2).cast("double")


def kpi_sums() -> list[Column]:
    """Partial sums every delivery KPI is made from.

    They are plain counts and sums, so Spark combines them map-side before
    the shuffle and the same sums can be merged across streaming batches.
    """
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.sum("is_on_time").cast("bigint").alias("_on_time"),
        F.sum("delay_minutes").cast("bigint").alias("_delay_sum"),
        F.count("delay_minutes").alias("_delay_n"),
        F.sum("total_cost").alias("_cost_sum"),
        F.count("total_cost").alias("_cost_n"),
    ]


def merge_sums() -> list[Column]:
    """:func:`kpi_sums` of larger groups from those of the groups they are made of."""
    return [F.sum(c).alias(c) for c in ("_rows", "_on_time", "_delay_sum", "_delay_n", "_cost_sum", "_cost_n")]


def kpis_from_sums(prefix: str = "") -> dict[str, Column]:
    """The five KPI columns computed from :func:`kpi_sums`."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "total_deliveries": c("_rows"),
        "on_time_deliveries": c("_on_time"),
        "on_time_rate_pct": ratio2(c("_on_time") * 100, c("_rows")),
        "avg_delay_minutes": ratio2(c("_delay_sum"), c("_delay_n")),
        "avg_delivery_cost": ratio2(c("_cost_sum"), c("_cost_n")),
    }


KPI_COLUMNS = [
    "total_deliveries", "on_time_deliveries", "on_time_rate_pct",
    "avg_delay_minutes", "avg_delivery_cost",
]
