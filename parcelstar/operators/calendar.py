"""The calendar dimension: bounds, day spine, attributes and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.calendar import calendar_columns
from parcelstar.operators.settings import upsert
from parcelstar.schemas import DIM_DATE


def date_bounds(stg: DataFrame) -> DataFrame:
    """One row: the first and last calendar day the staged deliveries need.

    ``start_dt`` is the UTC date of the earliest promise; ``end_dt`` the UTC
    date of the latest actual drop, or promise where there is no drop. An
    early drop just before midnight can make ``end_dt`` earlier than the
    date of its promise, or than ``start_dt``.
    """
    return stg.agg(
        F.to_date(F.min("promised_drop_utc")).alias("start_dt"),
        F.to_date(F.max(F.coalesce("actual_drop_utc", "promised_drop_utc"))).alias("end_dt"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``start_dt`` to ``end_dt``; only ``start_dt`` if the end is earlier.

    No rows when there is no start. The span is days of calendar, not
    events, so it stays small whatever the data volume.
    """
    start = F.col("start_dt")
    end = F.greatest(start, F.coalesce(F.col("end_dt"), start))
    return bounds.where(start.isNotNull()).select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("d")
    )


def build_dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes for each day ``d`` of the spine."""
    return spine.select(*calendar_columns(F.col("d")))


def upsert_dim_date(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge computed calendar rows into the stored calendar by ``date_key``.

    A key only in ``new`` is inserted; a key in both keeps its stored columns
    but takes the computed ``full_date``; a key only in ``existing`` is
    unchanged.
    """
    return upsert(existing.select(*DIM_DATE.fieldNames()), new, ["date_key"], ["full_date"])


def calendar_edges(dates: DataFrame, n: int = 5) -> DataFrame:
    """The first and the last ``n`` calendar rows by date, then key; each once if the calendar is short."""
    rows = dates.select(*DIM_DATE.fieldNames())
    first, last = (rows.orderBy(*[side(c) for c in ("full_date", "date_key")]).limit(n) for side in (F.asc, F.desc))
    return first.unionByName(last).dropDuplicates(["date_key"])
