"""Delivery KPIs: direct ones over the metrics, star ones over the fact table.

Every KPI is built from the partial sums in
:func:`parcelstar.functions.measures.kpi_sums`, so Spark aggregates each
partition before the shuffle and a hot hub or courier never concentrates
its rows in one task. Rates and averages are exact ratios rounded half away
from zero to 2 places (:func:`parcelstar.functions.measures.ratio2`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.measures import KPI_COLUMNS, kpi_sums, kpis_from_sums, merge_sums, ratio2


def kpi_table(metrics: DataFrame, group_cols: Sequence[str | Column] = ()) -> DataFrame:
    """Group columns followed by the five KPI columns."""
    grouped = metrics.groupBy(*group_cols) if group_cols else metrics.groupBy()
    agg = grouped.agg(*kpi_sums())
    kpis = kpis_from_sums()
    names = [c if isinstance(c, str) else None for c in group_cols]
    keep = [F.col(n) for n in names if n is not None]
    return agg.select(*keep, *[kpis[c].alias(c) for c in KPI_COLUMNS])


def kpi_overall(metrics: DataFrame) -> DataFrame:
    """One row of KPIs over all events; an empty input gives 0 and NULLs."""
    return kpi_table(metrics)


def kpi_by_hub(metrics: DataFrame) -> DataFrame:
    """KPIs per hub, exact hub id, the NULL hub as its own group; best rate first."""
    return (
        kpi_table(metrics, ["hub_id"])
        .select(
            "hub_id", "total_deliveries", "on_time_rate_pct",
            F.col("avg_delivery_cost").alias("avg_cost"),
            F.col("avg_delay_minutes").alias("avg_delay"),
        )
        .orderBy(F.desc("on_time_rate_pct"), F.asc_nulls_first("hub_id"))
    )


def kpi_by_status(metrics: DataFrame) -> DataFrame:
    """KPIs per delivery status (exact spelling, NULL as its own group).

    The on-time flag ignores status, so a failed or returned drop can count
    as on time; this split shows how much each status contributes.
    """
    return kpi_table(metrics, ["status"]).orderBy(F.desc("total_deliveries"), F.asc_nulls_first("status"))


def cost_by_currency(metrics: DataFrame) -> DataFrame:
    """Delivery volume, total and average cost per currency (exact spelling, NULL as a group).

    Costs are never converted, so one average over all currencies mixes
    units; this split shows how much each currency carries.
    """
    return (
        metrics.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("total_cost").alias("total_cost"),
             F.count("total_cost").alias("_n"))
        .select("currency", "deliveries", F.col("total_cost").cast("decimal(22,2)").alias("total_cost"),
                ratio2(F.col("total_cost"), F.col("_n")).alias("avg_cost"))
        .orderBy(F.desc("deliveries"), F.asc_nulls_first("currency"))
    )


def kpi_by_distance_band(measured: DataFrame) -> DataFrame:
    """KPIs per band of ``distance_km``; deliveries of unknown distance are a group of their own."""
    km = F.col("distance_km")
    band = F.when(km < 5, "under 5").when(km < 10, "5 to 10").when(km < 15, "10 to 15").when(km >= 15, "15 and over")
    sums, kpis = measured.groupBy(band.alias("distance_band")).agg(*kpi_sums()), kpis_from_sums()
    return sums.select("distance_band", *[kpis[c].alias(c) for c in KPI_COLUMNS])


def with_key_collation(df: DataFrame, cols: Sequence[str], collation: str = "UNICODE_CI_AI") -> DataFrame:
    """``df`` with ``cols`` compared under ``collation`` by later grouping, joins and distincts.

    ``UNICODE_CI_AI`` ignores letter case and accents but keeps trailing
    spaces significant. Collated keys group with a sort-based aggregate, so
    this is opt-in; keys compare as binary strings by default.
    """
    return df.withColumns({c: F.collate(F.col(c), collation) for c in cols})


def collated_hub_kpis(metrics: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """KPIs per hub where ids differing only in case or accents are one hub.

    Grouping uses a Unicode case- and accent-insensitive collation, which
    still tells trailing spaces apart. Each group shows its smallest
    spelling in code-point order, so the output does not depend on which
    spelling a task saw first. Events are summed by exact id first: collated
    groups are sorted, and this way only one row per id is.
    """
    per_id = metrics.groupBy("hub_id").agg(*kpi_sums())
    keyed = with_key_collation(per_id.withColumn("_hub", F.col("hub_id")), ["_hub"], collation)
    grouped = keyed.groupBy("_hub").agg(F.min("hub_id").alias("hub_id"), *merge_sums())
    kpis = kpis_from_sums()
    return (
        grouped.select(
            "hub_id",
            kpis["total_deliveries"].alias("total_deliveries"),
            kpis["on_time_rate_pct"].alias("on_time_rate_pct"),
            kpis["avg_delivery_cost"].alias("avg_cost"),
            kpis["avg_delay_minutes"].alias("avg_delay"),
        )
        .orderBy(F.desc("on_time_rate_pct"), F.asc_nulls_first("hub_id"))
    )


def top_k(kpis: DataFrame, by: str, key: str, n: int) -> DataFrame:
    """The ``n`` best groups by ``by``, ties broken by ``key`` ascending, NULL first.

    The order is total, so the cut is repeatable; Spark plans it as a
    per-partition top-n followed by a merge of ``n`` rows per partition.
    """
    return kpis.orderBy(F.desc_nulls_last(by), F.asc_nulls_first(key)).limit(n)


def top_couriers(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` couriers with the best on-time rate; the NULL courier competes too."""
    per_courier = kpi_table(metrics, ["courier_id"]).select(
        "courier_id",
        F.col("total_deliveries").alias("total_jobs"),
        "on_time_rate_pct",
        F.col("avg_delivery_cost").alias("avg_cost"),
        F.col("avg_delay_minutes").alias("avg_delay"),
    )
    return top_k(per_courier, "on_time_rate_pct", "courier_id", n)


# ---------------------------------------------------------------- star KPIs


def star_kpis(fact: DataFrame, group_cols: Sequence[str], hubs: DataFrame | None = None,
              couriers: DataFrame | None = None, dates: DataFrame | None = None) -> DataFrame:
    """KPIs by columns of the given dimensions, which the fact table meets in inner joins.

    A fact row whose hub, courier or date key is NULL or unknown drops out,
    as in any star query. Facts are summed by their keys first, so the joins
    see one row per combination of keys, whatever the number of events.
    """
    known = [("hub_key", hubs), ("courier_key", couriers), ("date_key", dates)]
    used = [(key, dim) for key, dim in known if dim is not None]
    rows = fact.groupBy(*[key for key, _ in used]).agg(*kpi_sums())
    for key, dim in used:
        rows = rows.join(dim.select(key, *[c for c in group_cols if c in dim.columns]), key, "inner")
    kpis = kpis_from_sums()
    return (rows.groupBy(*group_cols).agg(*merge_sums())
            .select(*group_cols, *[kpis[c].alias(c) for c in KPI_COLUMNS]))


def kpi_daily(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """KPIs per reporting day (the calendar row of the promised UTC date)."""
    return star_kpis(fact, ["full_date"], dates=dates).orderBy("full_date")


def kpi_daily_by_hub(fact: DataFrame, hubs: DataFrame, dates: DataFrame) -> DataFrame:
    """KPIs per reporting day and hub."""
    return (star_kpis(fact, ["full_date", "hub_id"], hubs=hubs, dates=dates)
            .orderBy("full_date", "hub_id"))


def kpi_daily_by_courier(fact: DataFrame, couriers: DataFrame, dates: DataFrame) -> DataFrame:
    """KPIs per reporting day and courier."""
    return (star_kpis(fact, ["full_date", "courier_id"], couriers=couriers, dates=dates)
            .orderBy("full_date", "courier_id"))


def kpi_by_courier(fact: DataFrame, couriers: DataFrame) -> DataFrame:
    """KPIs per courier over all days; best rate first."""
    return (star_kpis(fact, ["courier_id"], couriers=couriers)
            .orderBy(F.desc("on_time_rate_pct"), F.asc("courier_id")))


def kpi_by_hub_star(fact: DataFrame, hubs: DataFrame) -> DataFrame:
    """KPIs per hub over all days; best rate first."""
    return (star_kpis(fact, ["hub_id"], hubs=hubs)
            .orderBy(F.desc("on_time_rate_pct"), F.asc("hub_id")))


def top_couriers_star(fact: DataFrame, couriers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best couriers by on-time rate from the star schema."""
    return top_k(star_kpis(fact, ["courier_id"], couriers=couriers),
                 "on_time_rate_pct", "courier_id", n)


def kpi_by_hub_and_courier(fact: DataFrame, hubs: DataFrame, couriers: DataFrame) -> DataFrame:
    """KPIs per hub and courier pair from the star schema, to find couriers who struggle at one hub."""
    return star_kpis(fact, ["hub_id", "courier_id"], hubs=hubs, couriers=couriers).orderBy("hub_id", "courier_id")


def kpi_by_iso_week(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """KPIs per ISO year and week of the promised date."""
    return star_kpis(fact, ["iso_year", "iso_week"], dates=dates).orderBy("iso_year", "iso_week")


def kpi_by_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """KPIs per calendar year and month of the promised date."""
    return star_kpis(fact, ["year_num", "month_num"], dates=dates).orderBy("year_num", "month_num")


def kpi_weekend_split(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """KPIs for weekdays against weekends of the promised date."""
    return star_kpis(fact, ["is_weekend"], dates=dates).orderBy("is_weekend")
