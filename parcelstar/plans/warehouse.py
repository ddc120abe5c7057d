"""Building the star schema from the landed logs.

Order of work: staging, then the dimensions and the calendar, then the fact
table, so that every fact row finds the keys of this load. Each table is
written before the next step reads it; the fact load reads the dimensions
back from storage, which fixes their keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.calendar import build_dim_date, date_bounds, date_spine, upsert_dim_date
from parcelstar.operators.dimensions import load_dim_courier, load_dim_hub
from parcelstar.operators.facts import build_fact
from parcelstar.operators.keys import max_value
from parcelstar.operators.kpis import kpi_by_courier, kpi_daily, kpi_daily_by_hub
from parcelstar.operators.metrics import delivery_metrics
from parcelstar.operators.monitoring import newest_first, recent_raw
from parcelstar.operators.staging import stage_deliveries, stage_orders
from parcelstar.session import load_time
from parcelstar.sources.tables import TableStore

DIMENSIONS = ("dim_hub", "dim_courier", "dim_date")
STORED_TABLES = ["stg_orders", "stg_deliveries", "dim_hub", "dim_courier", "dim_date", "fact_delivery"]
VIEW_NAMES = ["vw_recent_raw", "vw_delivery_metrics", "vw_kpi_daily", "vw_kpi_daily_by_hub",
              "vw_kpi_by_courier"]


@dataclass
class Sources:
    """The inputs of a load: both landed logs and the dimensions as first seeded.

    The seed dimensions are used only while the store holds no version of
    its own; after that each load grows the stored dimension.
    """

    raw_orders: DataFrame
    raw_deliveries: DataFrame
    dim_hub: DataFrame
    dim_courier: DataFrame
    dim_date: DataFrame


def _current_or(store: TableStore, name: str, seed: DataFrame) -> DataFrame:
    return store.read(name, seed.schema) if store.exists(name) else seed


def dimension_values(stg: DataFrame) -> DataFrame:
    """All that dimensions take from staged events: their pairs of hub and courier, each with its span of drop times.

    The span stands in the columns that the calendar is built from, so this table can take the events' place.
    """
    return stg.groupBy("hub_id", "courier_id").agg(
        F.min("promised_drop_utc").alias("promised_drop_utc"),
        F.max(F.coalesce("actual_drop_utc", "promised_drop_utc")).alias("actual_drop_utc"))


def load_dimensions(stg: DataFrame, src: Sources, store: TableStore, now: dt.datetime,
                    names: Sequence[str] = DIMENSIONS) -> dict:
    """Grow and store the named dimensions for the staged events, which are scanned once."""
    if len(names) > 1:
        stg = dimension_values(stg).checkpoint(eager=True)
    grow = {
        "dim_hub": lambda old: load_dim_hub(stg, old, now),
        "dim_courier": lambda old: load_dim_courier(stg, old, now),
        "dim_date": lambda old: upsert_dim_date(old, build_dim_date(date_spine(date_bounds(stg)))),
    }
    return {n: store.write(grow[n](_current_or(store, n, getattr(src, n))), n) for n in names}


def load_fact(stg: DataFrame, hubs: DataFrame, couriers: DataFrame, store: TableStore,
              now: dt.datetime, mode: str = "overwrite",
              partition_by_date: bool = False) -> DataFrame:
    """Store the fact rows of ``stg``.

    ``overwrite`` replaces the table; ``append`` adds a second copy of every
    event with new ``fact_id`` values above the current maximum. With
    ``partition_by_date`` the table is laid out by ``date_key`` so daily
    reports prune whole folders.
    """
    base = 0
    if mode == "append" and store.exists("fact_delivery"):
        base = max_value(store.read("fact_delivery"), "fact_id")
    fact = build_fact(stg, hubs, couriers, now, fact_id_base=base)
    parts = ()
    if partition_by_date:
        fact = fact.repartitionByRange("date_key", "fact_id")  # a hot day spreads over tasks
        parts = ("date_key",)
    return store.write(fact, "fact_delivery", mode, partition_by=parts)


def load_star(src: Sources, store: TableStore, now: dt.datetime | None = None,
              fact_mode: str = "overwrite", store_fact: bool = True,
              dimensions: Sequence[str] = DIMENSIONS) -> dict:
    """Dimensions, calendar and fact for the valid delivery events (staging kept lazy).

    With ``store_fact=False`` the dimensions and calendar are stored (which
    fixes their keys) but the fact rows stay a lazy plan over them, for a
    report that reads them once. Only the named ``dimensions`` are built;
    facts have no keys of the others.
    """
    now = now or load_time()
    stg = stage_deliveries(src.raw_deliveries)
    tables = load_dimensions(stg, src, store, now, dimensions)
    hubs, couriers = tables.get("dim_hub"), tables.get("dim_courier")
    if store_fact:
        tables["fact_delivery"] = load_fact(stg, hubs, couriers, store, now, fact_mode)
    else:
        tables["fact_delivery"] = build_fact(stg, hubs, couriers, now)
    return tables


def build_warehouse(spark: SparkSession, src: Sources, store: TableStore,
                    now: dt.datetime | None = None, fact_mode: str = "overwrite",
                    staging_mode: str = "overwrite", register: bool = True) -> dict:
    """Stage both logs, grow the dimensions and calendar, load the fact table.

    Returns the stored tables by name. ``staging_mode='ignore'`` keeps
    existing staging tables and ``fact_mode='append'`` appends facts, which
    together reproduce a naive rerun; the defaults make a rerun idempotent.
    """
    now = now or load_time()
    tables = {
        "stg_orders": store.write(stage_orders(src.raw_orders), "stg_orders", staging_mode),
        "stg_deliveries": store.write(stage_deliveries(src.raw_deliveries), "stg_deliveries", staging_mode),
    }
    stg = tables["stg_deliveries"]
    tables.update(load_dimensions(stg, src, store, now))
    tables["fact_delivery"] = load_fact(stg, tables["dim_hub"], tables["dim_courier"], store, now, fact_mode)
    if register:
        register_views(spark, src, tables)
    return tables


def register_views(spark: SparkSession, src: Sources, tables: dict) -> list[str]:
    """Publish the warehouse's views as temporary views queryable in SQL."""
    fact, dates = tables["fact_delivery"], tables["dim_date"]
    views = {
        "vw_recent_raw": newest_first(recent_raw(src.raw_orders, src.raw_deliveries)),
        "vw_delivery_metrics": delivery_metrics(tables["stg_deliveries"]),
        "vw_kpi_daily": kpi_daily(fact, dates),
        "vw_kpi_daily_by_hub": kpi_daily_by_hub(fact, tables["dim_hub"], dates),
        "vw_kpi_by_courier": kpi_by_courier(fact, tables["dim_courier"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def table_counts(tables: dict, names: list[str]) -> DataFrame:
    """One row per table with its row count, counted in a single job."""
    parts = [tables[n].select(F.lit(n).alias("table_name")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    spark = union.sparkSession
    listed = spark.createDataFrame([(n,) for n in names], "table_name string")
    return (listed.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
