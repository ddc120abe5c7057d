"""Bringing a loaded star up to date with newly landed events, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.measures import ratio2
from parcelstar.operators.facts import build_fact
from parcelstar.operators.staging import stage_deliveries
from parcelstar.plans.warehouse import Sources, load_dimensions
from parcelstar.schemas import FACT_DELIVERY
from parcelstar.session import load_time
from parcelstar.sources.days import DayTable
from parcelstar.sources.tables import TableStore


def day_facts(store: TableStore) -> DayTable:
    """The fact table with one folder for each day of ``date_key``."""
    return DayTable(store, "fact_delivery_by_day", FACT_DELIVERY)


def refresh_changed_days(src: Sources, store: TableStore, now: dt.datetime | None = None) -> DataFrame:
    """Add the facts of ``src.raw_deliveries`` that the star lacks; how each day that gains any has moved.

    New hubs, couriers and calendar days are stored before the facts that need them. Facts are known by
    the id of their event, so events that were loaded before change nothing, and a run that stopped
    halfway is made good by running it again. Only the days of the given events are read and only those
    that gain a fact are written, however old they are: pass the newly landed part of the log, not all
    of it. On an empty store this is the first load.
    """
    now, facts = now or load_time(), day_facts(store)
    stg = stage_deliveries(src.raw_deliveries)
    tables = load_dimensions(stg, src, store, now)
    arrived = build_fact(stg, tables["dim_hub"], tables["dim_courier"], now)
    touched = [r[0] for r in arrived.select("date_key").distinct().collect()]  # days of the calendar
    before = facts.read_days(touched)
    new = store.write(arrived.join(before.select("fact_id"), "fact_id", "left_anti").select(*FACT_DELIVERY.fieldNames()), "new_facts")
    gaining = [r[0] for r in new.select("date_key").distinct().collect()]
    kept = facts.read_days(gaining)
    if gaining:
        facts.replace_days(kept.unionByName(new))
    marked = kept.withColumn("old", F.lit(1)).unionByName(new.withColumn("old", F.lit(0)))
    sums = marked.groupBy("date_key").agg(
        F.sum("old").alias("facts_before"), F.count("*").alias("facts_after"),
        F.sum(F.col("is_on_time") * F.col("old")).alias("_before"), F.sum("is_on_time").alias("_after"))
    rate = lambda when: ratio2(100 * F.col(f"_{when}"), F.col(f"facts_{when}")).alias(f"on_time_rate_{when}")
    return sums.select("date_key", "facts_before", "facts_after", rate("before"), rate("after"))
