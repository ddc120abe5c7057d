"""Hub and courier dimensions: insert-only, existing keys never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.keys import assign_keys, max_value


def distinct_keys(stg: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col``, compared exactly.

    ``distinct`` is an aggregate, so each partition is reduced before the
    shuffle and a courier holding a third of all events costs one row per
    task.
    """
    return stg.select(col).where(F.col(col).isNotNull()).distinct()


def load_dimension(stg: DataFrame, existing: DataFrame, id_col: str, key_col: str,
                   name_col: str, now: dt.datetime) -> DataFrame:
    """``existing`` plus one row per id of ``stg`` it lacks.

    New rows get keys above the current maximum (0 for an empty table), in
    ascending code-point order of the id, a NULL name, ``is_active = 1`` and
    ``created_at = now``. Existing rows pass through unchanged.
    """
    known = existing.select(id_col)
    # The new ids are few but come from a scan of all staged events; checkpointing them
    # lets key assignment count and number them without scanning the events again.
    new_ids = distinct_keys(stg, id_col).join(known, id_col, "left_anti").checkpoint(eager=True)
    keyed = assign_keys(new_ids, [F.col(id_col)], key_col, start=max_value(existing, key_col))
    new_rows = keyed.select(
        F.col(key_col),
        F.col(id_col),
        F.lit(None).cast("string").alias(name_col),
        F.lit(1).alias("is_active"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return existing.select(*new_rows.columns).unionByName(new_rows)


def load_dim_hub(stg: DataFrame, existing: DataFrame, now: dt.datetime) -> DataFrame:
    """The hub dimension grown by the hubs of ``stg``."""
    return load_dimension(stg, existing, "hub_id", "hub_key", "hub_name", now)


def load_dim_courier(stg: DataFrame, existing: DataFrame, now: dt.datetime) -> DataFrame:
    """The courier dimension grown by the couriers of ``stg``."""
    return load_dimension(stg, existing, "courier_id", "courier_key", "courier_name", now)
