"""Keyed upserts for small settings tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``target`` with ``updates`` merged in by ``keys``.

    A key only in ``updates`` is inserted; a key in both takes the update's
    ``update_cols`` (all non-key columns by default) and keeps the rest; a
    key only in ``target`` is unchanged. Presence markers decide, so an
    update that sets a NULL still wins. ``updates`` must hold each key once.
    """
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    update_cols = list(update_cols) if update_cols is not None else others
    t = target.select(*target.columns, F.lit(True).alias("_in_t")).alias("t")
    u = updates.select(*updates.columns, F.lit(True).alias("_in_u")).alias("u")
    cond = None
    for k in keys:
        c = F.col("t." + k) == F.col("u." + k)
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "full_outer")
    in_u = F.col("u._in_u").isNotNull()
    in_t = F.col("t._in_t").isNotNull()
    cols = [F.coalesce(F.col("t." + k), F.col("u." + k)).alias(k) for k in keys]
    for c in others:
        if c in update_cols:
            cols.append(F.when(in_u, F.col("u." + c)).otherwise(F.col("t." + c)).alias(c))
        else:
            cols.append(F.when(in_t, F.col("t." + c)).otherwise(F.col("u." + c)).alias(c))
    return joined.select(*cols).select(*target.columns)


def upsert_settings(settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Settings with ``updates`` inserted or replacing the value of their key."""
    return upsert(settings, updates, ["setting_key"], ["setting_value"])
