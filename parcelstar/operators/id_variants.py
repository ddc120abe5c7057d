"""Dimension rows of one hub or courier whose id was spelled in several ways, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.kpis import with_key_collation


def id_variants(dim: DataFrame, id_col: str, key_col: str, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """The rows to give up, with the row to keep: ``old_id, old_key, kept_id, kept_key``.

    Ids that differ only in letter case or accents are the same. The row with the smallest key is kept.
    """
    named = dim.select(F.col(id_col).alias("old_id"), F.col(key_col).alias("old_key")).withColumn("name", F.col("old_id"))
    named = with_key_collation(named, ["name"], collation)
    kept = named.groupBy("name").agg(F.min(F.struct("old_key", "old_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (named.join(kept, "name").where(F.col("old_key") != F.col("kept.old_key"))
            .select("old_id", "old_key", F.col("kept.old_id").alias("kept_id"), F.col("kept.old_key").alias("kept_key")))


def move_keys(fact: DataFrame, variants: DataFrame, key_col: str) -> DataFrame:
    """Facts with the keys of given-up rows replaced by those of the kept ones; NULL keys stay NULL."""
    moves = variants.select(F.col("old_key").alias(key_col), "kept_key")
    return (fact.join(moves, key_col, "left").withColumn(key_col, F.coalesce("kept_key", key_col)).select(*fact.columns))


def retire(dim: DataFrame, variants: DataFrame, key_col: str) -> DataFrame:
    """The dimension with given-up rows inactive."""
    gone = variants.select(F.col("old_key").alias(key_col), F.lit(True).alias("_gone"))
    return (dim.join(gone, key_col, "left").withColumn("is_active", F.when(F.col("_gone"), 0).otherwise(F.col("is_active")))
            .select(*dim.columns))
