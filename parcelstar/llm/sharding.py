"""A reproducible shuffle of a table into equal shards.

Rows get gapless global numbers, and a keyed Feistel permutation of those
numbers gives each row its place in the shuffled table. Shard and slot follow
from the place by division, so the row of any slot can be computed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.common import stored
from parcelstar.llm.feistel import permute

#: Rows are numbered within buckets, each by one task.
BUCKETS = 4096


def number_rows(rows: DataFrame, order: list[Column], buckets: int = BUCKETS) -> tuple[DataFrame, int]:
    """``rows`` (a stored table) with a gapless ``row_number_`` from 0, and their count.

    Rows are dealt to buckets by a hash of ``order`` and numbered bucket by
    bucket, so numbering is parallel, and the same rows get the same numbers.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = dealt.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_bucket", F.coalesce(before, F.lit(0)).alias("_start"))  # one row per bucket
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    numbered = dealt.withColumn("_within", within).join(F.broadcast(starts), "_bucket")
    return numbered.withColumn("row_number_", F.col("_start") + F.col("_within")).drop("_bucket", "_within", "_start"), rows.count()


def shard_rows(docs: DataFrame, shards: int = 8, key: str = "shuffle", id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Every row's ``shard`` and gapless ``slot`` in it, with ``_id``, ``size`` and ``text_crc32``.

    Shards differ by one row at most. ``size`` is the text's UTF-8 bytes plus
    one. A null text counts as empty and a null id as a value of its own. Rows
    that repeat id and text are told apart by nothing, so they share out the
    same places in any run. An empty table gives no rows.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_col).alias("_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                              F.crc32(data).alias("text_crc32")), "shard-rows")
    numbered, n = number_rows(rows, [F.col("_id"), F.col("text_crc32"), F.col("size")])
    place = numbered.withColumn("_place", permute(F.col("row_number_"), n, F.lit(key)))
    return place.select("_id", "size", "text_crc32", (F.col("_place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into 8 shards of equal row counts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shard_rows(docs).select(F.col("_id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"),
                                   "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
