"""Surrogate keys: dense, increasing numbers in a given order, computed in parallel.

Parquet has no identity columns and ``monotonically_increasing_id`` leaves
gaps that depend on partitioning, while a ``row_number`` over an unpartitioned
window pulls every row into one task. Instead the rows are range-partitioned
on the ordering, sorted within each partition and checkpointed, which fixes
the partition boundaries even if executors are lost and tasks rerun. Each
row's key is then the number of rows in earlier partitions plus its position
in its own partition. Only one row per partition (the partition sizes)
reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.session import shared_dir


def assign_keys(df: DataFrame, order_by: Sequence[str | Column], key: str,
                start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add column ``key`` numbering the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` must be a total order over the rows for the numbering to be
    repeatable; ties are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoint() needs the shared folder
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .checkpoint(eager=True)
    )
    # On the checkpointed rows the partition index and the id below are
    # fixed: the id is (partition << 33) + position within the partition.
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    placed = placed.select(
        *[F.col(c) for c in df.columns],
        "_part",
        (F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33) + 1).alias("_pos"),
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: the broadcast is bounded by the partition count.
    return placed.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.lit(start).cast("bigint") + F.col("_off") + F.col("_pos")).alias(key),
    )


def max_value(df: DataFrame, col: str, default: int = 0) -> int:
    """Largest value of a numeric column, ``default`` for an empty table."""
    v = df.agg(F.max(col)).first()[0]
    return default if v is None else int(v)
