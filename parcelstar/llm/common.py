"""What several text operators share: stored intermediates, row filters, and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.session import new_run_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

#: Rows of ids and hashes (tens of bytes each) that every executor can hold.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a scan of the written table.

    The files outlive the executors that wrote them, so a lost executor costs
    its running tasks only, and a table used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is counted to be small; otherwise let it shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Columns that tell rows apart by id and text, so repeated or missing ids do no harm."""
    return [F.col(id_col).alias("_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("_text")]


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less the rows whose :func:`row_key` is in the stored table ``dropped``."""
    _id, _text = (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) if i else docs[id_col] for i in range(2))
    d = small(dropped)
    return docs.join(d, (_text == d["_text"]) & _id.eqNullSafe(d["_id"]), "left_anti")


def keep_marked(docs: DataFrame, marked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose row in ``marked`` (``_id, _text, kept``) is kept; of rows that repeat id and text, one."""
    keys = stored(marked.groupBy("_id", "_text").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
                  .where("not kept or n > 1"), "marked")
    rest = without(docs, keys.where("not kept"), id_col, text_col)
    again = keys.where("kept")
    if again.isEmpty():
        return rest
    repeated = small(again)
    same = rest[id_col].eqNullSafe(repeated["_id"]) & (F.xxhash64(F.coalesce(rest[text_col], F.lit(""))) == repeated["_text"])
    return without(rest, again, id_col, text_col).unionByName(
        rest.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))


def slices(batch: pa.RecordBatch, text: int, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts, in the column of that number, start within the same ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    return (batch.slice(low, high - low) for low, high in zip(edges[:-1], edges[1:]))
