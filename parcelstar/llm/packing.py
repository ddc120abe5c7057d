"""Packing tokenised documents into full sequences by minimum bin slack.

Only the lengths matter to the packing, and there are at most as many as a
sequence has tokens. A plan is made from the count of pieces of each length:
subset sums, kept as bits of one integer, give the fullest combination that
the lengths still at hand allow, and it is taken as often as they last. Spark
then deals every piece to its place in the plan by its rank among the pieces of
its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.common import stored

#: The vocabulary's split into words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token of the vocabulary.
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces of one length are ranked in groups, each by one task, of about so many if all pieces had that length.
GROUP_PIECES = 20_000


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(ids: np.ndarray, room: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of ``room`` ids with their starts; what doesn't fill one comes first."""
    edges = range(len(ids) % room or room, len(ids) + 1, room)
    return ((max(0, end - room), ids[max(0, end - room):end]) for end in edges)


def token_pieces(docs: DataFrame, ranks_path: str, room: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's ids and an end id, cut into pieces: ``doc_id, piece, start, length, ids_crc32``.

    Where a text spells out the vocabulary's special token, it has that token's id. A null or empty text has the end id only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(_encoding(ranks_path).encode, allowed_special="all")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                rows += [(doc, i, start, len(part), zlib.crc32(part.tobytes()))
                         for i, (start, part) in enumerate(cut(ids, room))]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with how many of each, whose sum is the largest that fits into ``room``.

    Among equal sums, longer pieces are preferred to shorter ones, which fit in later more easily.
    """
    mask = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, power = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... of a length at once reach every number of it
            take = min(left, power)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left, power = left - take, power * 2
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """How to fill bins from ``counts`` pieces of each length.

    Each bin takes the longest piece left and the fullest combination that
    fits beside it.

    Rows of (length, first rank, end rank, pieces of that length in a bin,
    first bin, offset in a bin). The fullest combination stays the fullest
    while the pieces for it last, so it is taken that many times at once, and
    each time at least one length gets scarce: the plan's size depends on
    ``room``, not on the number of pieces.
    """
    left, used, rows, bins = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        chosen = fullest(left | {longest: left[longest] - 1}, room - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for k, n in sorted(chosen.items(), reverse=True):
            rows.append((k, used[k], used[k] + n * times, n, bins, offset))
            used[k] += n * times
            offset += n * k
            left[k] -= n * times
            if not left[k]:
                del left[k]
        bins += times
    return rows


def pack(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """``pieces`` (a stored table with ``length`` of 1 to ``room``) with ``sequence_id`` and ``offset``.

    Pieces without a document id, repeated and tied pieces are packed like any
    other. An empty table gives no rows.
    """
    names = pieces.columns
    order = [F.xxhash64(*[c for c in names if c != "length"]), *[F.col(c) for c in names if c != "length"]]
    grouped = pieces.withColumn("_group", F.pmod(order[0], F.lit(pieces.count() // GROUP_PIECES + 1)))
    sizes = stored(grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")), "length-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # room rows
    plan = pieces.sparkSession.createDataFrame(plan_bins(counts, room), (
        "_length long, _from long, _to long, _each long, _bin long, _offset long"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ranked = (grouped.withColumn("_within", within).join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_start") + F.col("_within")))
    place = F.col("_rank") - F.col("_from")
    nth = place % F.col("_each")
    return ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                       & (F.col("_rank") < F.col("_to"))).select(
        *names, (F.col("_bin") + (place - nth) / F.col("_each")).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None, room: int = 1024) -> DataFrame:
    """``docs`` tokenised, cut and packed; ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(stored(token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), room), "token-pieces"), room)
