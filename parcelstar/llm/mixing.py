"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is made of blocks of equally many words. Blocks go to the sources, and
a source's blocks to its shards, by highest quotients, so every shard has a
whole number of blocks of each source. A shard's documents of a source then
stand in a seeded order, and the quota is read off from the start, a second
time if it is larger than what there is.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.common import WORD, row_key, small, stored

BLOCK_WORDS = 32
#: A shard has about so many words of input, and there are at most so many shards.
SHARD_WORDS = 200_000
MOST_SHARDS = 4096
#: A source is dealt to so few shards that each has about so many of its documents, as one of them is cut.
SHARD_DOCS = 100


def sainte_lague(votes: Sequence[float], seats: int) -> np.ndarray:
    """Seats for each of ``votes``: the next one always goes to the highest votes / (2 seats + 1).

    Ties go to the earlier entry. Most seats are given at once by rounding at
    a quotient low enough not to exceed ``seats``; at most one for each entry
    is left to give one by one.
    """
    votes = np.asarray(votes, dtype=float)
    if not votes.sum() or not seats:
        return np.zeros(len(votes), dtype=np.int64)
    some = int((votes > 0).sum())
    given = np.floor(votes * max(0.0, seats - some / 2) / votes.sum() + 0.5 - 1e-9).astype(np.int64)
    heap = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, given)) if v]
    heapq.heapify(heap)
    for _ in range(seats - int(given.sum())):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * given[i] + 1), i))
    return given


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float = 2.0) -> list[float]:
    """``budget`` shared by ``weights``; what exceeds ``most`` times a source's size is shared again."""
    out, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n and weights[i]}
    while open_:
        share = max(0.0, budget - sum(out)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else share * weights[i]
        open_ = open_ - full if full else set()
    return out


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, most: float = 2.0,
        seed: str = "mix", id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes: ``_id, _text, size, source_size, target, taken``.

    Sources in order of their names (code points, null last) have ``weights``
    in turn, and share ``budget_share`` of all words. A document is taken
    whole, whole twice, or not, but for one in each shard and source, which is
    cut. Sources without words get nothing, and empty documents give nothing.
    Rows that repeat id and text are taken like different ones. An empty table
    gives no rows. One row for each source comes to the driver: a mix is
    specified by source.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(*row_key(id_col, text_col), F.col(source_col).alias("_source"),
                              F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")), "mix-sizes")
    known = rows.groupBy("_source").agg(F.sum("size").alias("n"), F.count("*").alias("docs")).orderBy(F.asc_nulls_last("_source")).collect()
    sizes = [r["n"] for r in known]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget_share * sum(sizes), most)
    blocks = sainte_lague(goal, round(sum(goal) / BLOCK_WORDS))
    shards = min(MOST_SHARDS, sum(sizes) // SHARD_WORDS + 1)
    shares = docs.sparkSession.createDataFrame(
        [(i, r["_source"], r["n"], float(t), int(b), min(shards, r["docs"] // SHARD_DOCS + 1)) for i, (r, t, b) in enumerate(zip(known, goal, blocks))],
        "_nr int, _name string, source_size long, target double, _blocks long, _shards long")
    order = F.xxhash64(F.lit(seed), "_id", "_text")
    dealt = (rows.join(F.broadcast(shares), F.col("_source").eqNullSafe(F.col("_name")))
             .withColumn("_order", order).withColumn("_shard", F.pmod(F.xxhash64("_order"), F.col("_shards")).cast("int")))

    def quotas(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("_shard")
        return cells.assign(_quota=sainte_lague(cells["_words"], int(cells["_blocks"].iloc[0])))[["_nr", "_shard", "_words", "_quota"]]

    cells = dealt.groupBy("_nr", "_shard", "_blocks").agg(F.sum("size").alias("_words"))
    quota = small(stored(cells.groupBy("_nr").applyInPandas(quotas, "_nr int, _shard int, _words long, _quota long"), "quotas"))
    before = F.sum("size").over(Window.partitionBy("_nr", "_shard").orderBy("_order", "_id", "_text")
                                .rowsBetween(Window.unboundedPreceding, -1))
    placed = dealt.withColumn("_before", F.coalesce(before, F.lit(0))).join(quota, ["_nr", "_shard"])
    words = F.least(F.col("_quota") * BLOCK_WORDS, F.floor(most * F.col("_words")))
    full = F.when(F.col("_words") > 0, F.floor(words / F.col("_words"))).otherwise(0)
    rest = words - full * F.col("_words") - F.col("_before")
    taken = full * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("_id", "_text", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as often as :func:`mix` takes them; a document that it cuts is taken whole or left, whichever is nearer."""
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = mix(docs, id_col=id_col, text_col=text_col, source_col=source_col).where("size > 0").select("_id", "_text", times.alias("_times"))
    # Rows that repeat id and text can't be told apart: each gets the mean of what they get together.
    plan = stored(plan.groupBy("_id", "_text").agg(F.round(F.avg("_times")).cast("int").alias("_times")).where("_times > 0"), "mix-plan")
    p = small(plan)
    chosen = docs.join(p, (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == p["_text"]) & docs[id_col].eqNullSafe(p["_id"]))
    row = F.struct(*[docs[c] for c in docs.columns])
    return chosen.select(F.explode(F.array_repeat(row, p["_times"])).alias("row")).select("row.*")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents takes of each."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("_id", "doc_id").drop("_text")
