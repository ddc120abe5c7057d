"""Exact search for the vectors with the highest inner products.

Vectors are taken as sparse rows of weighted terms, one term for each place
with a weight. A task holds a block of candidates as postings: for each term,
which candidates have it, and with what weight. A query's terms are worked off
one at a time, each adding its weighted postings to a dense array of scores.
The best scores of each block are selected there and merged by Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.common import stored

#: Candidates and queries that meet in a task. Both are held there as integers.
CANDIDATES = 8192
QUERIES = 65536
#: The largest score; larger ones count as this.
MOST = 2**63 - 1


def scaled(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight, ``floor(scale * x)``, of every component ``x`` that has a weight."""
    flat = vectors.flatten()
    rows = pc.list_parent_indices(vectors).to_numpy()
    terms = np.arange(len(flat)) - np.repeat(np.flatnonzero(np.diff(rows, prepend=-1)), np.diff(np.flatnonzero(np.diff(rows, prepend=-1, append=-1))))
    weights = np.floor(scale * flat.to_numpy(zero_copy_only=False).astype(float))
    has = weights != 0
    return rows[has], terms[has], weights[has]


def exact_integers(weights: np.ndarray, other: np.ndarray, terms: int) -> np.ndarray:
    """``weights`` as 64-bit integers if no sum of ``terms`` products with ``other`` can leave them, else as Python's."""
    largest = float(np.abs(weights).max(initial=1)) * float(np.abs(other).max(initial=1)) * max(terms, 1)
    return weights.astype(np.int64) if largest < MOST / 2 else np.array([int(w) for w in weights], dtype=object)


class Postings:
    """The candidates that have each term, with their weights; all of them, in order, for a term that most have."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int):
        self.n, self.kind, self.lists = n, weights.dtype, {}
        order = np.argsort(terms, kind="stable")
        rows, terms, weights = rows[order], terms[order], weights[order]
        edges = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:]):
            having, amounts = rows[low:high], weights[low:high]
            if 2 * len(having) > n:
                every = np.zeros(n, dtype=self.kind)
                every[having] = amounts
                having, amounts = slice(None), every
            self.lists[int(terms[low])] = having, amounts

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of one query with all candidates."""
        total = np.zeros(self.n, dtype=self.kind)
        for term, weight in zip(terms.tolist(), weights):
            if term in self.lists:
                having, amounts = self.lists[term]
                total[having] += weight * amounts
        return total if self.kind == np.int64 else np.clip(total, -MOST, MOST).astype(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; of equal ones the earlier."""
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        chosen = np.concatenate([np.flatnonzero(scores > bar), np.flatnonzero(scores == bar)[:k]])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((chosen, -scores[chosen]))][:k]


def _search(k: int, scale: float):
    names = ["query_id", "vec_id", "score"]

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id").combine_chunks()
        ids, asked = candidates["id"].to_pylist(), queries["id"].to_pylist()
        found = []
        if ids and asked:
            rows, terms, weights = scaled(candidates["vector"].combine_chunks(), scale)
            q_rows, q_terms, q_weights = scaled(queries["vector"].combine_chunks(), scale)
            width = int(terms.max(initial=0)) + 1
            postings = Postings(rows, terms, exact_integers(weights, q_weights, width), len(ids))
            q_weights = exact_integers(q_weights, weights, width)
            edges = np.searchsorted(q_rows, np.arange(len(asked) + 1))
            for i, query in enumerate(asked):
                scores = postings.scores(q_terms[edges[i]:edges[i + 1]], q_weights[edges[i]:edges[i + 1]])
                others = [j for j in best(scores, k + 1).tolist() if ids[j] != query][:k]
                found += [(query, ids[j], int(scores[j])) for j in others]
        kinds = queries.schema.field("id").type, candidates.schema.field("id").type, pa.int64()
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, kinds)], names)

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner products with each query: ``query_id, rank, vec_id, score``.

    Components ``x`` count as ``floor(scale * x)``. Queries are the rows where ``is_query`` holds, a
    condition on ``id_col``. Ties go to the smaller id. Rows without an id, and vectors that are null or
    hold null or non-finite components, take no part. Of rows that share an id, the largest vector
    counts. Where vectors differ in length, missing components count as 0. A query finds all other
    vectors if they are fewer than ``k``; an empty table gives no rows. Scores beyond 64 bits
    count as the largest or smallest one within.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = stored(known.groupBy(id_col).agg(F.max(vector_col).alias("vector"))
                  .select(F.col(id_col).alias("id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    parts = math.ceil(rows.count() / CANDIDATES) or 1
    query_parts = math.ceil(rows.where("asks").count() / QUERIES) or 1

    def dealt(side: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row once for every block of the other side, in as many tasks as there are pairs of blocks, or a few more."""
        cells = side.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_parts)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other))
        return cells.repartition(2 * parts * query_parts, "part", "query_part").groupBy("part", "query_part")

    kind = rows.schema["id"].dataType.simpleString()
    found = (dealt(rows.where("asks"), "query_part", query_parts, "part", parts)
             .cogroup(dealt(rows, "part", parts, "query_part", query_parts))
             .applyInArrow(_search(k, scale), f"query_id {kind}, vec_id {kind}, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth one."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
