"""Matches of a pattern in a text with their places, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,rank:int,end:int,hit:string>>"


def find(text: Column, pattern: str, rank: int, group: int = 0) -> Column:
    """Leftmost non-overlapping matches: ``start, rank, end`` (code points, end exclusive) and ``hit``, a group.

    The parts between matches and the matches alternate, so their lengths add
    up to the places. A text without a match costs one search.
    """
    hits, named = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), hits.alias("all"), named.alias("hit"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["all"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), x["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def replace_each(text: Column, pattern: str, new) -> Column:
    """``text`` with each match ``m`` of ``pattern`` replaced by ``new(m)``."""
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), hits,
                                               lambda gap, hit: F.array(gap, F.coalesce(hit, F.lit(""))))), "")
    return F.when(text.rlike(pattern), joined).otherwise(text)
