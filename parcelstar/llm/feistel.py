"""Keyed permutations of whole numbers as Spark expressions.

A Feistel network permutes the cells of a grid with at least ``n`` cells;
walking a cycle until it comes back below ``n`` gives a permutation of
``0 .. n-1``. It needs no table, so any row's image can be computed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6
#: Steps of a walk. The grid is larger than n by less than its side, so a step stays outside with
#: a chance of about 1/sqrt(n): below 1e-50 for this many, and a small grid has no longer walk.
STEPS = 40


def secret_hash(key: Column, i: Column, half: Column) -> Column:
    """60 bits of a SHA-256 over all three, from which nobody can tell the key."""
    return F.conv(F.left(F.sha2(F.concat_ws(":", key, i, half), 256), F.lit(15)), 16, 10).cast("long")


def mix(a: Column, b: Column, rows: Column | int, cols: Column | int, key: Column, hashed=F.xxhash64) -> Column:
    """The cell ``(a, b)`` of a grid of ``rows`` by ``cols`` after the network, as a struct of longs.

    Each round adds a keyed hash of one half to the other half, in turn. Where the key must stay secret, ``hashed`` is :func:`secret_hash`.
    """
    rows, cols = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (rows, cols))

    def turn(p: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(F.pmod(p["a"] + F.pmod(hashed(key, i, p["b"]), rows), rows).alias("a"),
                                           p["b"].alias("b"))).otherwise(
            F.struct(p["a"].alias("a"), F.pmod(p["b"] + F.pmod(hashed(key, i, p["a"]), cols), cols).alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)),
                       F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), turn)


def _pass(x: Column, rows: int, cols: int, key: Column, hashed) -> Column:
    return F.transform(F.array(mix((x - x % cols).cast("decimal(20,0)") / cols, x % cols, rows, cols, key, hashed)),
                       lambda p: p["a"] * cols + p["b"])[0]


def permute(x: Column, n: int, key: Column, hashed=F.xxhash64) -> Column:
    """The image of ``x`` (0 to ``n`` - 1) under the permutation that ``key`` names; null stays null."""
    if n <= 1:
        return x.cast("long")
    rows = math.isqrt(n - 1) + 1
    cols = -(-n // rows)
    first = _pass(x.cast("long"), rows, cols, key, hashed)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), first,
                         lambda y, _: F.when(y < n, y).otherwise(_pass(y, rows, cols, key, hashed)))
    return F.when(walked < n, walked).when(x.isNotNull(), F.raise_error(F.lit("cycle walk too long")).cast("long"))
