"""Finding credentials in text by known forms and by high entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.spans import find

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Bits per character that the best window must reach, by the characters a candidate consists of.
#: 20 random ones have about 3.3 bits in hexadecimal and 4.1 in letters of either case and digits.
LEAST_BITS = ((r"^[0-9a-fA-F-]+$", 3.0), (r"^[A-Z0-9=]+$", 3.5), (r"^[A-Za-z0-9+/_=-]+$", 3.7))
#: A secret mixes digits with letters, or letters of either case; numbers and rules of dashes don't.
MIXED = r"^(?=[^0-9]*+[0-9][^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z][^A-Za-z]*+[A-Za-z])|^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])"
#: Harmless strings of high entropy: UUIDs, paths of words, joined words, runs of the alphabet, placeholders.
#: Groups repeat possessively (``++``): Java's matcher takes these in a loop, and calls itself for each repeat of others.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?(?:[a-z]++[/_-])++[a-z]*+[0-9]{0,4}$",
    r"^(?:[/_+=-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,5}[a-z]{2,}+))++[/_+=-]*+[A-Z]{0,5}[0-9]{0,4}$",
    r"(?i)0123456789|abcdefghij|example|placeholder|xxxxxx",
)


def window_entropy(s: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row of ``s``.

    With c the count of a character, the entropy is log2(w) less the sum of
    c log2(c) over w. As the window moves on, only the counts of the character
    that leaves and of the one that enters change that sum.
    """

    def term(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def count(part: Column, ch: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, ch, F.lit("")))

    def move(state: Column, enters: Column) -> Column:
        held, full = state["held"], F.length(state["held"]) == window
        leaves = F.left(held, F.lit(1))
        rest = F.when(full, F.substring(held, 2, window)).otherwise(held)
        less = count(rest, leaves)
        more = count(rest, enters)
        total = state["sum"] - F.when(full, term(less + 1) - term(less)).otherwise(0.0) + term(more + 1) - term(more)
        now = F.concat(rest, enters)
        return F.struct(now.alias("held"), total.alias("sum"), F.when(F.length(now) == window, F.least(state["best"], total))
                        .otherwise(state["best"]).alias("best"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("best"))
    return F.aggregate(F.split(s, ""), start, move, lambda state: F.log2(F.lit(float(window))) - state["best"] / window)


def _is_random(s: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | s.rlike(pattern)
    least = F.lit(99.0)
    for pattern, bits in reversed(LEAST_BITS):
        least = F.when(s.rlike(pattern), bits).otherwise(least)
    return s.rlike(MIXED) & ~allowed & (window_entropy(s) >= least)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``entropy_spans``: arrays of ``start, rank, end``.

    ``rank`` is the place of the kind in :data:`KINDS`. Values assigned to a
    credential's name have 8 characters or more. High-entropy strings are
    given where no known form overlaps them. A null or empty text has no spans,
    repeated rows get the same, and texts of any length are searched as a whole.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(find(text, ASSIGN, 0, 2), lambda x: F.length(x["hit"]) >= 8)
    base = docs.withColumn("_base", F.concat(assigned, find(text, ACCESS, 1), find(text, HEX, 2)))
    near = lambda c: F.exists("_base", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"]))
    extra = F.filter(find(text, CANDIDATE, 3), lambda c: ~near(c) & _is_random(c["hit"]))
    bare = lambda spans: F.transform(spans, lambda x: F.struct(x["start"], x["rank"], x["end"]))
    return (base.withColumn("entropy_spans", F.sort_array(bare(extra)))
            .withColumn("base_spans", F.sort_array(bare(F.col("_base")))).drop("_base"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["rank"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    number = lambda rank: F.size(F.filter("base_spans", lambda x: x["rank"] == rank)).cast("long")
    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(describe(F.col("base_spans")), 256).alias("base_sha256"),
                        describe(F.sort_array(F.concat("base_spans", "entropy_spans"))).alias("spans"))
