"""Rules on a document's own words and lines, and on lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.common import GAP, WORD, row_key, small, stored, without

WINDOW = 8
#: A line is boilerplate of its host if more different documents than this have it,
LINE_LIMIT = 20
#: and more than this share of the host's documents, so that what is common in a large table is what is common in a small one.
LINE_SHARE = 0.01
#: A document is depleted if less than this share of its words is left without such lines.
LEFT = 0.2


def _neighbours(values: Column, step: int, join) -> Column:
    """``join`` of each element with the one ``step`` places on; shorter by ``step``."""
    n = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(step + 1), n), join)


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once; ``windows[i]`` starts at word ``i``."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.flatten(_neighbours(placed, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
                                  .otherwise(F.array().cast("array<int>"))))
    starts = F.sort_array(F.array_distinct(twins))
    steps = _neighbours(starts, 1, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(WINDOW), lambda total, x: total + x)


def line_hash(line: Column) -> Column:
    """The hash of a line in lower case with single spaces and no digits."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " ")))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``_lines`` and ``_page``.

    ``_lines`` has the :func:`line_hash` and the words of each line with a word.
    ``_page`` is the hash of all these lines in order. A null text has no words
    and no lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.withColumn("_words", F.array_remove(F.split(text, GAP), ""))
    hashes = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of 2, 4 and 8 words
        hashes = hashes.withColumn("_hashes", _neighbours(F.col("_hashes"), step, lambda a, b: F.xxhash64(a, b)))
    lines = hashes.withColumn("_raw", F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)))
    plain = lines.withColumn("_lines", F.transform("_raw", lambda x: F.struct(
        line_hash(x).alias("line"),
        F.regexp_count(x, F.lit(WORD)).alias("words"))))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    return (plain.withColumn("_page", F.xxhash64(F.col("_lines")["line"]))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_raw") - F.size(F.array_distinct("_raw"))).cast("long"))
            .withColumn("n_repeat_words", F.when(repeats, _covered(F.col("_hashes"))).otherwise(0).cast("long"))
            .drop("_words", "_hashes", "_raw"))


def shared_lines(lines: DataFrame, line_limit: int = LINE_LIMIT, line_share: float = LINE_SHARE) -> DataFrame:
    """Boilerplate of each host: ``host, line`` from rows of ``host, line, page``.

    Copies of a page count as one document, so they don't turn its own
    sentences into boilerplate.
    """
    pages = lines.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    often = (lines.select("host", "line", "page").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
             .where(F.col("n") > line_limit))
    return often.join(pages, "host").where(F.col("n") > line_share * F.col("pages")).select("host", "line")


def measured_rows(docs: DataFrame, id_col: str, text_col: str, host_col: str, line_limit: int) -> tuple[DataFrame, DataFrame]:
    """The :func:`text_measures` of every row, and what rows have of shared lines.

    ``out`` are a row's words in lines that its own host shares, of ``all`` its words, and ``lines`` the hashes
    of its lines that any host shares.
    """
    keyed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    measured = stored(text_measures(keyed).drop("text"), "text-measures")
    lines = measured.select("_id", "_text", F.coalesce("host", F.lit("")).alias("host"), F.col("host").isNull().alias("none"),
                            F.col("_page").alias("page"), F.explode("_lines").alias("l")
                            ).select("_id", "_text", F.struct("none", "host").alias("host"), "page", "l.*")
    known = stored(shared_lines(lines, line_limit), "shared-lines")
    shared = small(known).withColumn("shared", F.lit(True))
    anywhere = small(known.select("line").distinct()).withColumn("anywhere", F.lit(True))
    found = lines.join(anywhere, "line", "left").join(shared, ["host", "line"], "left").groupBy("_id", "_text").agg(
        F.sum(F.when(F.col("shared"), F.col("words")).otherwise(0)).alias("out"), F.sum("words").alias("all"),
        F.collect_set(F.when(F.col("anywhere"), F.col("line"))).alias("lines"))
    return measured, stored(found.where(F.size("lines") > 0), "rows-with-shared-lines")


def verdicts(measured: DataFrame, sharing: DataFrame, left: float) -> DataFrame:
    """Measures and verdict of every row, from :func:`measured_rows`."""
    depleted = stored(sharing.where((1 - left) * F.col("all") < F.col("out")).select("_id", "_text"), "depleted")
    d = small(depleted).select(F.col("_id").alias("d_id"), F.col("_text").alias("d_text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(d, (F.col("_text") == F.col("d_text")) & F.col("_id").eqNullSafe(F.col("d_id")), "left")
            .select("_id", "_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("d_text").isNull()).alias("kept")))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          line_limit: int = LINE_LIMIT, left: float = LEFT) -> DataFrame:
    """Measures and verdict of every row: ``_id, _text``, the measures, ``base_failed, kept``.

    Base rules reject texts under 20 words, and those with over 30 in 100
    words inside repeated 8-word windows. Then lines shared across a host are
    set aside, and a document with less than ``left`` of its words outside
    them is rejected. A null host is a host of its own; rows that repeat id
    and text get the same verdict; an empty table gives no rows.
    """
    return verdicts(*measured_rows(docs, id_col, text_col, host_col, line_limit), left)


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          line_limit: int = LINE_LIMIT, left: float = LEFT) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns, and without the lines that a host shares.

    Such a line goes wherever it stands, so copies of a page on several hosts stay equal. Other lines stay as they are, empty ones included. Rows without a shared line don't change.
    """
    measured, sharing = measured_rows(docs, id_col, text_col, host_col, line_limit)
    rejected = verdicts(measured, sharing, left).where(~F.col("kept")).select("_id", "_text").distinct()
    kept = without(docs, stored(rejected, "rejected"), id_col, text_col)
    s = small(stored(sharing.select("_id", "_text", "lines").dropDuplicates(["_id", "_text"]), "lines-to-remove"))
    same = (F.xxhash64(F.coalesce(kept[text_col], F.lit(""))) == s["_text"]) & kept[id_col].eqNullSafe(s["_id"])
    rest = F.array_join(F.filter(F.split(kept[text_col], "\n"), lambda x: ~F.array_contains(s["lines"], line_hash(x))), "\n")
    text = F.when(s["lines"].isNotNull(), rest).otherwise(kept[text_col]).alias(text_col)
    return kept.join(s, same, "left").select(*[text if c == text_col else kept[c] for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("_id", "doc_id").drop("_text")
