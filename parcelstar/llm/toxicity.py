"""How severely toxic a text is, by cumulative-link ordinal regression.

The log-odds that a text's grade exceeds threshold j are its score less
theta_j. All thresholds share one weight for each word and each beginning of
words, so inflected forms support each other. A score is the sum of the weights
of the different ones in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.common import stored

#: Labelled documents that the model is fitted on, of each grade at most, and features that it has.
SAMPLE = 4000
FEATURES = 20000
#: Standard errors by which the mean grade of a feature's documents must differ from that of all.
SIGNIFICANT = 3
#: Letters in the beginning of a longer word that is a feature too.
BEGINNING = 4
WORDS = re.compile(r"[^\W\d_]{2,}")


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case, and their beginnings, marked by an asterisk."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {w[:BEGINNING] + "*" for w in words if len(w) > BEGINNING}


class SeverityModel:
    """Shared word weights and ordered thresholds."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, text: str | None) -> np.ndarray:
        """The chance that the grade exceeds each threshold."""
        score = sum(self.weights[w] for w in words_of(text) & self.weights.keys())
        return 1 / (1 + np.exp(self.thresholds - score))


def fit_ordinal(features: list[list[int]], grades: np.ndarray, width: int, levels: int, ridge: float = 1.0,
                steps: int = 1500, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the cumulative-link likelihood, by Adam on all rows at once.

    ``ridge`` is the penalty on squared weights against the likelihood of one row, so it restrains
    rare features most.

    The first threshold is free and the others lie a positive step above the
    one before, so they stay in order.
    """
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    col = np.fromiter((i for f in features for i in f), dtype=np.int64, count=len(row))
    share = np.clip([(grades > j).mean() for j in range(levels - 1)], 1e-3, 1 - 1e-3)
    theta = np.log((1 - share) / share)
    params = np.concatenate([np.zeros(width), theta[:1], np.log(np.maximum(np.diff(theta), 0.1))])
    balance = (len(grades) / levels / np.maximum(np.bincount(grades, minlength=levels), 1))[grades]
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:width], np.exp(params[width + 1:])
        cuts = np.concatenate([[-np.inf], params[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, w[col], minlength=len(features))
        low, high = (1 / (1 + np.exp(-np.clip(cuts[grades + k] - score, -40, 40))) for k in (0, 1))
        inside = np.maximum(high - low, 1e-9)
        d_low, d_high = low * (1 - low) / inside * balance, high * (1 - high) / inside * balance
        by_cut = (np.bincount(grades, -d_high, minlength=levels)[:-1] + np.bincount(grades, d_low, minlength=levels)[1:]) / len(grades)
        grad = np.concatenate([np.bincount(col, (d_high - d_low)[row], minlength=width) / len(grades) + ridge / len(grades) * w, [by_cut.sum()],
                               np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:width], params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1:]))])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([sorted(words_of(t)) for t in batch.column(1).to_pylist()], pa.list_(pa.string()))],
            ["grade", "words"])


def sampled(graded: DataFrame, sample: int = SAMPLE, seed: int = 7) -> DataFrame:
    """About ``sample`` rows of each ``grade`` at most, stored, so a lost executor can't draw others. Rows without a grade are left out."""
    known = graded.where(F.col("grade").isNotNull()).withColumn("grade", F.col("grade").cast("int"))
    counts = {r["grade"]: r["count"] for r in known.groupBy("grade").count().collect()}
    return stored(known.sampleBy("grade", {g: min(1.0, sample / n) for g, n in counts.items()}, seed), "graded-sample")


def fit_severity(labelled: DataFrame, features: int = FEATURES) -> SeverityModel:
    """A model of ``grade`` (0 and up, without gaps) by ``text``, from a sample that one machine can fit (see :func:`sampled`).

    Its features are the words and beginnings whose documents' mean grade differs most from that of all.
    Rows without a grade are left out, equal rows count once, and a null text has no words. With one grade
    only every text gets it, and without any row the lowest.
    """
    known = labelled.where(F.col("grade").isNotNull()).select(F.col("grade").cast("int").alias("grade"), "text")
    rows = stored(known.dropDuplicates().mapInArrow(_word_sets, "grade int, words array<string>"), "graded-words")
    highest = rows.agg(F.min("grade").alias("low"), F.max("grade").alias("high")).first()
    if highest["low"] == highest["high"]:
        return SeverityModel({}, np.full(highest["high"] or 0, -np.inf))
    all_ = rows.agg(F.avg("grade").alias("mean"), F.var_pop("grade").alias("variance")).first()
    gain = F.count("*") * (F.avg("grade") - all_["mean"]) ** 2 / all_["variance"]
    words = (rows.select("grade", F.explode("words").alias("word")).groupBy("word").agg(gain.alias("gain"))
             .where(F.col("gain") >= SIGNIFICANT**2).orderBy(F.desc("gain"), "word").limit(features).collect())
    index = {r["word"]: i for i, r in enumerate(words)}

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[index[w] for w in words if w in index] for words in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(pa.int32()))], ["grade", "known"])

    data = rows.mapInArrow(numbers, "grade int, known array<int>").collect()
    weights, thresholds = fit_ordinal([r["known"] for r in data], np.array([r["grade"] for r in data]),
                                      len(index), highest["high"] + 1)
    return SeverityModel(dict(zip(index, weights.tolist())), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the expected ``severity``, the likeliest side of each threshold as ``grade``,
    and whether that is the highest grade, ``toxic``.

    A null or empty text is scored by the thresholds alone. Every row is scored, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.above(t) for t in batch.column(1).to_pylist()]
            grades = [int((p > 0.5).sum()) for p in above]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(p.sum()) for p in above], pa.float64()), pa.array(grades, pa.int32()),
                 pa.array([0 < g == len(p) for g, p in zip(grades, above)], pa.bool_())], ["doc_id", "severity", "grade", "toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, severity double, grade int, toxic boolean")


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of every document. Grades: 0 sound, 1 of low quality, 2 toxic.

    Labels are sampled by themselves, and only then are their texts looked up, so no other text is moved.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    chosen = sampled(labels.select("doc_id", F.when(F.col("toxic") == 1, 2).otherwise(1 - F.col("quality")).alias("grade")))
    return score_severity(docs, fit_severity(docs.join(F.broadcast(chosen), "doc_id")))
