"""Severity of toxic language, by ordinal regression on words and word beginnings.

A cumulative-link model: one weighted sum of the text's features is compared
with ordered thresholds, one between each two neighbouring grades.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.frames import free_name
from sensorwatch.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: A feature value is a rate per so many words; shorter texts count as that long.
PER_WORDS = 50
REMEMBERED_WORDS = 700_000


def word_features(word: str) -> list[str]:
    """The word, and its beginnings, which inflected and joined words share."""
    return [word, *(word[:n] + "*" for n in (5, 7) if len(word) > n)]


def distinct_features(texts: pa.Array) -> pa.Array:
    return pa.array([list({f for w in set(LETTERS.findall((t.as_py() or "").lower())) for f in word_features(w)}) for t in texts], pa.list_(pa.string()))


@dataclass
class SeverityModel:
    """``weights`` by feature; ``thresholds`` between the grades, ascending."""

    weights: dict[str, float]
    thresholds: np.ndarray


class WordWeights(dict):
    """The summed feature weight of every word met, worked out once."""

    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        weight = self[word] = sum(self.features.get(f, 0.0) for f in word_features(word))
        return weight


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_thresholds(x: np.ndarray, grade: np.ndarray, grades: int, penalty: float = 2e-4, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds of greatest penalised likelihood (Adam, full batch)."""
    theta = np.concatenate([np.zeros(x.shape[1]), [1.0], np.zeros(grades - 2)])  # weights, first threshold, log gaps
    first = second = np.zeros_like(theta)
    n = x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(theta[n + 1 :])
        cuts = theta[n] + np.concatenate([[0.0], np.cumsum(gaps)])
        below = np.hstack([np.zeros((len(x), 1)), sigmoid(cuts - (x @ theta[:n])[:, None]), np.ones((len(x), 1))])
        low, high = below[np.arange(len(x)), grade], below[np.arange(len(x)), grade + 1]
        chance = np.maximum(high - low, 1e-9)
        by_cut = np.zeros((len(x), grades + 1))
        by_cut[np.arange(len(x)), grade + 1] += high * (1 - high) / chance
        by_cut[np.arange(len(x)), grade] -= low * (1 - low) / chance
        cut_slope = by_cut[:, 1:-1].mean(axis=0)
        slope = -np.concatenate([x.T @ (low + high - 1) / len(x), [cut_slope.sum()], gaps * cut_slope[::-1].cumsum()[::-1][1:]])
        slope[:n] += penalty * theta[:n]
        slope[n + 1 :] += penalty * theta[n + 1 :]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:n], theta[n] + np.concatenate([[0.0], np.cumsum(np.exp(theta[n + 1 :]))])


def fit_severity(docs: DataFrame, grades: DataFrame, train_docs: int = 6000, most_features: int = 800, least_docs: int = 4) -> SeverityModel | None:
    """Fits the model on about ``train_docs`` graded documents, picked by a hash of their id.

    ``grades`` holds ``doc_id, grade`` with grades from 0 (harmless).  Features
    are the ``most_features`` that set harmful documents apart most clearly.
    None if fewer than two grades occur.
    """
    grades = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    share = min(1.0, train_docs / max(1, grades.count()))
    picked = lambda frame: frame.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    train = picked(docs.select("doc_id", "text")).where("text IS NOT NULL").join(picked(grades), "doc_id")
    sizes = {r.grade: r["count"] for r in train.groupBy("grade").count().collect()}
    harmful = sum(n for g, n in sizes.items() if g > 0)
    harmless = sum(sizes.values()) - harmful
    if not harmful or not harmless:
        return None
    counts = train.select((F.col("grade") > 0).cast("int").alias("harmful"), F.explode(F.arrow_udf(distinct_features, "array<string>")("text")).alias("feature")).groupBy("feature")
    counts = counts.agg(F.sum("harmful").alias("bad"), F.sum(1 - F.col("harmful")).alias("good")).where(F.col("bad") >= least_docs)
    gap = (F.col("bad") / harmful - F.col("good") / harmless) / F.sqrt((F.col("bad") + F.col("good") + 1) / (harmful + harmless))
    features = [r.feature for r in counts.orderBy(gap.desc(), "feature").limit(most_features).collect()]
    number = {f: i for i, f in enumerate(features)}

    @F.arrow_udf("array<struct<i: int, x: double>>")
    def rates(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = LETTERS.findall((text.as_py() or "").lower())
            hits = [number[f] for w in words for f in word_features(w) if f in number]
            i, n = np.unique(np.array(hits, dtype=int), return_counts=True)
            out.append([{"i": int(a), "x": float(b)} for a, b in zip(i, n * PER_WORDS / max(PER_WORDS, len(words)), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("i", pa.int32()), ("x", pa.float64())])))

    rows = train.select("grade", rates("text").alias("rates")).collect()  # train_docs rows with a few numbers each
    x = np.zeros((len(rows), len(features)), dtype=np.float32)
    for r, row in enumerate(rows):
        for i, value in row.rates:
            x[r, i] = value
    weights, thresholds = fit_thresholds(x, np.array([r.grade for r in rows]), max(sizes) + 1)
    return SeverityModel({f: float(w) for f, w in zip(features, weights, strict=True)}, thresholds)


def severity(text: Column, model: SeverityModel | None) -> Column:
    """Expected grade of a text and its chance of any harm: struct ``severity, harm``.

    Both are 0 for a text without letters, and where there is no model.
    """
    if model is None:
        return F.struct(F.lit(0.0).alias("severity"), F.lit(0.0).alias("harm"))
    weights = WordWeights(model.weights)

    @F.arrow_udf("struct<severity: double, harm: double>")
    def score(texts: pa.Array) -> pa.Array:
        sums = np.zeros(len(texts))
        for row, text in enumerate(texts):
            words = LETTERS.findall((text.as_py() or "").lower())
            sums[row] = sum(map(weights.__getitem__, words)) * PER_WORDS / max(PER_WORDS, len(words)) if words else -np.inf
        above = sigmoid(sums[:, None] - model.thresholds)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["severity", "harm"])

    return score(F.coalesce(text, F.lit("")))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from reviewers' flags: 0 harmless, 1 toxic, 2 toxic and of low quality."""
    return labels.where("toxic IS NOT NULL").select("doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade"))


def drop_toxic(docs: DataFrame, labels: DataFrame, most_harm: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is likelier harmless than not, with all their columns."""
    name = free_name(docs, "severity")
    scored = docs.withColumn(name, severity(F.col("text"), fit_severity(docs, label_grades(labels))))
    return scored.where(F.col(name)["harm"] < most_harm).drop(name)


def grade_toxicity(docs: DataFrame, labels: DataFrame, most_harm: float = 0.5) -> DataFrame:
    """Severity of each document: ``doc_id, severity, harm, toxic, kept``, a row per input row.

    ``severity`` is the expected grade, ``harm`` the chance of any grade above 0.
    Null and empty texts are harmless.
    """
    scored = docs.select("doc_id", severity(F.col("text"), fit_severity(docs, label_grades(labels))).alias("found"))
    return scored.select("doc_id", "found.*", (F.col("found.harm") >= most_harm).alias("toxic"), (F.col("found.harm") < most_harm).alias("kept"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the reviewed ones in ``labels``."""
    return grade_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
