"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct n-grams of a text, scaled by their naive Bayes
log-count ratio (how much likelier a toxic training text holds them than a clean
one).  A logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from hirelytics.llm.batches import (append_by_text, fold, gram_hashes, letters, map_batches,
                                    pa_list, text_chunks)
from hirelytics.sources.tables import read_table

#: Characters in an n-gram (a word's edges count as characters).
GRAM_SIZE = 5
FEATURE_BITS = 20
#: Most training texts of each class; a hash of their ids decides which.
SAMPLE_ROWS = 5000
#: Pseudo-texts that pull the ratio of a rare n-gram towards none.
SMOOTHING = 5.0
#: N-grams with a smaller log-count ratio don't tell the classes apart.
LEAST_RATIO = 0.7
ROUNDS = 300
STEP = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each n-gram class (its log-count ratio is already in it)."""
    weights: np.ndarray
    bias: float


def distinct_grams(texts: list[str]) -> list[np.ndarray]:
    """The distinct n-gram classes of each text, in order; n-grams that begin in
    the blank after a word's blank are left out."""
    points, starts = letters(texts, GRAM_SIZE)
    hashes = gram_hashes(points, GRAM_SIZE, FEATURE_BITS)
    in_word = points[1:len(hashes) + 1] != 32
    found = []
    for lo, hi in zip(starts[:-1], starts[1:]):
        own = np.sort(hashes[lo:hi][in_word[lo:hi]])
        found.append(own[np.diff(own, prepend=own[:1] ^ 1) != 0])
    return found


def fit(grams: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fit on labelled texts, given as their distinct n-gram classes.  If one class
    has no text, every text later gets the other's smoothed share."""
    size, toxic = 1 << FEATURE_BITS, np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    held = {kind: np.zeros(size) for kind in (True, False)}
    for own, kind in zip(grams, toxic):
        held[bool(kind)][own] += 1
    prior = toxic.mean()
    ratio = (np.log((held[True] + SMOOTHING * prior) / toxic.sum())
             - np.log((held[False] + SMOOTHING * (1 - prior)) / (~toxic).sum()))
    strong = np.flatnonzero(np.abs(ratio) > LEAST_RATIO)
    place = np.full(size, -1, np.int32)
    place[strong] = np.arange(len(strong))
    rows = [r[r >= 0] for r in (place[own] for own in grams)]
    at = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratio[strong][at]

    # Gradient descent with a step for each weight; the last entry is the bias.
    weights = np.append(np.full(len(strong), 0.1), 0.0)
    mean, power = np.zeros(len(weights)), np.zeros(len(weights))
    for k in range(1, ROUNDS + 1):
        line = np.bincount(owner, value * weights[at], minlength=len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(line, -30, 30))) - toxic) / len(rows)
        slope = np.append(np.bincount(at, value * error[owner], minlength=len(strong))
                          + 1e-5 * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope ** 2
        weights -= STEP * (mean / (1 - 0.9 ** k)) / (np.sqrt(power / (1 - 0.99 ** k)) + 1e-7)
    full = np.zeros(size, np.float32)
    full[strong] = weights[:-1] * ratio[strong]
    return ToxicityModel(full, float(weights[-1]))


def scores(texts: list[str], model: ToxicityModel) -> np.ndarray:
    line = np.array([model.weights[own].sum(dtype=np.float64) for own in distinct_grams(texts)])
    return 1 / (1 + np.exp(-np.clip(line + model.bias, -500, 500)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
                   ) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic 0 or 1; one row a document) and the texts
    of ``docs`` (doc_id, text).  At most ``sample_rows`` texts of each class take
    part, so their ids are small enough to broadcast and one task can fit them."""
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").na.drop()
    chosen = functools.reduce(DataFrame.union, [
        known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows) for kind in (0, 1)])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in text_chunks(batch.column(0).to_pylist(), 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(at, len(run)), pa_list(distinct_grams(run), np.int32)],
                    names=["toxic", "grams"])
                at += len(run)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        model = fit(list(rows["grams"]), rows["toxic"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic")))
    made = (map_batches(rows, extract, "toxic int, grams array<int>")
            .groupBy().applyInPandas(train, "weights binary, bias double").collect())
    if not made:
        return fit([], np.empty(0))
    return ToxicityModel(np.frombuffer(made[0]["weights"], np.float32), made[0]["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).  A null or
    empty text has no n-grams and gets the score of the model's bias."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def compute(column: pa.Array) -> list:
        own = ToxicityModel(weights.value, bias)
        found = [scores(run, own) for run in text_chunks(column.to_pylist(), 1 << 20)]
        found = np.concatenate(found) if found else np.empty(0)
        return [found, (found >= 0.5).astype(np.int32)]

    return append_by_text(docs, text, [StructField("score", DoubleType()),
                                       StructField("predicted", IntegerType())], compute)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document.  Labels of one document in five
    (``held_out``) are never learned from and measure accuracy."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"),
                          learn_toxicity(docs, labels)).drop("text")
