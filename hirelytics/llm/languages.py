"""Language identification for texts that may mix languages.

Every text is taken as a mixture: each of its letter trigrams comes from one of
the learned languages.  Expectation-maximisation estimates the proportions, and
a penalised likelihood decides how many languages the text really needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from hirelytics.llm.batches import (append_by_text, fold, gram_hashes, letters, map_batches,
                                    small_batches, text_chunks)
from hirelytics.sources.tables import read_table

#: Trigrams are hashed into this many classes (as a power of two).
CLASS_BITS = 12
#: Rounds of expectation-maximisation for one set of languages.
ROUNDS = 12
#: A further language must raise the log-likelihood by this many times
#: log(trigrams): half for its free proportion, times the six letters that
#: neighbouring trigrams share, since they are not independent draws.
PENALTY = 3.0
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram class probabilities, one row for each language."""
    names: list[str]
    chances: np.ndarray


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of trigram classes, one row for each text.  Only trigrams around a
    letter count, so digits, symbols and white space say nothing."""
    points, starts = letters(texts, 2)
    classes = gram_hashes(points, 3, CLASS_BITS).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    used = points[1:-1] != 32
    keys = (classes[:len(row)] + (row << CLASS_BITS))[used[:len(row)]]
    return np.bincount(keys, minlength=len(texts) << CLASS_BITS).reshape(len(texts), -1)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Trigram statistics of every language, over all rows that have a text and a
    language.  Each task sums its rows first, so the shuffle carries one row for
    each task, language and trigram class.  Only the profiles reach the driver:
    languages times classes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, 0):
            names = np.array(batch.column(1).to_pylist(), object)
            at = 0
            for run in text_chunks(batch.column(0).to_pylist(), 1 << 20, 256):
                counts = trigram_counts(run)
                here = names[at:at + len(run)]
                for name in set(here):
                    sums[name] = sums.get(name, 0) + counts[here == name].sum(0)
                at += len(run)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [total]})

    used = docs.select(F.col(text), F.col(lang).cast("string")).na.drop()
    totals = (map_batches(used, count, StructType([StructField("lang", StringType()),
                                                    StructField("counts", ArrayType(LongType()))]))
              .select("lang", F.posexplode("counts"))
              .groupBy("lang", "pos").agg(F.sum("col").alias("n"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "n"))).alias("all"))
              .orderBy("lang").select("lang", "all.n").collect())
    counts = np.array([r["n"] for r in totals], float).reshape(len(totals), 1 << CLASS_BITS)
    return LanguageProfiles([r["lang"] for r in totals],
                            (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True))


def proportions(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The language proportions of each row of trigram counts (rows with none get
    zeros).  Sets of languages are nested: the best single language, then the two
    heaviest of the full mixture, and so on, as long as the penalty is earned."""
    counts = counts.astype(np.float32)
    total = counts.sum(1)
    chances = chances.astype(np.float32)
    logs = np.log(chances)
    few, many = len(counts), len(chances)

    def fit(rows: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, share = counts[rows], allowed / allowed.sum(1, keepdims=True)
        size = np.maximum(total[rows], 1)[:, None]
        for _ in range(ROUNDS):
            share = share * ((own / np.maximum(share @ chances, 1e-30)) @ chances.T) / size
        return share, (own * np.log(np.maximum(share @ chances, 1e-30))).sum(1)

    single = counts @ logs.T
    best = np.zeros((few, many), np.float32)
    best[np.arange(few), single.argmax(1)] = 1
    reached = single.max(1)
    open_rows = np.flatnonzero(total > 0)
    if many > 1 and len(open_rows):
        full, _ = fit(open_rows, np.ones((len(open_rows), many), np.float32))
        order = np.argsort(-full, axis=1, kind="stable")
        for size in range(2, many + 1):
            allowed = np.zeros((len(open_rows), many), np.float32)
            np.put_along_axis(allowed, order[:, :size], 1, axis=1)
            share, value = fit(open_rows, allowed)
            better = value - reached[open_rows] > PENALTY * np.log(total[open_rows] + 1)
            rows = open_rows[better]
            best[rows], reached[rows] = share[better], value[better]
            open_rows, order = rows, order[better]
            if not len(rows):
                break
    best[total == 0] = 0
    return best


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (the main language), ``score`` (its share of the
    text, 0 to 1) and ``lang_mix`` (all languages found, heaviest first).

    A null or empty text, or one without a letter, is ``und`` with score 0 and no
    languages, and so is every text if nothing was learned.  Ties go to the
    language whose name sorts first.
    """
    def compute(column: pa.Array) -> list:
        main, score, mix = [], [], []
        for run in text_chunks(column.to_pylist(), 1 << 20, 256):
            if profiles.names:
                shares = proportions(trigram_counts(run), profiles.chances)
            else:
                shares = np.zeros((len(run), 1))
            for share in shares:
                found = [i for i in np.argsort(-share, kind="stable") if share[i] > 0.005]
                main.append(profiles.names[found[0]] if found else UNDETERMINED)
                score.append(min(1.0, float(share[found[0]])) if found else 0.0)
                mix.append([profiles.names[i] for i in found])
        return [pa.array(main, pa.string()), pa.array(score, pa.float64()),
                pa.array(mix, pa.list_(pa.string()))]

    return append_by_text(docs, text, [StructField("lang_pred", StringType()),
                                       StructField("score", DoubleType()),
                                       StructField("lang_mix", ArrayType(StringType()))], compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  Two thirds of the documents teach the
    trigram profiles; those with ``held_out`` set do not and measure accuracy."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.filter(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(True))
    return (identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
            .drop("text"))
