"""Groups of near-duplicate documents by circulant MinHash.

Documents are sets of word shingles.  Two permutations give a whole signature: the
first shuffles the shingles once, and the second, rotated by one place for each
coordinate, provides all the minima.  Documents that agree in a band of coordinates
become candidates, and candidates are compared on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.llm.batches import byte_chunks, map_batches, pa_list
from hirelytics.llm.components import components
from hirelytics.llm.words import shingle_sets
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent, unless a caller names another.
LEAST_PERCENT = 85
#: A pair at the least similarity shares no band once in so many times, at most.
MISSED_ONCE_IN = 25_000
#: Most coordinates of one band.
MOST_ROWS = 8
#: Documents and shingles of one block when a group of candidates is compared.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 1_000_000


def band_sizes(percent: int) -> tuple[int, int]:
    """Bands, and coordinates in each, by which pairs of that similarity are missed
    rarely enough.  Less similar pairs need shorter bands."""
    if not 0 < percent <= 100:
        raise ValueError("the least similarity must be from 1 to 100 percent")
    alike = min(percent, 99) / 100
    rows = min(MOST_ROWS, max(1, round(-1.3 / math.log(alike))))
    return math.ceil(-math.log(MISSED_ONCE_IN) / math.log(1 - alike ** rows)), rows


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The minima of ``size`` rotations of one permutation over the permuted set."""
    first = ((shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(first), 1024):
        second = first[None, i:i + 1024] + turns
        second ^= second >> np.uint32(16)
        second *= np.uint32(0x85EBCA6B)
        second ^= second >> np.uint32(13)
        second *= np.uint32(0xC2B2AE35)
        np.minimum(least, second.min(1), out=least)
    return least


def band_keys(shingles: np.ndarray, count: int, rows: int) -> np.ndarray:
    """One 64-bit key for each of ``count`` bands of the signature."""
    bands = signature(shingles, count * rows).reshape(count, rows).astype(np.uint64)
    keys = np.arange(count, dtype=np.uint64)
    for i in range(rows):
        keys = (keys ^ bands[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def describe_sets(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands) of (doc_id, text).  The digest tells equal
    sets; a text without words has neither digest nor bands."""
    size = band_sizes(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s)
                              else None for s in sets], pa.binary()),
                    pa_list([band_keys(s, *size) if len(s) else s[:0] for s in sets], np.int64)],
                    names=["doc_id", "n_shingles", "digest", "bands"])

    return map_batches(docs, describe, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of two blocks are similar enough, by exact counts: the product of
    0/1 tables of sets and shingles, a few thousand shingles at a time."""
    sizes = [len(s) for s in left + right]
    shingles, where = np.unique(np.concatenate(left + right), return_inverse=True)
    shared = np.bincount(where) > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)[where]
    owner = np.repeat(np.arange(len(sizes)), sizes)[place >= 0]
    place = place[place >= 0]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(place, [low, low + 4096]))
        table = np.zeros((len(sizes), 4096), np.float32)
        table[owner[part], place[part] - low] = 1
        common += table[:len(left)] @ table[len(left):].T
    sizes = np.array(sizes)
    union = sizes[:len(left), None] + sizes[None, len(left):] - common
    return 100 * common >= percent * union


def block_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the similar documents of two blocks of one group (or of
    one): each document to the smallest one that it reaches here."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    ids, first = rows["doc_id"].to_numpy(), rows["block"].to_numpy() == rows["i"].iloc[0]
    if rows["i"].iloc[0] == rows["j"].iloc[0]:
        a = b = np.arange(len(ids))
    else:
        a, b = np.flatnonzero(first), np.flatnonzero(~first)
    if not len(a) or not len(b):
        return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
    x, y = np.nonzero(linked([sets[i] for i in a], [sets[i] for i in b], percent))
    x, y, label = a[x], b[y], ids.copy()
    while True:
        low = label.copy()
        np.minimum.at(low, x, label[y])
        np.minimum.at(low, y, low[x])
        if (low == label).all():
            break
        label = low
    return pd.DataFrame({"a": ids, "b": label})[ids != label]


def near_duplicate_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for (doc_id, text): the smallest doc_id that
    a document reaches over links of similar documents, itself included.  Documents
    are similar if they share at least ``percent`` of all their shingles.

    Equal sets are compared once.  Candidate groups are compared in pairs of blocks
    of bounded size, so even a group that holds a third of all documents is shared
    out over many tasks, and no pairs are listed.  A null text or one without words
    has no shingles and is linked with nothing.
    """
    sets = materialize(describe_sets(docs.select("doc_id", "text"), percent))
    known = sets.filter("digest is not null")
    same = known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = (known.select("doc_id", "digest").join(same.filter("n > 1"), "digest")
              .filter("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    copies = materialize(copies)
    single = known.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")

    # Everything that shares a band with a document is a candidate for its group.
    keys = single.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n"))
    near = (keys.join(shared.filter("n > 1").drop("n"), "band").filter("doc_id != b")
            .select(F.col("doc_id").alias("a"), "b").distinct())
    member = components(near)
    member = member.union(member.select(F.col("component").alias("node"), "component").distinct())
    grouped = member.withColumnRenamed("node", "doc_id").join(
        single.select("doc_id", "n_shingles"), "doc_id")
    blocks = grouped.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    grouped = materialize(grouped.join(blocks, "component").select(
        "doc_id", "component", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_chunks(batch.column(4)):
                found = [s.tobytes() for s in shingle_sets(data, offsets, SHINGLE_WORDS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(found)) for i in range(4)]
                    + [pa.array(found, pa.binary())],
                    names=["doc_id", "component", "blocks", "block", "shingles"])

    full = map_batches(grouped.join(docs.select("doc_id", "text"), "doc_id"), shingles,
                       "doc_id long, component long, blocks int, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (full.select("*", other.alias("other"))
             .select("component", "doc_id", "block", "shingles",
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    links = materialize(pairs.groupBy("component", "i", "j").applyInPandas(
        lambda rows: block_links(rows, percent), "a long, b long"))
    found = components(links.union(copies))
    return (sets.select("doc_id", "n_shingles")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; one of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
