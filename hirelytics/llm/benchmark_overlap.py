"""Passages of test questions and answers in documents.

All windows of test words go into one Aho-Corasick automaton, which reads each normalised
text once and finds every window in it.  Matches are mapped back to the original text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.llm.batches import byte_chunks, map_batches
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

WINDOW_WORDS = 10
#: Characters of windows in one automaton, which takes about 60 bytes for each.  More windows
#: are dealt into several automata.
AUTOMATON_CHARS = 3_000_000
#: A byte that no UTF-8 text holds stands between texts.
_BETWEEN = 255
#: Each byte in normalised text: A-Z as a-z, other letters and digits as they are, a line break
#: between texts, and a space for the rest.
_NORMAL = np.array([b + 32 if 65 <= b <= 90 else 10 if b == _BETWEEN
                    else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class NormalTexts:
    """Normalised texts: words between single spaces, and where they stood before."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """``data`` holds the UTF-8 bytes of all texts, which begin (and end) at ``offsets``."""
        marks = np.tile(np.array([32, _BETWEEN, 32], np.uint8), len(offsets))
        normal = _NORMAL[np.insert(data, np.repeat(offsets, 3), marks)]
        solid = normal != 32
        places = np.flatnonzero(solid | np.concatenate(([True], solid[:-1])))
        normal = normal[places]
        #: One character for each byte, so that places in it are places in the bytes.
        self.text = normal.tobytes().decode("latin-1")
        begins = np.concatenate(([False], normal[:-1] == 32)) & (normal > 32)
        #: For each place the number of words that began before or at it.
        self.words_until = np.cumsum(begins, dtype=np.int32)
        ends = np.flatnonzero((normal[:-1] > 32) & (normal[1:] == 32))
        starts = places[begins]
        text = np.searchsorted(offsets + 3 * np.arange(len(offsets)), starts, side="right") - 1
        shift = 3 * (text + 1)
        #: The text of each word, and where in ``data`` the word begins and ends.
        self.text_of_word, self.starts, self.ends = text, starts - shift, places[ends] + 1 - shift


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(window, items): each window of test words, with the ids (as text) of its items.  An
    item with fewer words than a window is one window; one without words has none."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, data, offsets in byte_chunks(batch.column(1)):
                made, owners = [], []
                for item, text in zip(ids[row:], NormalTexts(data, offsets).text.split("\n")[1:-1]):
                    words = [w for w in text.split(" ") if w]
                    for i in range(max(min(1, len(words)), len(words) - WINDOW_WORDS + 1)):
                        made.append(f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode("latin-1"))
                        owners.append(item)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made, pa.binary()), pa.array(owners, pa.string())], names=["window", "item"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    return (map_batches(items, windows, "window binary, item string")
            .groupBy("window").agg(F.collect_set("item").alias("items")))


class Finder:
    """Finds windows in texts."""

    def __init__(self, windows: list[tuple[bytes, list[str]]]):
        self.items = sorted({item for _, items in windows for item in items})
        number = {item: i for i, item in enumerate(self.items)}
        self.sizes = np.array([w.count(b" ") - 1 for w, _ in windows], np.int64)
        self.firsts = np.concatenate(([0], np.cumsum([len(items) for _, items in windows]))).astype(int)
        self.owners = np.array([number[i] for _, items in windows for i in items], np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (window, _) in enumerate(windows):
            self.automaton.add_word(window.decode("latin-1"), i)
        self.automaton.make_automaton()

    def find(self, texts: NormalTexts) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Whether each word lies in a window, and each text with the items found in it."""
        hit = np.zeros(len(texts.starts) + 1, np.int64)
        if not self.items:
            return hit[:-1] > 0, []
        found = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(texts.text)), np.int64)
        ends, windows = texts.words_until[found[::2]], found[1::2]
        np.add.at(hit, ends - self.sizes[windows], 1)
        np.add.at(hit, ends, -1)
        pairs = np.unique(texts.text_of_word[ends - 1] * len(self.sizes) + windows)
        text, window = np.divmod(pairs, len(self.sizes))
        pairs = {(t, i) for t, w in zip(text.tolist(), window.tolist())
                 for i in self.owners[self.firsts[w]:self.firsts[w + 1]].tolist()}
        return np.cumsum(hit[:-1]) > 0, sorted(pairs)


def _scan(docs: DataFrame, windows: list[tuple[bytes, list[str]]]) -> DataFrame:
    """``docs`` with its last column, the text, replaced by n_words, words and items."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    kept = docs.columns[:-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value)
        for batch in batches:
            for row, data, offsets in byte_chunks(batch.column(len(kept))):
                texts, rows = NormalTexts(data, offsets), len(offsets) - 1
                hit, pairs = finder.find(texts)
                words, items = [[] for _ in range(rows)], [[] for _ in range(rows)]
                if pairs:
                    points = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
                    for w in np.flatnonzero(hit).tolist():
                        text = texts.text_of_word[w]
                        words[text].append(
                            {"start": int(points[texts.starts[w]] - points[offsets[text]]),
                             "end": int(points[texts.ends[w]] - points[offsets[text]])})
                for text, item in pairs:
                    items[text].append(finder.items[item])
                span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, rows) for i in range(len(kept))]
                    + [pa.array(np.bincount(texts.text_of_word, minlength=rows)),
                       pa.array(words, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                    names=[*kept, "n_words", "words", "items"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return map_batches(docs, scan, schema + ", n_words long, words array<struct<start:int,end:int>>, "
                                            "items array<string>")


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find windows of the (item_id, text) of ``benchmark`` in (doc_id, text).

    A-Z count as a-z; a word is a run of ASCII letters, digits and characters beyond ASCII.
    Returns doc_id, n_words, words (start and end, in characters, of each word that lies in a
    window) and items (ids, as text, of the items with such windows, in no set order).  Each
    row of ``docs`` gives one row, repeated ones too.  A null text has no words; an item
    without an id goes by an empty one.  An empty benchmark finds nothing.
    """
    windows = materialize(item_windows(benchmark))
    chars = windows.agg(F.sum(F.length("window"))).first()[0] or 0
    parts = -(-chars // AUTOMATON_CHARS) or 1
    docs = docs.select("doc_id", "text")
    if parts > 1:
        docs = materialize(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text"))
    found = None
    for part in range(parts):
        own = windows.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        # At most about AUTOMATON_CHARS characters at a time.
        scanned = _scan(docs, [(bytes(w), list(i)) for w, i in own.collect()])
        found = found.unionByName(scanned) if found else scanned
    if parts > 1:
        found = found.groupBy("row", "doc_id").agg(
            F.first("n_words").alias("n_words"),
            *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("words", "items")])
    return found.select("doc_id", "n_words", "words", "items")


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in test questions and answers, and in which."""
    found = find_benchmark(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("words") > 0).alias("contaminated"))
