"""Removal of passages that occur more than once in a whole corpus.

Every byte that a repeated 200-byte string covers goes.  Such a string, wherever it
stands, has the same least byte-gram by hash, its anchor.  Anchors that occur once
need no further look.  The surroundings of the others are dealt into shards by
anchor, and each shard finds its repeated strings by external suffix sorting.  An
anchor in a common line has too many different surroundings for one shard, so its
strings get longer anchors, which reach beyond the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.llm.batches import BROADCAST_IDS, byte_chunks, map_batches
from hirelytics.llm.suffix_order import repeated_starts
from hirelytics.llm.words import range_hashes, window_hashes
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

PASSAGE_BYTES = 200
#: Bytes of an anchor.
GRAM_BYTES = 40
#: Repeated anchors in one shard, about; each brings some hundred bytes to sort.
SHARD_MARKS = 15_000
#: How much shorter than a string its anchor is, if the one before has more different
#: surroundings than a shard takes.  Large steps come first, as each string of a common line
#: is sorted once for each anchor that covers it.  The last anchor is the string itself.
SHORTER_BYTES = (40, 10, 1)
#: Anchors that one step makes longer at most, the most frequent first (8 bytes each are
#: sent to all tasks).
MOST_LENGTHENED = 200_000
_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of all texts: (hash, first start, number of starts, place), where all
    200-byte strings from those neighbouring starts share the anchor at that place.

    Of equal hashes the last one counts, which depends on the string alone.
    """
    empty = np.empty(0, np.int64)
    usable = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= PASSAGE_BYTES)
    if not len(long):
        return empty, empty, empty, empty
    np.add.at(usable, offsets[long], 1)
    np.add.at(usable, offsets[long + 1] - PASSAGE_BYTES + 1, -1)
    hashes = window_hashes(data, GRAM_BYTES)
    least = hashes | _PLACE
    least -= np.arange(len(hashes), dtype=np.uint64) & _PLACE
    width, size = PASSAGE_BYTES - GRAM_BYTES + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - width + size], least[width - size:])
    ok = np.cumsum(usable[:len(least)]) > 0
    new = ok & np.concatenate(([True], (least[1:] != least[:-1]) | ~ok[:-1]))
    first = np.flatnonzero(new)
    ends = np.flatnonzero(np.concatenate((new[1:] | ~ok[1:], [True])) & ok) + 1
    place = first + ((_PLACE - (least[first] & _PLACE)).astype(np.int64) - first) % (1 << 28)
    return hashes[place].view(np.int64), first, ends - first, place


def lengthen(data: np.ndarray, found: tuple[np.ndarray, ...], crowded: np.ndarray, shorter: int
             ) -> tuple[np.ndarray, ...]:
    """``found`` (as from ``anchors``) with longer anchors for the strings of those in
    ``crowded``.  The new anchor begins at the string's first byte whose distance to the old
    one is a multiple of ``shorter``, which depends on the string alone."""
    hit = np.isin(found[0], crowded)
    if not hit.any():
        return found
    _, first, count, place = (x[hit] for x in found)
    most, least = (place - first) // shorter, (place - first - count + 1) // shorter
    run = np.repeat(np.arange(len(first)), most - least + 1)
    step = np.arange(len(run)) - np.searchsorted(run, run)
    begin = place[run] - (most[run] - step) * shorter
    start = np.maximum(first[run], begin - shorter + 1)
    size = np.minimum(first[run] + count[run] - 1, begin) - start + 1
    grams = range_hashes(data, begin, begin + PASSAGE_BYTES - shorter + 1, exact=True).view(np.int64)
    return tuple(np.concatenate((old[~hit], new)) for old, new in zip(found, (grams, start, size, begin)))


def find_anchors(docs: DataFrame, crowded: list[np.ndarray] = (), surroundings: bool = False) -> DataFrame:
    """(gram, doc_id, start, starts) for (doc_id, text), on request with a hash of the text
    that the anchor's strings cover.  ``crowded`` has the anchors to make longer, step by step."""
    steps = docs.sparkSession.sparkContext.broadcast(list(zip(crowded, SHORTER_BYTES)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_chunks(batch.column(1)):
                found = anchors(data, offsets)
                for grams, shorter in steps.value:
                    found = lengthen(data, found, grams, shorter)
                grams, first, count, _ = found
                owner = np.searchsorted(offsets, first, side="right") - 1
                columns = {
                    "gram": grams, "doc_id": batch.column(0).take(pa.array(row + owner)),
                    "start": first - offsets[owner], "starts": count.astype(np.int32)}
                if surroundings:
                    columns["around"] = range_hashes(
                        data, first, first + count + PASSAGE_BYTES - 1, exact=True).view(np.int64)
                yield pa.RecordBatch.from_pydict(columns)

    return map_batches(docs, find, "gram long, doc_id long, start long, starts int"
                       + (", around long" if surroundings else ""))


def repeated_anchors(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The anchors of (doc_id, text), and how often those that recur do (gram, n).  None has
    many more different surroundings than a shard takes."""
    crowded: list[np.ndarray] = []
    while True:
        found = find_anchors(docs, crowded)
        repeated = materialize(found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1"))
        if len(crowded) == len(SHORTER_BYTES):
            return found, repeated
        often = materialize(repeated.filter(F.col("n") > SHARD_MARKS).orderBy(F.desc("n"), "gram")
                            .limit(MOST_LENGTHENED).select("gram"))
        if often.isEmpty():
            return found, repeated
        # Copies of one passage have the same surroundings, which a shard gets only once.
        many = (find_anchors(docs, crowded, surroundings=True).join(F.broadcast(often), "gram")
                .groupBy("gram").agg(F.approx_count_distinct("around").alias("n"))
                .filter(F.col("n") > SHARD_MARKS).select("gram").toArrow())
        if not len(many):
            return found, repeated
        crowded.append(many.column(0).to_numpy())


def repeated_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """For each different context of a shard, the runs of starts (from, count) whose
    200-byte strings occur again in it, in another context or in a copy of it."""
    again = set(rows["context_key"][rows["context_key"].duplicated() | rows["context"].isna()])
    rows = rows[rows["context"].notna()].drop_duplicates("context_key")
    keys, parts = rows["context_key"].to_numpy(), list(rows["context"])
    sizes = np.array([len(x) for x in parts])
    # Symbol 0 ends each context; bytes are 1 to 256.
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int16) + 1
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    text[begins + sizes] = 0
    found = repeated_starts(text, PASSAGE_BYTES)
    out = []
    for key, begin, size in zip(keys, begins, sizes):
        hits = found[begin:begin + size - PASSAGE_BYTES + 1]
        if key in again:
            out.append((key, 0, len(hits)))
        elif hits.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hits.astype(np.int8), [0]))))
            out += [(key, a, b - a) for a, b in zip(edges[::2], edges[1::2])]
    return pd.DataFrame(out, columns=["context_key", "first", "count"]).astype("int64")


def contexts(marked: DataFrame) -> DataFrame:
    """(context_key, gram, context) for documents with the places of their repeated
    anchors.  An anchor's context is the text that its 200-byte strings cover.  A task
    gives the bytes of a context once; if it meets it again, it says so once, without
    the bytes.  So copies don't swell the shard of a passage that is everywhere."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        again: set[int] = set()
        for batch in batches:
            for data, _, _, begin, end, keys, grams in context_ranges(batch):
                raw, out = data.tobytes(), []
                for key, gram, a, b in zip(keys.tolist(), grams.tolist(), begin, end):
                    if key not in met:
                        met.add(key)
                        out.append((key, gram, raw[a:b]))
                    elif key not in again:
                        again.add(key)
                        out.append((key, gram, None))
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.binary())], names=["context_key", "gram", "context"])

    return map_batches(marked, cut, "context_key long, gram long, context binary")


def context_places(marked: DataFrame) -> DataFrame:
    """(context_key, doc_id, start): where each context stands."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, owner, start, _, _, keys, _ in context_ranges(batch):
                yield pa.RecordBatch.from_pydict({
                    "context_key": keys, "doc_id": batch.column(0).take(pa.array(owner)),
                    "start": start})

    return map_batches(marked, place, "context_key long, doc_id long, start long")


def context_ranges(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of rows (doc_id, text, marks): the bytes, and for each mark its row, its
    start in the text, the range and key of its context, and its anchor."""
    for row, data, offsets in byte_chunks(batch.column(1)):
        own = batch.column(2).slice(row, len(offsets) - 1)
        marks = own.flatten()
        owner = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        start, count, gram = (marks.field(i).to_numpy() for i in range(3))
        begin = offsets[owner] + start
        end = begin + count + PASSAGE_BYTES - 1
        yield (data, row + owner, start, begin, end,
               range_hashes(data, begin, end, exact=True).view(np.int64), gram)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """For (doc_id, text) the texts that lost something: doc_id, ``kept`` (the remaining
    bytes), ``text`` (the same without parts of characters), ``n_removed``, ``n_spans``.  Strings are judged on the input, across and
    within documents.  Null texts and those under 200 bytes never lose anything."""
    docs = docs.select("doc_id", "text")
    found, repeated = repeated_anchors(docs)
    marks = materialize(found.join(repeated.select("gram"), "gram").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "starts", "gram")).alias("marks")))
    size = marks.agg(F.count("*").alias("rows"), F.sum(F.size("marks")).alias("marks")).first()
    if size["rows"] <= BROADCAST_IDS:
        # Else the join below moves all texts instead of the marked ones.
        docs = docs.join(F.broadcast(marks.select("doc_id")), "doc_id", "left_semi")
    marked = materialize(docs.join(marks, "doc_id").select("doc_id", "text", "marks"))
    shards = (size["marks"] or 0) // SHARD_MARKS + 1
    runs = (contexts(marked).groupBy(F.pmod(F.xxhash64("gram"), F.lit(shards)))
            .applyInPandas(repeated_in_shard, "context_key long, first long, count long"))
    spans = (context_places(marked).join(runs, "context_key")
             .groupBy("doc_id").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("first")).alias("start"), "count")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                data = np.frombuffer(text.encode(), np.uint8)
                starts, sizes = (spans.values.field(i).to_numpy() for i in range(2))
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, starts, 1)
                np.add.at(depth, starts + sizes + PASSAGE_BYTES - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                count.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "kept": pa.array(kept, pa.binary()),
                "text": pa.array([k.decode(errors="ignore") for k in kept], pa.string()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64())})

    return map_batches(
        marked.select("doc_id", "text").join(spans, "doc_id"), cut,
        "doc_id long, kept binary, text string, n_removed long, n_spans long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to repeated passages, and a digest of what it keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs).select(
        "doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))
