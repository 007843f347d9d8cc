"""Arrow batches of text: appending computed columns, and texts as flat arrays."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text bytes that one numpy step works on; bounds a task's memory, not its input.
CHUNK_BYTES = 1 << 20
#: Bytes of rows that Spark sends to a Python task at once.
SENT_BYTES = 4 << 20
#: Up to so many ids (8 bytes each) are broadcast; more are shuffled.
BROADCAST_IDS = 1_000_000


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is among ``ids``.  While these are few,
    the texts needn't move."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_anti").select(docs.columns)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow``, with batches of a few SENT_BYTES.  Spark's own limit suits short
    rows; with long texts, both sides of each task would hold dozens of MB at a time.  The
    session keeps the smaller limit, which changes no results."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SENT_BYTES))
    return df.mapInArrow(run, schema)


def append_by_text(df: DataFrame, text: str, fields: list[StructField],
                   compute: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with ``fields`` computed from its column ``text``.

    ``compute`` gets the texts of a small Arrow batch (nulls included) and returns
    one sequence per field.  A column of ``df`` that has the name of a new
    field is replaced.  Rows never move: there is no shuffle.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    at = df.columns.index(text)
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    names = [f.name for f in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            made = [pa.array(x) for x in compute(batch.column(at))]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in places] + made, names=names)

    return map_batches(df, run, StructType(kept + fields))


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` has a few CHUNK_BYTES, so that a task
    never holds Python objects for all texts of a large batch."""
    for batch in batches:
        rows = int(len(batch) * 4 * CHUNK_BYTES / max(batch.column(column).nbytes, 1)) + 1
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: a checksum of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def pa_list(arrays: list[np.ndarray], kind: type) -> pa.Array:
    """A list column from one numpy array for each row."""
    flat = np.concatenate(arrays).astype(kind) if arrays else np.empty(0, kind)
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def byte_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, UTF-8 bytes of the run, row offsets into them).  A null
    is an empty text.  A text longer than the limit makes a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def text_chunks(texts: list[str | None], limit: int, rows: int | None = None
                ) -> Iterator[list[str]]:
    """Runs of texts of about ``limit`` characters and at most ``rows`` texts;
    a null is an empty text."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and (size + len(text) > limit or len(run) == rows):
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


@functools.cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def letters(texts: list[str], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of lower-case letters, everything else a space.

    Returns the array and the start of each text in it (and the end).  At least
    ``pad`` spaces stand before, between and after texts, so an n-gram of up to
    ``pad`` + 1 characters never holds letters of two texts.
    """
    gap = " " * pad
    joined = gap + gap.join(texts) + gap
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t) + pad for t in texts), np.int64, len(texts))
    return letter_table()[points], np.concatenate(([0], np.cumsum(sizes)))


def gram_hashes(points: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for the n-gram of ``size`` starting at each place
    (the last ``size`` - 1 places have none)."""
    count = len(points) - size + 1
    out = points[:count] * np.uint32(0x9E3779B1)
    for i in range(1, size):
        out += points[i:count + i]
        out *= np.uint32(0x85EBCA6B + 2 * i)
        out ^= out >> np.uint32(15)
    out *= np.uint32(0xC2B2AE35)
    return out >> np.uint32(32 - bits)
