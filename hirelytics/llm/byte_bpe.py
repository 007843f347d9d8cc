"""Byte-level BPE encoding and decoding with a local rank file.

The tiktoken library does the merging.  Long texts are first cut where the split
pattern always ends a match, so no call sees an unbounded text and the ids stay
the same as for the whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from hirelytics.llm.batches import append_by_text, map_batches, pa_list
from hirelytics.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
#: No match holds a visible character and then white space.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe places, the first after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, coder: tiktoken.Encoding) -> list[int]:
    if len(text) <= PART_CHARS:
        return coder.encode_ordinary(text)
    return [i for part in parts(text) for i in coder.encode_ordinary(part)]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of the text (none for a null or empty one)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(column: pa.Array) -> list:
        coder = encoding(shared.value)
        return [pa_list([np.array(encode(t or "", coder), np.int32) for t in column.to_pylist()],
                        np.int32)]

    return append_by_text(docs, text, [StructField("ids", ArrayType(IntegerType()))], compute)


def decode_ids(rows: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the exact bytes that the ids stand for.  They may
    cut a character, so they are not turned into text.  Null ids give no bytes."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def compute(column: pa.Array) -> list:
        coder = encoding(shared.value)
        return [pa.array([coder.decode_bytes(x or []) for x in column.to_pylist()], pa.binary())]

    return append_by_text(rows, ids, [StructField("decoded", BinaryType())], compute)


def document_token_ids(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document; report the token count and the digests of
    the ids (little-endian, 32 bits each) and of the decoded bytes."""
    ranks = read_ranks(rank_file)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return token_digests(both)


def token_digests(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` and ``decoded`` by their count and SHA-256 digests."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values, "<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.as_buffer()).hexdigest()
                                   for x in batch.column("decoded")]})

    return map_batches(rows.select("doc_id", "ids", "decoded"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
