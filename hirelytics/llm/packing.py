"""Packing documents into full training sequences with related neighbours.

Documents are tokenised once and sorted by likeness: the more telling terms two of
them share, the nearer they tend to stand.  Runs of that order make shards, each with
a BM25 inverted index.  A seed document queries it for unused neighbours, which fill
the seed's sequence until it is full.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelytics.llm.batches import byte_chunks, map_batches
from hirelytics.llm.words import range_hashes, word_ranges
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Follows every document.
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
#: Tokens of one shard, and how many each document counts for besides its own.
SHARD_TOKENS, DOCUMENT_TOKENS = 2_500_000, 100
#: Shards that one task packs, about.
TASK_SHARDS = 4
#: Terms in a document's likeness key.  Each splits the documents that agree so far.
KEY_TERMS = 8
#: BM25: how soon repeats of a term stop counting, and how much length matters.
K1, B = 1.2, 0.75
#: A term in more than one of so many documents of a shard is kept as a full row.
COMMON = 4
#: Words whose ids a task remembers before it starts anew.
KNOWN_WORDS = 900_000


class WordEncoder:
    """Token ids of texts, each different word encoded once.

    The tokenizer drops white space and never joins a letter or digit with a
    punctuation mark that follows it, so the ids of a text are those of its words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        # Sorted hashes of the known words and the place of each: a dictionary of them
        # would take several times the memory.
        self.keys, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def known(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the sorted hashes is among the known words."""
        at = np.searchsorted(self.keys, keys)
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] == keys[found]
        return found

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add new words, given with their sorted hashes."""
        made = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(made.word_ids, np.int64), minlength=len(words))
        at, count = np.searchsorted(self.keys, keys), len(self.keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, np.arange(count, count + len(keys)))
        self.ids = np.concatenate((self.ids, np.array(made.ids, np.int32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text, given as UTF-8 bytes and offsets into them."""
        starts, ends = word_ranges(data, offsets, cut_marks=True)
        hashes = range_hashes(data, starts, ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.concatenate((np.ones(min(len(order), 1), bool), hashes[1:] != hashes[:-1]))
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        first, keys = order[new], hashes[new]
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        new = ~self.known(keys)
        if new.any():
            raw = data.tobytes()
            self.learn(keys[new], [raw[starts[k]:ends[k]].decode() for k in first[new]])
        place = self.places[np.searchsorted(self.keys, keys)][which]
        sizes = self.starts[place + 1] - self.starts[place]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.starts[place] - bounds[:-1], sizes)]
        cuts = bounds[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer definition; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()


def rarity(documents: int, df: np.ndarray) -> np.ndarray:
    """The BM25 weight of terms that ``df`` of all documents have."""
    return np.log1p((documents - df + 0.5) / (df + 0.5))


def term_ranks(documents: int, df: np.ndarray) -> np.ndarray:
    """KEY_TERMS random orders of all terms, in which rare terms tend to come first.

    The chance that two documents have the same first term in an order is the share
    of their terms, weighted by rarity, that both have.  Terms of a single document
    and the end mark come last, as they relate nothing.
    """
    draw = np.random.default_rng(1).exponential(size=(KEY_TERMS, len(df))) / rarity(documents, df)
    draw[:, df < 2] = np.inf
    draw[:, END_OF_DOCUMENT] = np.inf
    return draw.argsort(1, kind="stable").argsort(1, kind="stable").astype(np.uint32)


class LexicalIndex:
    """A BM25 inverted index of the documents of one shard.  ``weights`` has the rarity
    of each term in the whole corpus; without it, the shard is the corpus."""

    def __init__(self, ids: list[np.ndarray], weights: np.ndarray | None = None):
        sizes = np.array([len(x) for x in ids])
        owner = np.repeat(np.arange(len(ids)), sizes)
        keys, tf = np.unique((np.concatenate(ids).astype(np.int64) << 32) | owner,
                             return_counts=True)
        term, self.document = keys >> 32, (keys & 0xFFFFFFFF).astype(np.int64)
        heads = np.flatnonzero(np.diff(term, prepend=-1))
        self.bounds = np.append(heads, len(keys))
        df = np.diff(self.bounds)
        idf = rarity(len(ids), df) if weights is None else weights[term[heads]]
        length = K1 * (1 - B + B * sizes / max(sizes.mean(), 1))
        number = np.repeat(np.arange(len(heads)), df)
        self.weight = idf[number] * tf * (K1 + 1) / (tf + length[self.document])
        # The terms of each document; those of one document find nothing.
        useful = np.flatnonzero(df[number] > 1)
        order = useful[np.argsort(self.document[useful], kind="stable")]
        self.terms = number[order]
        self.term_bounds = np.searchsorted(self.document[order], np.arange(len(ids) + 1))
        self.count = len(ids)
        common = np.flatnonzero(df * COMMON > len(ids))
        self.row = np.full(len(heads), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), len(ids)), np.float32)
        inside = np.flatnonzero(self.row[number] >= 0)
        self.table[self.row[number[inside]], self.document[inside]] = self.weight[inside]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with the seed, best first."""
        terms = self.terms[self.term_bounds[seed]:self.term_bounds[seed + 1]]
        rows = self.row[terms]
        starts, ends = self.bounds[terms[rows < 0]], self.bounds[terms[rows < 0] + 1]
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
        score = np.bincount(self.document[places], self.weight[places], minlength=self.count)
        score = (score + self.table[rows[rows >= 0]].sum(0)) * unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def pack(ids: list[np.ndarray], size: int = SEQUENCE_TOKENS, weights: np.ndarray | None = None
         ) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    A sequence takes its seed, then the best unused neighbours that still fit whole,
    then the start of the best one that doesn't; the rest of that one seeds the next
    sequence.  So only the last sequence can have padding.
    """
    index = LexicalIndex(ids, weights)
    lengths = np.array([len(x) for x in ids])
    unused = lengths > 0
    pieces, sequence, filled, following = [], 0, 0, 0

    def put(document: int, start: int) -> int:
        """Place as much as fits; returns where the document goes on."""
        nonlocal sequence, filled
        unused[document] = False
        length = min(len(ids[document]) - start, size - filled)
        pieces.append((document, start, length, sequence, filled))
        filled += length
        if filled == size:
            sequence, filled = sequence + 1, 0
        return start + length

    seed, start = -1, 0
    while True:
        if seed < 0:
            while following < len(ids) and not unused[following]:
                following += 1
            if following == len(ids):
                return pieces
            seed, start = following, 0
        while start < len(ids[seed]):
            start = put(seed, start)
        current, seed = sequence, -1
        if not filled:
            continue
        late, others = -1, index.neighbours(pieces[-1][0], unused)
        while len(others) and sequence == current:
            fits = lengths[others] <= size - filled
            first = int(fits.argmax())
            if late < 0 and not fits[0]:
                late = int(others[0])
            if not fits[first]:
                break
            put(int(others[first]), 0)
            others = others[first + 1:]
        if sequence == current and late >= 0:
            seed, start = late, put(late, 0)


def document_frequencies(tokens: DataFrame, terms: int) -> np.ndarray:
    """How many documents of (ids) have each term.  Each task counts its own first."""
    kind = id_type(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(terms, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                # An id that recurs in a document still adds one.
                df[np.frombuffer(ids.as_buffer(), kind)] += 1
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_pydict({"term": found, "n": df[found]})

    out = np.zeros(terms, np.int64)
    for row in (map_batches(tokens.select("ids"), count, "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        out[row["term"]] = row["n"]
    return out


def id_type(terms: int) -> str:
    """The smallest type that holds the ids of so many terms."""
    return "<u2" if terms <= 1 << 16 else "<u4"


def by_likeness(tokens: DataFrame, ranks: np.ndarray) -> DataFrame:
    """(doc_id, ids) with ``likeness``: the rank of the first term in each order."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    kind = id_type(ranks.shape[1])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [shared.value[:, np.frombuffer(x.as_buffer(), kind)].min(1).astype(">u4").tobytes()
                    for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())],
                                             names=["doc_id", "ids", "likeness"])

    return map_batches(tokens, describe, "doc_id long, ids binary, likeness binary")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of (doc_id, text): doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset.  Every document ends with an end mark, so an empty or null
    text makes a piece of one token.

    Tasks take runs of the order by likeness and pack them shard by shard, so none
    holds more than a shard of bounded size, however many documents are alike.
    """
    spark = docs.sparkSession
    terms = max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)
    terms = max(terms, END_OF_DOCUMENT) + 1
    kind = id_type(terms)
    shared = spark.sparkContext.broadcast(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for row, data, offsets in byte_chunks(batch.column(1)):
                ids = [np.append(x, END_OF_DOCUMENT).astype(kind).tobytes()
                       for x in encoder.encode(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ids)), pa.array(ids, pa.binary())],
                    names=["doc_id", "ids"])

    tokens = materialize(map_batches(docs.select("doc_id", "text"), tokenise, "doc_id long, ids binary"))
    size = tokens.agg(F.count("*").alias("n"), F.sum(F.octet_length("ids")).alias("bytes")).first()
    df = document_frequencies(tokens, terms)
    weights = spark.sparkContext.broadcast(rarity(size["n"], df))

    def fill(doc_ids: list[int | None], ids: list[np.ndarray], sequence: int) -> pa.RecordBatch:
        row, start, length, own, offset = np.array(pack(ids, weights=weights.value), np.int64).T
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(row)), "start": start, "length": length,
            "ids_crc32": np.array([zlib.crc32(ids[r][s:s + n].astype("<u4").tobytes())
                                   for r, s, n in zip(row, start, length)], np.int64),
            "doc_tokens": np.array([len(x) for x in ids], np.int64)[row],
            "sequence_id": sequence + own, "offset": offset})

    def fill_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(data, kind)
                if ids and held + len(own) + DOCUMENT_TOKENS > SHARD_TOKENS:
                    out = fill(doc_ids, ids, sequence)
                    sequence = out.column("sequence_id")[-1].as_py() + 1
                    yield out
                    doc_ids, ids, held = [], [], 0
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(own) + DOCUMENT_TOKENS
        if ids:
            yield fill(doc_ids, ids, sequence)

    total = (size["bytes"] or 0) // np.dtype(kind).itemsize + size["n"] * DOCUMENT_TOKENS
    tasks = total // (TASK_SHARDS * SHARD_TOKENS) + 1
    order = ["likeness", "doc_id"]
    dealt = (by_likeness(tokens, term_ranks(size["n"], df)).repartitionByRange(tasks, *order)
             .sortWithinPartitions(*order).select("doc_id", "ids"))
    return map_batches(dealt, fill_all, "doc_id long, start long, length long, ids_crc32 long, "
                                        "doc_tokens long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None
                       ) -> DataFrame:
    """Pack every document into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_file))
