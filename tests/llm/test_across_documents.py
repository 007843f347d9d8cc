"""Operators that compare or combine documents, against brute force."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelytics.llm import (chat_turns, near_duplicates, neighbours, packing, repeated_passages,
                            suffix_order)
from hirelytics.llm.components import components
from texts import SCHEMA, odd_documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def word_sets(texts: dict) -> dict:
    out = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        out[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: t for i, t, *_ in odd_documents()}
    base = prose(50, 150).split()
    for i in range(60):
        copy = list(base)
        for k in range(i % 6):
            copy[(i * 37 + k * 29) % 150] = f"w{i}"
        texts[500 + i] = " ".join(copy)
    sets, low = word_sets(texts), {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in texts}
    assert near_duplicates.near_duplicate_groups(rows.limit(0)).count() == 0


def test_groups_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    rows = spark.createDataFrame([(i, prose(60, 200) + f" end{i}") for i in range(40)],
                                 "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(rows).filter("component_id != 0").count() == 0


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(200) if i != 99]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 if i < 100 else 100 for i in range(201) if i not in (0, 100)}


@pytest.mark.parametrize("recurrence", [1, 200])
def test_suffix_order_equals_sorting(monkeypatch, recurrence):
    monkeypatch.setattr(suffix_order, "LEAST_RECURRENCE", recurrence)
    draw = np.random.default_rng(recurrence)
    for trial in range(150):
        text = draw.integers(1, draw.integers(2, 5), draw.integers(1, 50))
        if trial % 3 == 0:
            text = np.tile(text[:4], 15)
        text = np.append(text, 0)
        want = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        runs = list(suffix_order.SuffixSorter(text, int(draw.choice([0, 1 << 20]))).buckets())
        assert np.concatenate([p for p, _ in runs]).tolist() == want


def passages_equal_brute_force(texts: dict, docs) -> None:
    count = collections.Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if count[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        if gone.any():
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            assert (got[i]["n_removed"], hashlib.sha256(got[i]["kept"]).digest()) == (
                gone.sum(), hashlib.sha256(kept).digest())
        else:
            assert i not in got


def test_repeated_passages_equal_brute_force(spark, docs):
    passages_equal_brute_force({i: (t or "").encode() for i, t, *_ in odd_documents()}, docs)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [100, 196])
def test_a_line_in_every_document_is_no_crowd(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_passages, "SHARD_MARKS", 12)
    line = prose(90, 60)[:size]
    texts = {i: f"{prose(200 + i, 60)}\n{line}\n{prose(300 + i // (1 + (i % 8 < 2)), 60)}"
             for i in range(64)}
    texts[64] = texts[65] = texts[5]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def most_surroundings(found) -> int:
        around = F.expr("substr(text, start + 1, starts + 199)")
        return (found.join(docs, "doc_id").groupBy("gram").agg(F.count_distinct(around).alias("n"))
                .agg(F.max("n")).first()[0])

    assert most_surroundings(repeated_passages.find_anchors(docs)) > 40
    assert most_surroundings(repeated_passages.repeated_anchors(docs)[0]) <= 12
    passages_equal_brute_force({i: t.encode() for i, t in texts.items()}, docs)


def test_packing_keeps_every_token_once(spark, docs):
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, definition).toPandas()
    for i, text, *_ in odd_documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = pieces[pieces.doc_id == i].sort_values("start"), 0
        for p in own.itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start:at].tobytes())
        assert at == len(ids)
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert (filled == 4096).sum() >= len(filled) - 1 and filled.max() == 4096
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"].to_numpy() == np.cumsum(own["length"]) - own["length"]).all()
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_packing_prefers_related_documents():
    ids = [np.array(x * 10) for x in ([5, 6, 7], [15, 16, 17], [5, 6, 8], [15, 16, 18])]
    groups = collections.defaultdict(set)
    for document, _, _, sequence, _ in packing.pack(ids, 60):
        groups[sequence].add(document)
    assert sorted(map(sorted, groups.values())) == [[0, 2], [1, 3]]


def test_packing_finds_related_documents_among_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 12_000)
    texts = []
    for i in range(150):
        # Two documents of one subject, whose ids are far apart.
        own = [prose(1000 + 7 * i + k, 1) + str(1000 + 37 * i + k) for k in range(60)]
        texts += [(i, " ".join(own)), (10_000 - i, " ".join(own[::-1]))]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    pieces = packing.pack_documents(rows, packing.read_tokenizer()).toPandas()
    where = pieces.groupby("doc_id")["sequence_id"].agg(set)
    assert pieces["sequence_id"].nunique() > 10
    # Chance would join a tenth.  Some pairs part where a sequence ends.
    assert sum(bool(where[i] & where[10_000 - i]) for i in range(150)) > 110


def test_packing_scores_all_terms_of_a_seed():
    # The seed shares 40 rare terms with one document and 60 less rare ones with another.
    rare, other = np.arange(100, 140), np.arange(200, 260)
    ids = [np.concatenate((rare, other)), rare, other, other[:1], other]
    ids += [np.arange(1000 + 50 * i, 1050 + 50 * i) for i in range(30)]
    index, unused = packing.LexicalIndex(ids), np.ones(len(ids), bool)
    unused[0] = False
    assert set(index.neighbours(0, unused)) == {1, 2, 3, 4}


def test_neighbours_against_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    points = centres[draw.integers(0, 12, 1500)] + 0.2 * draw.normal(size=(1500, 16))
    points[100:300] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points.astype(np.float32))]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] + [1.0] * 15),
           (2200, [float("inf")] * 16), (2250, [1.0, 2.0]), (2251, [2.0, 4.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).toPandas()
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        want = np.lexsort((np.arange(1500), -score))[:5]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(want) & set(own.vec_id))
    assert hits >= 0.9 * 5 * 30
    assert got[got.query_id == 2250].vec_id.tolist() == [2251]
    assert set(got.query_id) == {*range(0, 1500, 50), 2250}
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_query_blocks_for_every_shard_are_never_broadcast(spark):
    rows = [(i, [1.0, i / 40]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0)
    assert len(got.collect()) == 5 * 20
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_neighbours_that_differ_in_double_precision_only(spark):
    rows = [(i, [1.0, 1e-6 * (i * 7 % 23)]) for i in range(23)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] * 7 % 23 for r in got] == [1, 2, 3, 4, 5]


def cheapest(roles: list[int]) -> float:
    """The least repair cost, by trying every sequence of moves."""
    def after(state: int, rest: list[int]) -> float:
        if not rest:
            return chat_turns.closing_cost(state)
        return min(m[0] + after(m[1], rest[1:]) for m in chat_turns.moves(state, rest[0]))
    return after(chat_turns.START, roles)


def test_chat_repair_is_cheapest_and_legal(spark):
    draw = np.random.default_rng(5)
    names = ("system", "user", "assistant", None)
    talks = {i: draw.integers(0, 4, draw.integers(1, 7)).tolist() for i in range(60)}
    talks[60] = [1, 2] * 300 + [2] * 300
    rows = [(i, t, names[r], f"t{t}") for i, roles in talks.items() for t, r in enumerate(roles)]
    # Rows without an id, a turn or a text, and a repeated row.
    rows += [(None, None, "user", None), (None, 1, "user", "x"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_turns.repair_conversations(turns).toPandas().sort_values("place")
    for i, roles in talks.items():
        own = out[out.conv_id == i]
        text = "".join(own.piece)
        seen = re.findall(r"<\|(system|user|assistant)\|>\n", text)
        order = [chat_turns.START, *map(names.index, seen)]
        assert all(b in chat_turns.LEGAL[a] for a, b in zip(order, order[1:]))
        assert order[-1] in chat_turns.LAST and text.count("<|end|>\n") == len(seen)
        assert [int(t) for t in own.turn.dropna()] == list(range(len(roles)))
        cost = sum(chat_turns.MERGE * ("merge" in a) + chat_turns.RELABEL * ("relabel" in a)
                   + chat_turns.INSERT * (a == "insert") for a in own.action)
        if len(roles) < 8:
            assert cost == cheapest(roles)
    assert out.conv_id.isna().sum() == 3
    assert chat_turns.repair_conversations(turns.limit(0)).count() == 0
