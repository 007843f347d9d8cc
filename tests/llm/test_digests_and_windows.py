"""The manifest, the exact clusters and the search for test questions, against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelytics.llm import benchmark_overlap, bit_clusters, manifest
from texts import SCHEMA, odd_documents, prose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- manifest ----------------------------------------------------------------------------

def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = i // 8 * 8
        out.append(("".join(level[first:i]), "".join(level[i + 1:first + 8])))
        i //= 8
    return out


def expected_manifest(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for group, i, leaf, shown in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3])):
        groups.setdefault(group, []).append((i, leaf, shown))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf, _ in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    out = []
    for k, group in enumerate(names):
        for n, (i, leaf, shown) in enumerate(groups[group]):
            steps = path(trees[group], n) + path(top, k)
            for before, after in steps:
                shown = sha(before + shown + after)
            out.append((i, leaf, trees[group][-1][0], top[-1][0],
                        "".join(a + b for a, b in steps), shown))
    return out


@pytest.mark.parametrize("levels", [0, 1, 4])
def test_manifest_equals_brute_force(spark, levels):
    """Few levels for each block give many blocks, which swap roots in several rounds."""
    counts = {None: 9, "a": 1, "b": 8, "c": 65, "é": 150, **{f"g{i}": 2 for i in range(9)}}
    rows = [(g, 7 * i % n, sha(f"{g}{i}"), sha(f"{g}{i}" + "x" * (i % 3 == 0)))
            for g, n in counts.items() for i in range(n)]
    rows += [("c", None, sha("no id"), sha("no id")), rows[-1], rows[-1]]
    table = spark.createDataFrame(rows, "grp string, id long, leaf string, shown string")
    found = [tuple(r) for r in manifest.build_manifest(table, levels).collect()]
    assert sorted(found, key=repr) == sorted(expected_manifest(rows), key=repr)


def test_manifest_of_odd_documents(spark, out_dir):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    docs.write.parquet(f"{out_dir}/documents.parquet")
    found = {r["doc_id"]: r for r in manifest.document_manifest(spark, out_dir).collect()}
    assert len(found) == len(odd_documents())
    for i, text, lang, source, *_ in odd_documents():
        parts = [i, source, lang, None, text]
        leaf = sha("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts))
        assert found[i]["leaf"] == leaf
        if text is None or not re.search("[A-Z]", text):
            assert found[i]["verified"]
    assert not all(r["verified"] for r in found.values())


def test_manifest_of_nothing(spark):
    empty = spark.createDataFrame([], "grp string, id long, leaf string, shown string")
    assert manifest.build_manifest(empty).collect() == []


# -- clusters ----------------------------------------------------------------------------

def test_bits_give_exact_products():
    draw = np.random.default_rng(5)
    left, right = draw.integers(-300, 300, (70, 64)), draw.integers(-511, 512, (9, 64))
    a, b = bit_clusters.to_planes(left, 10), bit_clusters.to_planes(right, 10)
    assert (bit_clusters.dot_products(a, b) == left @ right.T).all()
    assert (bit_clusters.from_planes(a) == left).all()


def test_clusters_equal_brute_force(spark):
    draw = random.Random(8)
    centres = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in centres[i % 6]]) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(30)]
    odd = [(900, None), (901, [1.0] * 63), (902, [0.5] * 63 + [None]), (903, [math.nan] * 64),
           (904, [math.inf] + [0.0] * 63), (905, []), (906, [1e30] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    kept = [(r[0], r[1]) for r in table.filter("vec_id < 900").collect()]
    data = np.array([[math.floor(256 * x) for x in v] for _, v in kept])
    first = sorted(range(len(kept)), key=lambda i: sha(f"2:{kept[i][0]}"))[:40]
    centroids = data[first]
    for n in range(6):
        distances = np.square(data[:, None] - centroids).sum(2)
        cluster = distances.argmin(1)
        for c in set(cluster.tolist()) if n < 5 else ():
            own = data[cluster == c]
            centroids[c] = own.sum(0) // len(own)
    best = distances.min(1)
    want = [(kept[i][0], int(c), int(best[i]), int(best[cluster == c].sum()), int(best.sum()),
             sha(",".join(map(str, centroids[c])))) for i, c in enumerate(cluster)]
    assert sorted(tuple(r) for r in bit_clusters.cluster_vectors(table).collect()) == sorted(want)
    assert bit_clusters.cluster_vectors(table.filter("vec_id > 900")).collect() == []
    alone = bit_clusters.cluster_vectors(table.filter("vec_id = 7")).collect()
    assert [(r["vec_id"], r["distance"], r["inertia"]) for r in alone] == [(7, 0, 0)]


# -- test questions in documents ------------------------------------------------------------

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[tuple[str, int, int]]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], *m.span()) for m in WORD.finditer(low)]


def expected_overlap(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, question in items:
        asked = [w for w, _, _ in words(question)]
        for i in range(max(min(1, len(asked)), len(asked) - 9)):
            window = asked[i:i + 10]
            for k in range(len(own) - len(window) + 1):
                if [w for w, _, _ in own[k:k + len(window)]] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(own), [own[k][1:] for k in sorted(hit)], sorted(found)


@pytest.mark.parametrize("chars", [3_000_000, 500])
def test_benchmark_overlap_equals_brute_force(spark, monkeypatch, chars):
    """With few characters to an automaton, the windows are dealt into several."""
    monkeypatch.setattr(benchmark_overlap, "AUTOMATON_CHARS", chars)
    items = [(1, prose(70, 30)), (2, "Où est l'École?"), (3, None), (4, " ... "), (10, prose(71, 12)),
             (11, prose(71, 12)), (5, "\0 nul"), (1, prose(70, 30))]
    asked = prose(70, 30).upper().split()
    docs = [(i, t) for i, t, *_ in odd_documents() if len(t or "") < 100_000]
    docs += [(900, "Été 😀: " + ", ".join(asked[3:17]) + "! " + prose(71, 12) + " end"),
             (901, " ".join(asked[:9])), (902, "x ou est l'école"), (903, "😀 là-OÙ Est\n\nL École, où est"),
             (904, "où est l école" * 2), (905, " ".join(asked) * 3), (905, " ".join(asked) * 3)]
    found = benchmark_overlap.find_benchmark(
        spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, items string"),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, words int"))
    got = [(r["doc_id"], r["n_words"], sorted(tuple(w) for w in r["words"]), sorted(r["items"]))
           for r in found.collect()]
    assert sorted(got) == sorted((i, *expected_overlap(t, items)) for i, t in docs)


def test_without_benchmark_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    found = benchmark_overlap.find_benchmark(docs, none)
    assert found.agg(F.sum("n_words"), F.sum(F.size("words"))).first() == (2, 0)
    assert benchmark_overlap.find_benchmark(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
