"""Approximate nearest neighbours by cosine, with a pruned directed graph per shard.

Vectors are dealt into shards of bounded size.  In each shard every vector gets
edges to diverse near neighbours: greedy searches propose them, and relaxed pruning
drops those that a kept, nearer one already leads to.  Queries walk every shard's
graph with a beam, and the best results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

#: Different vectors in a shard, about.
SHARD_VECTORS = 4000
#: Most edges that leave a vector.
EDGES = 32
#: Vectors that a search keeps in view.
BEAM = 80
#: An edge goes if a kept neighbour is this many times nearer to its end.
RELAXED = 1.2
#: Vectors from which every search starts, besides the most central one.
ENTRIES = 24
BATCH = 256
QUERY_BLOCK = 1000


class VectorGraph:
    """A directed graph over unit vectors; -1 marks an unused edge."""

    def __init__(self, units: np.ndarray, edges: np.ndarray | None = None):
        self.units = np.ascontiguousarray(units, np.float32)
        count = len(units)
        draw = np.random.default_rng(count)
        central = int(np.argmax(self.units @ self.units.mean(0)))
        self.entries = np.unique(np.append(draw.choice(count, min(ENTRIES, count), False), central))
        self.edges = edges
        if edges is None:
            self.edges = draw.integers(0, count, (count, EDGES)).astype(np.int32)
            self.edges[:, EDGES // 2:] = -1
            for relaxed in (1.0, RELAXED):
                self._improve(draw.permutation(count), relaxed)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Greedy beam search of many queries at once: the vectors in view, nearest
        first (-1 where there are fewer), and their distances (1 - cosine)."""
        rows = np.arange(len(queries))[:, None]
        view = np.full((len(queries), beam), -1, np.int64)
        away = np.full((len(queries), beam), np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(self.units) + 1), bool)
        seen[:, -1] = True
        fresh = np.repeat(self.entries[None], len(queries), 0)
        while True:
            fresh = np.where(seen[rows, fresh], -1, fresh)
            seen[rows, fresh] = True
            gap = 1 - np.einsum("qnd,qd->qn", self.units[fresh], queries)
            gap[fresh < 0] = np.inf
            all_away = np.concatenate((away, gap), 1)
            order = np.argsort(all_away, 1, kind="stable")[:, :beam]
            away = np.take_along_axis(all_away, order, 1)
            view = np.take_along_axis(np.concatenate((view, fresh), 1), order, 1)
            done = np.take_along_axis(np.concatenate((done, fresh < 0), 1), order, 1)
            following = np.argmin(done, 1)[:, None]
            active = ~done[rows, following]
            if not active.any():
                return view, away
            done[rows, following] = True
            # A vector can't be listed twice in one round, or it would be seen twice.
            fresh = np.sort(np.where(active, self.edges[view[rows, following][:, 0]], -1), 1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1

    def _prune(self, own: np.ndarray, found: np.ndarray, relaxed: float) -> np.ndarray:
        """Up to EDGES diverse neighbours for each of ``own`` from those ``found``."""
        gap = 1 - np.einsum("qnd,qd->qn", self.units[found], self.units[own])
        gap[(found < 0) | (found == own[:, None])] = np.inf
        order = np.argsort(gap, 1, kind="stable")
        found, gap = np.take_along_axis(found, order, 1), np.take_along_axis(gap, order, 1)
        points = self.units[found]
        apart = 1 - np.matmul(points, points.transpose(0, 2, 1))
        kept = np.full((len(own), EDGES), -1, np.int32)
        rows = np.arange(len(own))
        for i in range(EDGES):
            best = np.argmin(gap, 1)
            alive = np.isfinite(gap[rows, best])
            if not alive.any():
                break
            kept[alive, i] = found[rows, best][alive]
            covered = relaxed * apart[rows, best] <= gap
            gap[covered & alive[:, None]] = np.inf
            gap[rows, best] = np.inf
        return kept

    def _improve(self, order: np.ndarray, relaxed: float) -> None:
        for start in range(0, len(order), BATCH):
            own = order[start:start + BATCH]
            near, _ = self.search(self.units[own])
            self.edges[own] = self._prune(own, np.concatenate((near, self.edges[own]), 1), relaxed)
            # Each new neighbour gets an edge back, pruned together with those it has.
            ends, begins = self.edges[own].ravel(), np.repeat(own, EDGES)
            begins, ends = begins[ends >= 0], ends[ends >= 0]
            sort = np.argsort(ends, kind="stable")
            begins, ends = begins[sort], ends[sort]
            nodes, first, sizes = np.unique(ends, return_index=True, return_counts=True)
            place = np.arange(len(ends)) - np.repeat(first, sizes)
            for low in range(0, int(sizes.max(initial=0)), EDGES):
                part = (place >= low) & (place < low + EDGES)
                some = np.unique(ends[part])
                back = np.full((len(some), EDGES), -1, np.int64)
                back[np.searchsorted(some, ends[part]), place[part] - low] = begins[part]
                for i in range(0, len(some), BATCH):
                    own_part = some[i:i + BATCH]
                    self.edges[own_part] = self._prune(own_part, np.concatenate(
                        (self.edges[own_part], back[i:i + BATCH]), 1), relaxed)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    parts = F.col(vector)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """For each row of (vec_id, embedding) that ``is_query`` selects, its ``count``
    nearest other rows: query_id, rank from 1, vec_id, score (cosine).

    Ties go to the smaller vec_id.  Vectors without a direction take no part, and only
    vectors with as many components are compared.  Equal vectors are indexed once with
    their first ids, of which no query can need more than ``count`` besides itself.
    """
    own = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                         is_query.alias("asks")).filter(usable("embedding"))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    points = materialize(
        own.select("vec_id", "embedding").withColumn("n", F.row_number().over(first))
        .filter(F.col("n") <= count + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    size = F.size("embedding")
    shards = {r["size"]: -(-r["n"] // SHARD_VECTORS) for r in
              points.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()}
    if not shards:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    share = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[size]

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows["embedding"].to_numpy())
        graph = VectorGraph(_units(values))
        return pd.DataFrame({"size": [values.shape[1]], "shard": rows["shard"].iloc[:1].to_numpy(),
                             "points": [values.tobytes()], "edges": [graph.edges.tobytes()],
                             "ids": [list(rows["ids"])]})

    graphs = materialize(points.withColumn("size", size)
                         .withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), share))
                         .groupBy("size", "shard").applyInPandas(
                             build, "size int, shard long, points binary, edges binary, "
                                    "ids array<array<long>>"))

    asked = own.filter("asks").select("vec_id", "embedding", size.alias("size"))
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = (asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), share_of(shards) - 1))))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.points, float).reshape(-1, row.size)
                units = _units(points)
                graph = VectorGraph(units, np.frombuffer(row.edges, np.int32).reshape(-1, EDGES))
                query_ids = np.array([q["vec_id"] for q in row.asked])
                queries = _units(np.array([q["embedding"] for q in row.asked], float))
                ids = [np.asarray(x) for x in row.ids]
                for low in range(0, len(queries), BATCH):
                    near, _ = graph.search(queries[low:low + BATCH].astype(np.float32))
                    yield best_rows(query_ids[low:low + BATCH], queries[low:low + BATCH], near,
                                    units, ids, count)

    # Every block meets every shard, so neither side may be sent whole to all tasks: the blocks
    # look small until they are repeated for each shard.
    found = (asked.join(graphs.hint("merge"), ["size", "shard"]).select("size", "points", "edges", "ids", "asked")
             .mapInPandas(walk, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def share_of(shards: dict[int, int]) -> Column:
    """The number of shards for the row's vector size."""
    return F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("size")].cast("long")


def best_rows(query_ids: np.ndarray, queries: np.ndarray, near: np.ndarray, units: np.ndarray,
              ids: list[np.ndarray], count: int) -> pd.DataFrame:
    """The best ``count`` ids for each query among the vectors near it, scored in
    double precision; the query's own row is left out."""
    out = []
    for query, unit, view in zip(query_ids, queries, near):
        view = view[view >= 0]
        score = np.clip(units[view] @ unit, -1, 1)
        # One more than asked for, as the query can be among them; ties stay.
        best = score >= np.sort(score)[-min(count + 1, len(score))]
        view, score = view[best], score[best]
        found = [(-s, i) for v, s in zip(view, score) for i in ids[v] if i != query]
        out += [(query, i, -s) for s, i in sorted(found)[:count]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings").select("vec_id", "embedding"),
                              F.col("vec_id") % 50 == 0)
