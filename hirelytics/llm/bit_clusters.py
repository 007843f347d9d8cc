"""k-means over whole-number vectors by counting bits.

Each vector has 64 components.  Written in binary, the bits of one rank of all components
(a bit plane) fill one 64-bit word, so the dot product of two vectors is the weighted sum of
the bits that each pair of their planes has in common.  All distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.llm.batches import map_batches
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

COMPONENTS = 64
#: Larger whole numbers could take a squared distance beyond 64 bits.
LARGEST = (1 << 27) - 1
#: Vectors that one numpy step compares with all centroids.
STEP = 4096


def to_planes(numbers: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bit planes (two's complement) of rows of 64 whole numbers: one
    64-bit word for each row and plane."""
    bits = numbers[:, None, :] >> np.arange(count)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(count: int) -> np.ndarray:
    """What a bit of each plane is worth; the highest plane holds the signs."""
    weights = np.int64(1) << np.arange(count, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``to_planes`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2,
                         bitorder="little")
    return np.einsum("npc,p->nc", bits, plane_weights(planes.shape[1]))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``left`` with every row of ``right``, from planes."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            total += a * b * np.bitwise_count(left[:, None, i] & right[None, :, j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector (ties: the smaller one), and the
    squared distance to it."""
    own = np.square(from_planes(planes)).sum(1)
    theirs = np.square(from_planes(centroids)).sum(1)
    distance = own[:, None] + theirs - 2 * dot_products(planes, centroids)
    best = distance.argmin(1)
    return best, distance[np.arange(len(best)), best]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, numbers) of the vectors that take part, each component x as
    floor(scale * x)."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    fits = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    return (vectors.filter((F.size("embedding") == COMPONENTS) & fits)
            .select("vec_id", numbers.alias("numbers")))


def packed_vectors(whole: DataFrame, count: int) -> DataFrame:
    """(vec_id, planes): the bit planes of each vector as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(1).flatten().to_numpy().reshape(-1, COMPONENTS)
            packed = to_planes(numbers, count).tobytes()
            words = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(8 * count), len(batch), [None, pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([batch.column(0), words.cast(pa.binary())],
                                             names=["vec_id", "planes"])

    return map_batches(whole, pack, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, "
                                    "planes binary")


def _steps(batches: Iterator[pa.RecordBatch], count: int
           ) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes of a few vectors at a time."""
    for batch in batches:
        for start in range(0, len(batch), STEP):
            part = batch.slice(start, STEP)
            data = b"".join(part.column(1).to_pylist())
            yield part.column(0), np.frombuffer(data, "<u8").reshape(-1, count)


def _moved(packed: DataFrame, centroids: np.ndarray, count: int) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; one
    without vectors stays.  Tasks send one sum for each centroid and component."""
    planes = to_planes(centroids, count)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(planes), COMPONENTS + 1), np.int64)
        for _, own in _steps(batches, count):
            cluster, _ = nearest(own, planes)
            np.add.at(sums[:, :-1], cluster, from_planes(own))
            sums[:, -1] += np.bincount(cluster, minlength=len(planes))
        used = np.flatnonzero(sums[:, -1])
        cluster, component = np.repeat(used, COMPONENTS), np.tile(np.arange(COMPONENTS), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(component), pa.array(sums[used, :-1].ravel()),
             pa.array(np.repeat(sums[used, -1], COMPONENTS))], names=["cluster", "component", "s", "n"])

    total = (map_batches(packed, add_up, "cluster long, component long, s long, n long")
             .groupBy("cluster", "component").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in total.collect():  # at most 64 rows for each centroid
        moved[row["cluster"], row["component"]] = row["s"] // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """Group (vec_id, embedding) around ``clusters`` centroids.

    Components become whole numbers, floor(scale * x).  Vectors that are null, don't have 64
    components, or hold a null, a non-finite number or one beyond ``LARGEST`` take no part.
    The first centroids are the vectors with the least SHA-256 of "<seed>:<vec_id>" (all, if
    there are fewer than ``clusters``).  Repeated vectors each count.  An empty table gives an
    empty result.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256 (of the centroid's components as
    decimal numbers joined by commas).
    """
    whole = whole_vectors(vectors, scale)
    name = F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string"))
    first = (whole.orderBy(F.sha2(name, 256), "numbers").limit(clusters)
             .select("numbers").collect())
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), *[
            F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
            F.lit("").alias("centroid_sha256")).limit(0)
    centroids = np.array([r["numbers"] for r in first], np.int64)
    least, most = whole.agg(F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).first()
    count = max(int(most).bit_length(), int(~least).bit_length() if least < 0 else 0) + 1
    packed = materialize(packed_vectors(whole, count))
    for _ in range(rounds):
        centroids = _moved(packed, centroids, count)

    planes = to_planes(centroids, count)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own in _steps(batches, count):
            cluster, distance = nearest(own, planes)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    kind = packed.schema["vec_id"].dataType.simpleString()
    placed = materialize(map_batches(packed, assign, f"vec_id {kind}, cluster int, distance long"))
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()  # a row for each centroid
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = vectors.sparkSession.createDataFrame(
        [(r["cluster"], r["s"], sum(x["s"] for x in inertia), names[r["cluster"]]) for r in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
