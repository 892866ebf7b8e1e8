"""Vectors grouped around centroids; only those whose bounds expire are compared again."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize

#: Vectors that share a row of the stored state, and the largest component, for distances to fit 64 bits.
BLOCK, LARGEST = 4096, 1 << 27


class Drift:
    """How far centroids have moved, all rounds added up.

    For members of cluster ``c``, ``total[c]`` is by how much their centroid
    may have come closer to another: its own way and the longest of another.
    """

    def __init__(self, clusters: int):
        self.total = np.zeros(clusters)

    def move(self, old: np.ndarray, new: np.ndarray) -> None:
        way = np.sqrt(((new - old).astype(float) ** 2).sum(axis=1))
        others = [max(np.delete(way, c), default=0.0) for c in range(len(way))]
        self.total = self.total + way + others


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers, a row for each vector."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def reassign(vectors: np.ndarray, heaps: list[list[tuple[float, int]]], loose: list[int], centroids: np.ndarray, drift: np.ndarray) -> list[tuple[int, int, int]]:
    """Bring heaps up to date with moved centroids; returns moves (vector, from, to).

    A heap holds, for each member of a cluster, the gap between its distances
    to the second nearest and to its own centroid, plus the drift when it was
    measured.  While the drift since then is smaller than the gap, no other
    centroid can be as near.  So only the top of a heap is looked at, and only
    members whose gap is used up are popped, compared with all centroids and
    pushed again.  ``loose`` vectors are in no heap yet; they move from -1.
    """
    popped = [(i, -1) for i in loose]
    for c, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[c]:
            popped.append((heappop(heap)[1], c))
    moves = []
    if popped:
        squares = squared_distances(vectors[[i for i, _ in popped]].astype(np.int64), centroids)
        nearest = squares.argmin(axis=1)
        own, at = np.sqrt(squares.min(axis=1)), np.arange(len(squares))
        others = squares.astype(float)
        others[at, nearest] = np.inf
        second = np.sqrt(others.min(axis=1))
        rounding = 1e-9 * (1 + own + np.where(np.isinf(second), 0, second) + drift[nearest])
        keys = second - own + drift[nearest] - rounding
        for (i, old), new, key in zip(popped, nearest.tolist(), keys.tolist()):
            heappush(heaps[new], (key, i))
            if old != new:
                moves.append((i, old, new))
    return moves


def _blocks(scale: int) -> Callable:
    """Vectors as whole numbers, thousands to a row, none in a cluster yet."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                vectors = np.floor(scale * some.column("v").flatten().to_numpy())
                if np.abs(vectors).max(initial=0) > LARGEST:
                    raise ValueError(f"a component is beyond {LARGEST} / {scale}")
                ids = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column("id"))
                yield pa.RecordBatch.from_arrays([ids, pa.array([vectors.astype(np.int32).tobytes()], pa.binary())], ["ids", "vectors"])

    return blocks


def _read(row: dict, clusters: int) -> tuple[np.ndarray, list, list, np.ndarray]:
    """Vectors, heaps, loose vectors and sums (a row per cluster, the count first) of a block."""
    n = len(row["ids"])
    vectors = np.frombuffer(row["vectors"], np.int32).reshape(n, -1)
    if row.get("members") is None:
        return vectors, [[] for _ in range(clusters)], list(range(n)), np.zeros((clusters, 1 + vectors.shape[1]), np.int64)
    entries = list(zip(row["keys"], row["members"]))
    ends = np.cumsum([0, *row["sizes"]])
    return vectors, [entries[a:b] for a, b in zip(ends[:-1], ends[1:])], [], np.array(row["sums"], np.int64).reshape(clusters, -1)


def _step(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    """Blocks with every vector in the heap of its nearest centroid."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                row = block.to_pylist()[0]
                vectors, heaps, loose, sums = _read(row, len(centroids))
                for i, old, new in reassign(vectors, heaps, loose, centroids, drift):
                    sums[new] += [1, *vectors[i]]
                    if old >= 0:
                        sums[old] -= [1, *vectors[i]]
                entries = [entry for heap in heaps for entry in heap]
                state = [[i for _, i in entries], [key for key, _ in entries], [len(heap) for heap in heaps], sums.reshape(-1).tolist()]
                kinds = (pa.int32(), pa.float64(), pa.int32(), pa.int64())
                columns = [pa.array([values], pa.list_(kind)) for values, kind in zip(state, kinds)]
                yield pa.RecordBatch.from_arrays([block.column("ids"), block.column("vectors"), *columns], ["ids", "vectors", "members", "keys", "sizes", "sums"])

    return step


def _members(centroids: np.ndarray) -> Callable:
    """Each vector of stored blocks with its cluster and squared distance."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = batch.column("ids")[at].values
                row = batch.slice(at, 1).to_pylist()[0]
                cluster = np.empty(len(ids), np.int32)
                cluster[row["members"]] = np.repeat(np.arange(len(centroids)), row["sizes"])
                vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1)
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return members


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Rounded-down means of the members; the centroid itself where there are none."""
    sums = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    totals = {row.pos: int(row.total) for row in sums.collect()}
    width = 1 + centroids.shape[1]
    new = centroids.copy()
    for c in range(len(centroids)):
        if count := totals.get(c * width, 0):
            new[c] = [totals[c * width + 1 + i] // count for i in range(width - 1)]
    return new


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Vectors in groups around ``clusters`` centroids, after ``rounds`` of moving those.

    Components are taken as floor(``scale`` * x), and all arithmetic on them is
    exact, so that results don't depend on how rows are spread.  The first
    centroids are the vectors whose ids hash lowest with ``seed``.  A vector
    belongs to the nearest centroid (the lower number, if two are as near);
    a centroid moves to the rounded-down mean of its members, or stays if it
    has none.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster, and over all), and the
    ``centroid``.  Vectors that are null, have another ``width`` or hold a
    null, infinite or NaN component are left out.  Ids may be null or repeat.
    With fewer vectors than ``clusters``, each is a centroid at first.  Other
    columns are ignored.

    Vectors are stored in blocks of some thousands with their heaps of bounds
    (see :func:`reassign`); a round reads these, and no shuffle carries more
    than sums.  The driver only holds centroids.
    """
    spark = vectors.sparkSession
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter((F.size("v") == width) & finite)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([[math.floor(scale * x) for x in row.v] for row in first], np.int64).reshape(len(first), width)

    ids = f"ids array<{kept.schema['id'].dataType.simpleString()}>, vectors binary"
    state, drift = kept.mapInArrow(_blocks(scale), ids), Drift(len(centroids))
    for turn in range(rounds + 1):
        stepped = state.mapInArrow(_step(centroids, drift.total), f"{ids}, members array<int>, keys array<double>, sizes array<int>, sums array<bigint>")
        state = materialize(stepped, "clusters")
        if turn < rounds:
            old, centroids = centroids, _moved(state, centroids)
            drift.move(old, centroids)

    found = materialize(state.mapInArrow(_members(centroids), f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance bigint"), "members")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist()) for c, centroid in enumerate(centroids)]
    groups = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.withColumnRenamed("id", id_col).join(F.broadcast(groups), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
