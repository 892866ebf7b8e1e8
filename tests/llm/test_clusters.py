"""Clusters against exact rounds over all vectors, on made-up ones."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from lodestar.llm import clusters, queries


def plain(rows, k=16, rounds=3, width=64, scale=64, seed=1):
    """id -> (cluster, distance), with every vector compared with every centroid."""
    good = lambda v: v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows if good(v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        found = {i: min((square(v, c), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
        if turn < rounds:
            for n in range(len(centroids)):
                own = [kept[i] for i, (_, at) in found.items() if at == n]
                if own:
                    centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (n, d) for i, (d, n) in found.items()}, centroids


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, cluster int").repartition(3)


@pytest.mark.parametrize("k, rounds, width, levels", [(5, 3, 4, 3), (7, 12, 2, 400), (1, 2, 3, 9), (16, 0, 2, 50)])
def test_clusters_equal_exact_rounds(spark, k, rounds, width, levels):
    """Few levels make many ties and repeated vectors."""
    rng = random.Random(levels)
    rows = [(i, [rng.randrange(-levels, levels) / 64 for _ in range(width)]) for i in range(500)]
    want, centroids = plain(rows, k, rounds, width)
    got = clusters.cluster_vectors(frame(spark, rows), k, rounds, width).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())


def test_vectors_that_cannot_be_compared_are_left_out(spark):
    rows = [(1, [0.5, 0.25]), (2, None), (3, [0.5]), (4, [0.5, None]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [0.5, 0.25]), (8, [])]
    got = clusters.cluster_vectors(frame(spark, rows), width=2).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(1, 0), (7, 0)]
    assert clusters.cluster_vectors(frame(spark, rows[1:2]), width=2).count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 2.0]), (None, [3.0, 2.0]), (4, [1.0, 2.0]), (4, [9.0, 9.0])]
    got = clusters.cluster_vectors(frame(spark, rows), clusters=2, width=2).collect()
    assert sorted(str(r.vec_id) for r in got) == ["4", "4", "None", "None"]


def test_few_vectors_are_compared_again(spark):
    """Tight, distant groups keep their members: no heap is popped once centroids have settled."""
    rng = np.random.default_rng(2)
    centres = np.array([[0, 0], [1000, 0], [0, 1000]])
    vectors = (centres[np.arange(300) % 3] + rng.integers(-5, 6, (300, 2))).astype(np.int32)
    heaps, drift = [[], [], []], clusters.Drift(3)
    assert len(clusters.reassign(vectors, heaps, list(range(300)), centres, drift.total)) == 300
    drift.move(centres, centres + 2)
    before = [list(heap) for heap in heaps]
    assert clusters.reassign(vectors, heaps, [], centres + 2, drift.total) == [] and heaps == before


def test_embedding_clusters(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", "embedding").collect()
    want, centroids = plain([(r.vec_id, r.embedding) for r in rows])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = queries.embedding_clusters(spark, f"{data_dir}/odd").collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    assert all(r.centroid_sha256 == digests[r.cluster] for r in got)
