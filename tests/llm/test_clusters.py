"""K-means with loosened bounds against plain k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from reelwise.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, bound int"


def plain_k_means(rows, count, rounds):
    """(id, cluster, squared distance) of every whole vector, and the final centroids."""
    kept = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))[:count]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        placed = []
        for i, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            placed.append((i, far.index(min(far)), min(far)))
        if turn < rounds:
            for c in range(len(centroids)):
                members = [v for (_, v), p in zip(kept, placed) if p[1] == c]
                if members:
                    centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return placed, centroids


@pytest.mark.parametrize("count,rounds", [(7, 6), (40, 5)])
def test_clusters_equal_plain_k_means(spark, count, rounds):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(9, 64)) / 8
    rows = [(i, (centres[i % 9] + draw.normal(size=64) / 30).astype("float32").tolist()) for i in range(260)]
    rows += [(1000 + i, rows[5][1]) for i in range(90)]  # a third of the rows alike
    rows += [(5, rows[5][1]), (2000, [0.0] * 64), (2001, [-0.0] * 64)]
    odd = [(3000, None), (3001, []), (3002, [0.1] * 63), (3003, [None] + [0.1] * 63), (3004, [math.nan] * 64), (3005, [math.inf] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], SCHEMA)
    placed, centroids = plain_k_means(rows + odd, count, rounds)
    got = clusters.cluster_vectors(table, clusters=count, rounds=rounds).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(placed)
    for r in got:
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for _, c, d in placed if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in placed)


def test_total_displacement_forgets_detours():
    """A centroid that moved away and came back loosens no bound."""
    away = np.zeros((3, 2, 64), "int64")
    away[1] = 100
    assert (clusters.displacements(away)[0] == 0).all()
    assert (clusters.displacements(away)[1] == 800).all()


def test_few_or_no_vectors(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    one = clusters.cluster_vectors(spark.createDataFrame([(None, [0.5] * 64, "x", 1), (8, [0.5] * 64, "x", 1)], SCHEMA)).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in one] == [(0, 0, 0)] * 2
