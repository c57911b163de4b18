"""Exact k-means on integer vectors, with bounds that spare most distances.

Every vector keeps its cluster, a lower bound of its distance to all other
centroids, and the round in which that bound was measured.  Centroids move
after each round.  By the triangle inequality the bound shrinks by at most the
distance between where a centroid was in that round and where it is now.  All
earlier centroids are kept for this: the length of the total displacement is
never more, and often much less, than the sum of the single moves, as
centroids wander back and forth.

A vector nearer to its own centroid than the loosened bound stays without
another look.  All others are compared with every centroid again.  Distances
are whole numbers, so results equal those of plain k-means to the last digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import stored

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
#: Components stay within this size, so that squared distances fit in 64 bits.
LARGEST = 2**27
#: Room for rounding in the comparison of bounds, relative to their size.
SLACK = 1e-9

STATE = "vec_id long, point array<int>, cluster int, distance long, bound double, measured int"


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, point) with point = floor(256 x) of every complete, finite vector."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return embeddings.filter((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("point"))


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.filter(F.col("vec_id").isNotNull()).orderBy(draw, "point").limit(clusters).collect()
    return np.array([row["point"] for row in chosen], "int64")


def all_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centroid."""
    return np.stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def displacements(history: np.ndarray) -> np.ndarray:
    """For each earlier round and cluster: the largest distance that any *other* centroid lies from its place then."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2).astype("float64"))
    most = np.empty_like(moved)
    for cluster in range(moved.shape[1]):
        most[:, cluster] = np.delete(moved, cluster, axis=1).max(axis=1, initial=0)
    return most


def assign(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over Arrow batches that moves each vector to its nearest latest centroid.

    ``history`` holds the centroids of all rounds so far, the latest last.
    """
    now, centroids, loosen = len(history) - 1, history[-1], displacements(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().astype("int64").reshape(len(batch), -1)
            cluster, bound, measured = (batch[name].to_numpy(zero_copy_only=False).copy() for name in ("cluster", "bound", "measured"))
            distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
            own = np.sqrt(distance.astype("float64"))
            rescan = np.flatnonzero(own * (1 + SLACK) + SLACK >= (bound - loosen[measured, cluster]) * (1 - SLACK))
            if len(rescan):
                found = all_distances(points[rescan], centroids)
                cluster[rescan] = found.argmin(axis=1)  # the first of equal ones
                distance[rescan] = found.min(axis=1)
                found[np.arange(len(rescan)), cluster[rescan]] = np.iinfo("int64").max
                bound[rescan] = np.sqrt(found.min(axis=1).astype("float64"))
                measured[rescan] = now
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["point"], pa.array(cluster), pa.array(distance), pa.array(bound), pa.array(measured)],
                names=["vec_id", "point", "cluster", "distance", "bound", "measured"],
            )

    return run


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of each cluster's mean; a cluster without vectors stays where it is."""
    sums = [F.sum(F.col("point")[i].cast("long")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    # One row for each cluster.
    for cluster, count, total in state.groupBy("cluster").agg(F.count(F.lit(1)), F.array(*sums)).collect():
        moved[cluster] = np.array(total, "int64") // count
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster, squared distance and inertia of every complete vector of ``embeddings``.

    ``embeddings`` needs vec_id and embedding; other columns are ignored.
    Vectors of another length or with a null, NaN or infinite component are left
    out.  Components beyond 2^27 / 256 count as that value.  Repeated rows count
    each time.  Fewer vectors than clusters give fewer clusters, an empty table
    gives no rows.
    """
    points = stored(whole_vectors(embeddings), "vectors")
    centroids = first_centroids(points, clusters)
    # Unmeasured bounds are 0, so that the first round looks at every centroid.
    state = points.select(
        "vec_id", "point", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
        F.lit(0.0).alias("bound"), F.lit(0).alias("measured"),
    )
    if not len(centroids):
        return _result(state.limit(0), centroids)
    history = centroids[None]
    for _ in range(rounds):
        state = stored(state.mapInArrow(assign(history), STATE), "clusters")
        history = np.concatenate([history, moved_centroids(state, history[-1])[None]])
    return _result(stored(state.mapInArrow(assign(history), STATE), "clusters"), history[-1])


def _result(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(row["cluster_inertia"] for row in inertia)
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    # One row for each cluster that has vectors.
    about = state.sparkSession.createDataFrame(
        [(row["cluster"], row["cluster_inertia"], total, digests[row["cluster"]]) for row in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return state.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
