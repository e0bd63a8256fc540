"""Exact k-means over integer vectors, with bounds that spare most distances.

Each vector carries a lower bound of its distance to every centroid but its
own.  When the centroids move, the bound is loosened by as much as any other
centroid can have come nearer.  The full way that a centroid moved is more than
needed: all vectors of a cluster lie in a sphere around its old centroid, and
seen from the middle of the way, only the direction in which that sphere lies
counts (:func:`tight_drift`).  A vector that is nearer to its own centroid than
its bound stays; the others are compared with all centroids.  Distances are
integers, so the result is the same as without bounds, on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.scratch import Scratch
from tablewright.llm.tables import corpus_table, unique_columns

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
LARGEST_COMPONENT = 2.0 ** 21
_STATE = "components binary, cluster int, distance bigint, nearest_other double, compared boolean"


def tight_drift(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """``[i, j]``: how much nearer centroid ``j`` can have come to a vector within
    ``radius[i]`` of ``old[i]``, when it moved from ``old[j]`` to ``new[j]``.

    The points that a move of length ``d`` brings nearer by ``s`` or more lie
    inside a branch of a hyperbola whose asymptotes leave the middle of the way
    at the angle with cosine ``s / d``.  So a point seen from there at an angle
    ``a`` to the way gains less than ``d * cos(a)``.  Of a sphere, the angle to
    its centre less half of the angle that it fills counts, in the plane through
    the way and the centre.
    """
    way = new - old
    length = np.linalg.norm(way, axis=1)
    seen = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.linalg.norm(seen, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((seen * way[None]).sum(axis=2) / (far * length[None]), -1, 1))
        filled = np.where(far > radius[:, None], np.arcsin(np.clip(radius[:, None] / far, 0, 1)), np.pi)
    nearest = np.clip(np.nan_to_num(angle - filled, nan=0.0), 0, np.pi / 2)
    return length[None] * np.cos(nearest)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to all centroids."""
    largest = max(1, int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if largest ** 2 * vectors.shape[1] < 2 ** 51:  # doubles hold every sum exactly, and multiply faster
        vectors, centroids = vectors.astype(np.float64), centroids.astype(np.float64)
    products = vectors @ centroids.T
    return ((vectors ** 2).sum(axis=1)[:, None] - 2 * products + (centroids ** 2).sum(axis=1)).astype(np.int64)


@dataclass(frozen=True)
class Move:
    """Centroids, and how far they may have come nearer to each cluster."""

    centroids: np.ndarray
    loosened: np.ndarray | None = None


def _integers(column: pa.Array) -> np.ndarray:
    """The integer vectors of a batch of lists of numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(column), -1)


def _assign(batches: Iterator[pa.RecordBatch], move: Move) -> Iterator[pa.RecordBatch]:
    """Each vector with its nearest centroid; the first one of equally near."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        if move.loosened is None:
            vectors = _integers(batch.column("vector"))
            cluster, distance, bound = np.zeros(n, np.int32), np.zeros(n, np.int64), np.zeros(n)
            compared = np.ones(n, bool)
        else:
            vectors = np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int32).reshape(n, -1).astype(np.int64)
            cluster = batch.column("cluster").to_numpy().copy()
            distance = ((vectors - move.centroids[cluster]) ** 2).sum(axis=1)
            bound = batch.column("nearest_other").to_numpy() - move.loosened[cluster]
            own = np.sqrt(distance)
            compared = own * (1 + 1e-9) + 1e-6 >= bound  # rounding never decides
        at = np.flatnonzero(compared)
        if len(at):
            every = squared_distances(vectors[at], move.centroids)
            cluster[at] = every.argmin(axis=1)
            distance[at] = every[np.arange(len(at)), cluster[at]]
            every[np.arange(len(at)), cluster[at]] = np.iinfo(np.int64).max
            bound[at] = np.sqrt(every.min(axis=1))
        packed = vectors.astype(np.int32)
        width = packed.shape[1] * 4
        components = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), n, [None, pa.py_buffer(packed.tobytes())]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), components, pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(bound), pa.array(compared)],
            names=["vec_id", "components", "cluster", "distance", "nearest_other", "compared"])


def _sums(batches: Iterator[pa.RecordBatch], clusters: int) -> Iterator[pa.RecordBatch]:
    """A task's sum of each component, number of vectors and greatest distance
    by cluster."""
    sums, counts, farthest = None, np.zeros(clusters, np.int64), np.zeros(clusters, np.int64)
    for batch in batches:
        if batch.num_rows:
            vectors = np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int32).reshape(batch.num_rows, -1)
            cluster = batch.column("cluster").to_numpy()
            sums = np.zeros((clusters, vectors.shape[1]), np.int64) if sums is None else sums
            for c in np.unique(cluster):
                sums[c] += vectors[cluster == c].sum(axis=0, dtype=np.int64)
            counts += np.bincount(cluster, minlength=clusters)
            np.maximum.at(farthest, cluster, batch.column("distance").to_numpy())
    if sums is not None:
        places = sums.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(clusters, dtype=np.int32), places)), pa.array(np.tile(np.arange(places, dtype=np.int32), clusters)),
             pa.array(sums.reshape(-1)), pa.array(np.repeat(counts, places)), pa.array(np.repeat(farthest, places))],
            names=["cluster", "place", "total", "vectors", "farthest"])


def _moved(state: DataFrame, centroids: np.ndarray) -> Move:
    """The centroids moved to the middle of their vectors, rounded down."""
    k = len(centroids)
    totals = (state.select("components", "cluster", "distance")
              .mapInArrow(lambda b: _sums(b, k), "cluster int, place int, total bigint, vectors bigint, farthest bigint")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                               F.sum("vectors").alias("vectors"), F.max("farthest").alias("farthest")))
    new, radius = centroids.copy(), np.zeros(k)
    for r in totals.collect():  # a row for each component of each centroid
        radius[r["cluster"]] = np.sqrt(r["farthest"])
        if r["vectors"]:
            new[r["cluster"], r["place"]] = int(r["total"]) // r["vectors"]
    drift = tight_drift(centroids.astype(np.float64), new.astype(np.float64), radius * (1 + 1e-9))
    np.fill_diagonal(drift, 0)
    return Move(new, drift.max(axis=1, initial=0))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the least seeded hashes."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(mark, "vector").limit(clusters).select("vector").collect()
    return np.array([[int(np.floor(SCALE * float(x))) for x in r[0]] for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = DIMENSIONS,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Every vector's ``vec_id, cluster`` and squared ``distance``, and whether the
    last round ``compared`` it with all centroids; and the centroids.

    Components are multiplied by ``SCALE`` and rounded down.  Left out are null
    vectors, those of another length, and those with a component that is null,
    not finite or above ``LARGEST_COMPONENT`` in size, whose squares would not
    fit 64 bits.  Repeated rows count each; a null id is an id like others.  With
    fewer vectors than ``clusters`` each is a centroid, and without any the
    result is empty.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-clusters")
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST_COMPONENT, F.lit(False)))
    kept = unique_columns(vectors, id_column, vector_column).toDF("vec_id", "vector").filter((F.size("vector") == dimensions) & fits)
    schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, {_STATE}"
    move = Move(first_centroids(kept, clusters, seed))
    if not len(move.centroids):
        return spark.createDataFrame([], schema).select("vec_id", "cluster", "distance", "compared"), move.centroids
    state = kept
    for step in range(rounds + 1):
        state = scratch.write(state.mapInArrow(lambda batches, move=move: _assign(batches, move), schema), f"assigned-{step}")
        if step:
            scratch.drop(f"assigned-{step - 1}")
        if step < rounds:
            move = _moved(state, move.centroids)
    return state.select("vec_id", "cluster", "distance", "compared"), move.centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table in ``CLUSTERS`` clusters, with the sums of
    squared distances and a digest of each cluster's centroid."""
    assigned, centroids = cluster_vectors(corpus_table(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = (spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
             .crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    # One row for each cluster.
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
