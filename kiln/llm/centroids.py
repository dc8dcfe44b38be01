"""Cluster embedding vectors around centroids, with distances skipped by bounds.

Vectors are integers, so sums, centroids and distances are exact and equal in every run. Each
vector remembers how far every centroid was when it last measured that distance, and in which
round. The centroids of all rounds are kept. A remembered distance is loosened by how far the
centroid lies from where it was then: a centroid that went away and came back loosens nothing.
Where the loosened bounds still say that the own centroid is nearest, nothing is measured; every
other distance that could matter is measured exactly.

Sums per centroid are formed in each task first, so one crowded cluster costs no more than many
small ones. Only centroids and their sums reach Spark's driver.

Defined results: vectors with another number of components, or with a component that is missing
or not finite, are left out. So are vectors with a component beyond two million, whose distances
don't fit 64 bits; an inertia that doesn't fit is given as the largest number that does. Equal distances go to the centroid with the smaller number. Repeated rows
count each time. With fewer vectors than clusters, each vector starts a cluster. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
SEED = 1
MAX_COMPONENT = 1 << 21
MAX_LONG = (1 << 63) - 1

STATE = "vec_id long, vector array<int>, cluster int, measured binary, rounds binary"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def nearest(
    vectors: np.ndarray, own: np.ndarray, measured: np.ndarray, rounds: np.ndarray, history: list[np.ndarray]
) -> np.ndarray:
    """Each vector's nearest centroid of the last round of ``history``.

    ``own`` is the nearest one of an earlier round. ``measured`` and ``rounds`` hold the distance
    to each centroid and when it was measured; both are brought up to date in place.
    """
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((np.stack(history) - centroids) ** 2).sum(2))
    row = np.arange(len(vectors))
    number = np.arange(len(centroids))
    loosened = moved[rounds, number]
    # Room for rounding: remembered distances have single precision.
    least = measured * (1 - 1e-6) - loosened * (1 + 1e-6) - 1e-3
    most = (measured[row, own] + loosened[row, own]) * (1 + 1e-6) + 1e-3
    own_only = number == own[:, None]
    open_rows = np.flatnonzero(((least <= most[:, None]) & ~own_only).any(1))
    exact = ((vectors[open_rows] - centroids[own[open_rows]]) ** 2).sum(1)
    most[open_rows] = np.sqrt(exact) * (1 + 1e-6) + 1e-3
    check = (least[open_rows] <= most[open_rows, None]) | own_only[open_rows]
    at, which = np.nonzero(check)
    squares = np.full(check.shape, np.iinfo(np.int64).max)
    squares[at, which] = ((vectors[open_rows[at]] - centroids[which]) ** 2).sum(1)
    measured[open_rows[at], which] = np.sqrt(squares[at, which])
    rounds[open_rows[at], which] = now
    found = own.copy()
    found[open_rows] = squares.argmin(1)
    return found


def _assigned(history: list[np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    clusters = len(history[-1])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, shape = _vectors(batch), (batch.num_rows, clusters)
            if len(history) > 1:
                own = batch.column("cluster").to_numpy()
                measured = np.frombuffer(b"".join(batch.column("measured").to_pylist()), np.float32).reshape(shape).copy()
                rounds = np.frombuffer(b"".join(batch.column("rounds").to_pylist()), np.uint16).reshape(shape).copy()
            else:
                own = np.zeros(batch.num_rows, np.int32)
                measured, rounds = np.zeros(shape, np.float32), np.zeros(shape, np.uint16)
            own = nearest(vectors, own, measured, rounds, history)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("vector"),
                    pa.array(own.astype(np.int32)),
                    pa.array([r.tobytes() for r in measured], pa.binary()),
                    pa.array([r.tobytes() for r in rounds], pa.binary()),
                ],
                ["vec_id", "vector", "cluster", "measured", "rounds"],
            )

    return assign


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of a task's vectors per cluster."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors, own = _vectors(batch), batch.column("cluster").to_numpy()
        for cluster in np.unique(own):
            mine = vectors[own == cluster]
            total[int(cluster)] = total.get(int(cluster), 0) + np.append(mine.sum(0), len(mine))
    for cluster, sums in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(sums), cluster, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
            ["cluster", "place", "total"],
        )


def _moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster's vectors; an empty cluster's centroid stays."""
    sums = assigned.select("cluster", "vector").mapInArrow(_sums, "cluster int, place int, total long")
    sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = {(r.cluster, r.place): int(r.total) for r in sums.collect()}
    moved, last = centroids.copy(), centroids.shape[1]
    for cluster in {cluster for cluster, _ in total}:
        moved[cluster] = [total[cluster, place] // total[cluster, last] for place in range(last)]
    return moved


def _distances(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = ((_vectors(batch) - centroids[batch.column("cluster").to_numpy()]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("cluster"), pa.array(squares)], ["vec_id", "cluster", "distance"]
            )

    return measure


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and integer ``vector`` of the rows of ``embeddings`` that can be clustered."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= MAX_COMPONENT, F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return embeddings.where((F.size("embedding") == components) & usable).select("vec_id", scaled.alias("vector"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> DataFrame:
    """Cluster, squared distance to its centroid and inertia of every row of ``vectors``
    (``vec_id``, ``vector``).

    The first centroids are the vectors with the smallest hash of seed and id.
    """
    spark = vectors.sparkSession
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(place, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    history, state = [np.array([r.vector for r in first], np.int64)], vectors
    for step in range(rounds + 1):
        path = new_run_dir(spark, "clusters")
        state.mapInArrow(_assigned(history), STATE).write.parquet(path)
        state = spark.read.parquet(path)
        if step < rounds:
            history.append(_moved(state, history[-1]))
    path = new_run_dir(spark, "distances")
    measured = state.select("vec_id", "vector", "cluster").mapInArrow(
        _distances(history[-1]), "vec_id long, cluster int, distance long"
    )
    measured.write.parquet(path)
    measured = spark.read.parquet(path)
    exact_sum = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r.cluster: int(r.inertia) for r in measured.groupBy("cluster").agg(exact_sum.alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    whole = min(sum(inertia.values()), MAX_LONG)
    rows = [(cluster, min(own, MAX_LONG), whole, digests[cluster]) for cluster, own in inertia.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(F.broadcast(totals), "cluster").select(*(field.split()[0] for field in RESULT.split(", ")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with distances and inertia."""
    return cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
