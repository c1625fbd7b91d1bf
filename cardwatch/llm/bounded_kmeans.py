"""Exact k-means that skips most distances by bounds on how far centroids moved.

When a vector is compared with all centroids, its distances to the nearest and the
second nearest are kept together with the round. The centroids of all rounds are kept
too, so later rounds know how far each has moved since in total. That is never more
than the sum of its moves, and less when it turns back. A vector stays where it is
while its nearest centroid, even if it moved away, must be nearer than any other that
moved closer; otherwise it is compared with all centroids again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers
from cardwatch.runtime import stored

# Below this size of components, squared distances of up to 1,024 components fit
# into 64 bits and, below the second, are exact in double precision.
LARGEST = 2.0**25
LARGEST_EXACT = 2.0**20

STATE = "vec_id long, vector array<double>, cluster int, checked int, nearest double, second double"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid in the same row, or to
    one centroid; components are whole numbers."""
    apart = vectors - centroids
    if np.abs(apart).max(initial=0) >= 2 * LARGEST_EXACT:
        apart = apart.astype(np.int64)
    return (apart**2).sum(axis=-1).astype(np.int64)


def reassign(vectors: np.ndarray, cluster: np.ndarray, checked: np.ndarray, nearest: np.ndarray, second: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Update, in place, the assignment of vectors to the last centroids in
    ``history`` (round, centroid, component), and return which were compared anew.
    ``checked`` is the round of the last comparison, or -1."""
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]) ** 2).sum(axis=2))
    others = moved[:, None, :].repeat(moved.shape[1], axis=1)
    others[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0
    farthest_other = others.max(axis=2)
    # Ties must go to the smaller number, so bounds have to differ by more than
    # rounding can add.
    slack = 1e-9 * (1 + nearest + second)
    sure = (checked >= 0) & (nearest + moved[checked, cluster] + slack < second - farthest_other[checked, cluster])
    anew = np.flatnonzero(~sure)
    if len(anew):
        squares = np.stack([squared_distances(vectors[anew], c) for c in history[now]], axis=1)
        cluster[anew] = squares.argmin(axis=1)
        two = np.sort(squares, axis=1)[:, :2]
        nearest[anew] = np.sqrt(two[:, 0])
        second[anew] = np.sqrt(two[:, 1]) if two.shape[1] > 1 else np.inf
        checked[anew] = now
    return anew


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            columns = [batch.column(i).to_numpy(zero_copy_only=False).copy() for i in range(2, 6)]
            reassign(vectors, *columns, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], names=batch.schema.names)

    return stored(state.mapInArrow(assign, STATE), "clusters")


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each
    vector after ``rounds`` rounds from the centroids ``start``.

    ``vectors`` has ``vec_id, vector`` with whole numbers as components, as many as the
    centroids have and none of ``LARGEST`` or more; other rows are left out and other
    columns ignored. Each round assigns all vectors to their nearest centroid, ties to
    the smaller number, and moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. Then vectors are assigned once more. ``distance`` is
    squared, the inertias are its sums over the cluster and over all rows. Repeated rows
    count each. The hash is that of the centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    size = start.shape[1] if len(start) else 0
    fitting = F.coalesce((F.size("vector") == size) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST)), F.lit(False))
    state = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(fitting if len(start) else F.lit(False))
    state = state.selectExpr("*", "0 as cluster", "-1 as checked", "0d as nearest", "0d as second")
    history = np.asarray(start, np.float64)[None]
    for _ in range(rounds if len(start) else 0):
        state = _assigned(state, history)
        sums = [F.sum(F.col("vector")[i].cast("long")).alias(f"s{i}") for i in range(size)]
        # One row per centroid.
        means = {r["cluster"]: [r[f"s{i}"] // r["n"] for i in range(size)] for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
        history = np.concatenate([history, [[means.get(i, c) for i, c in enumerate(history[-1])]]])
    if len(start):
        state = _assigned(state, history)

    centroids = spark.createDataFrame([(i, c) for i, c in enumerate(history[-1].tolist())], "cluster int, centroid array<double>")
    apart = F.aggregate(F.zip_with("vector", "centroid", lambda x, c: (x - c).cast("long")), F.lit(0).cast("long"), lambda total, x: total + x * x)
    found = state.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", apart.alias("distance"))
    inertias = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in history[-1]]
    summary = spark.createDataFrame([(i, n, sum(inertias.values()), names[i]) for i, n in inertias.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
