"""Centroid clustering of vectors in whole numbers, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first.  A vector starts at some
centroid and walks down its list.  When it meets a nearer centroid it jumps to that
one's list.  Centroids that it has met are not compared again.  By the triangle
inequality it can stop at the first one that lies more than twice as far from the
current centroid as the vector does.

Components are whole numbers and sums are exact, so the result does not depend on how
the rows are dealt over tasks.  One round is one pass over the vectors: tasks send one
sum for each centroid, and only the centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.storage import written

WIDTH = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Rows that a task compares at once.
BLOCK_ROWS = 10_000
#: Largest component taken; distances of larger ones would not fit into 64 bits.
LARGEST = 2.0**20


def whole_vectors(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """vec_id and `vector`, each component x as floor(scale * x), of the rows with `width` usable components."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST))
    return vectors.where((F.size(x) == width) & usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    )


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = vectors.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in chosen], dtype=np.int64)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all centroids, nearest first, and their squared distances."""
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    order, apart = neighbour_lists(centroids)
    current = np.zeros(len(vectors), dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(vectors), len(centroids)), dtype=bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), dtype=np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        at, list_ = place[walking], current[walking]
        going = apart[list_, at] <= 4 * distance[walking]
        walking, at, list_ = walking[going], at[going], list_[going]
        met = order[list_, at]
        place[walking] += 1
        new = ~visited[walking, met]
        some, met = walking[new], met[new]
        visited[some, met] = True
        away = ((vectors[some] - centroids[met]) ** 2).sum(1)
        better = (away < distance[some]) | ((away == distance[some]) & (met < current[some]))
        jumped = some[better]
        current[jumped], distance[jumped], place[jumped] = met[better], away[better], 0
        walking = walking[place[walking] < len(centroids)]
    return current, distance


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a task's rows, some at a time."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield part.column("vec_id"), part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, part in blocks(batches):
            cluster, _ = nearest_centroid(part, centroids)
            for c in np.unique(cluster):
                total[c] += part[cluster == c].sum(0)
            count += np.bincount(cluster, minlength=len(centroids))
        for c in np.flatnonzero(count):
            yield pa.RecordBatch.from_pydict({"cluster": [int(c)], "n": [int(count[c])], "total": [total[c]]})

    parts = vectors.mapInArrow(sums, "cluster long, n long, total array<long>")
    added = parts.select("cluster", "n", F.posexplode("total").alias("at", "x")).groupBy("cluster", "at")
    moved = centroids.copy()
    for r in added.agg(F.sum("x").alias("x"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["at"]] = r["x"] // r["n"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of each vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in blocks(batches):
            cluster, distance = nearest_centroid(part, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, cluster, squared distance, inertia of the cluster and of all, and a digest of the centroid.

    Rows whose vector is null, has another length than WIDTH, or holds a null, an
    infinite, a NaN or a huge component (over LARGEST) take no part.  With fewer
    vectors than `clusters`, each is a centroid.  Rows with the same vec_id are
    clustered one by one; an empty table gives no rows, and other columns are ignored.
    """
    whole = whole_vectors(vectors)
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return assigned(whole.where("false"), centroids).selectExpr(
            "*", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256"
        )
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    found = written(assigned(whole, centroids))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    described = vectors.sparkSession.createDataFrame(
        [(c, n, sum(inertia.values()), digest(c)) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of the vectors of `embeddings`."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
