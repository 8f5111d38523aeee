"""Clustering vectors around centroids, in whole numbers.

Components are scaled and rounded down to integers, so sums, means and
distances are exact and a result doesn't depend on how the rows are dealt.

The nearest centroid is found by equal-average equal-variance search. Centroids
are sorted by the mean of their components, and each vector looks outward from
its own mean. For vectors of n components,

    distance >= n * (difference of means)**2 + n * (difference of deviations)**2

so the search ends where the first term alone exceeds the best distance so far,
and skips centroids for which both together do. What is left is computed in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.columns import free_names

SCALE = 256
#: Greatest sum of a vector's integers. Each is held within its share of it, so that no square below leaves 64 bits.
LIMIT = 1 << 30


def integers(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` numbers each as rows of scaled integers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -(LIMIT // size), LIMIT // size).astype(np.int64).reshape(-1, size)


def spread(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each row's components, and their deviation times their number."""
    total = rows.sum(axis=1)
    return total, np.sqrt(rows.shape[1] * np.einsum("ij,ij->i", rows, rows) - total * total)


class Centroids:
    """Centroids sorted by mean, to find the nearest of each vector."""

    def __init__(self, rows: np.ndarray):
        total, _ = spread(rows)
        self.number = np.argsort(total, kind="stable")
        self.rows = rows[self.number]
        self.total, self.deviation = spread(self.rows)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one on ties, and its squared distance."""
        size, last = vectors.shape[1], len(self.rows) - 1
        total, deviation = spread(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max // size)
        number = np.full(len(vectors), len(self.rows))
        active = np.arange(len(vectors))
        right = np.searchsorted(self.total, total)
        left = right - 1
        while len(active):
            below = np.where(left >= 0, total[active] - self.total[np.maximum(left, 0)], np.iinfo(np.int64).max)
            above = np.where(right <= last, self.total[np.minimum(right, last)] - total[active], np.iinfo(np.int64).max)
            gap, go_left = np.minimum(below, above), below <= above
            # a gap greater than sums can have means that no centroid is left on either side
            going = gap <= 2 * LIMIT
            going[going] = gap[going] ** 2 <= size * best[active[going]]
            active, left, right, gap, go_left = (x[going] for x in (active, left, right, gap, go_left))
            at = np.where(go_left, left, right)
            left, right = left - go_left, right + ~go_left
            # slightly less than the true bound, so that rounding never rejects an equal distance
            apart = np.maximum(np.abs(deviation[active] - self.deviation[at]) - 1e-6, 0)
            near = np.flatnonzero((gap.astype(float) ** 2 + apart ** 2) * (1 - 1e-12) <= size * best[active])
            some, at = active[near], at[near]
            away = vectors[some] - self.rows[at]
            distance = np.einsum("ij,ij->i", away, away)
            better = (distance < best[some]) | ((distance == best[some]) & (self.number[at] < number[some]))
            best[some[better]], number[some[better]] = distance[better], self.number[at[better]]
        return number, best


def usable(column: str, size: int) -> Column:
    """Whether a vector has exactly ``size`` components, none of them null, infinite or NaN."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(column) == size) & finite, F.lit(False))


def first_centroids(vectors: DataFrame, column: str, size: int, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 after the seed, by ascending hash."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    drawn = vectors.select(F.sha2(name, 256).alias("hash"), F.col(column).alias("vector")).orderBy("hash", "vector").limit(k).toArrow()
    return integers(drawn["vector"].combine_chunks(), size)


def move(vectors: DataFrame, column: str, rows: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    count, size = rows.shape
    table = vectors.sparkSession.sparkContext.broadcast(Centroids(rows))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            found = integers(batch.column(0), size)
            np.add.at(sums, table.value.nearest(found)[0], np.column_stack((found, np.ones(len(found), np.int64))))
        some = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(some), *(pa.array(x) for x in sums[some].T)], ["cluster", *places])

    places = [f"s{k}" for k in range(size + 1)]
    summed = (vectors.select(column).mapInArrow(add_up, "cluster long, " + ", ".join(f"{p} long" for p in places))
                     .groupBy("cluster").agg(*(F.sum(p).alias(p) for p in places)).toArrow())
    moved = rows.copy()
    sums = np.column_stack([summed[p].to_numpy() for p in places])
    moved[summed["cluster"].to_numpy()] = sums[:, :-1] // sums[:, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int = 5, size: int = 64, seed: int = 0,
                    column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """``vectors`` (vec_id, embedding, ...) with cluster and distance, and the table of centroids (cluster, centroid).

    Vectors of another size, or with a component that is null or not finite,
    are left out. ``distance`` is squared, in scaled integers; of centroids
    equally near, the smaller number counts. Components beyond 2**22 / size count
    as that. Equal rows are separate vectors, and with fewer than ``k`` vectors
    each starts a centroid. An empty table gives two empty ones. Columns of
    ``vectors`` called cluster or distance are replaced. The table is read
    once for each round and twice more, so it should be a stored one.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(usable(column, size))
    rows = first_centroids(vectors, column, size, k, seed)
    for _ in range(rounds if len(rows) else 0):
        rows = move(vectors, column, rows)
    table = spark.sparkContext.broadcast(Centroids(rows))

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def nearest(found: pa.Array) -> pa.Array:
        number, distance = table.value.nearest(integers(found, size))
        return pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    vectors = vectors.drop("cluster", "distance")
    (found,) = free_names(vectors, "nearest")
    assigned = (vectors.withColumn(found, nearest(column))
                       .select(*(F.col(f"`{c}`") for c in vectors.columns), f"{found}.cluster", f"{found}.distance"))
    centroids = spark.createDataFrame([(n, row) for n, row in enumerate(rows.tolist())], "cluster int, centroid array<long>")
    return assigned, centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with the inertia of the cluster and of all, and a digest of the centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), k=40, seed=2)
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # one row a centroid
    clusters = (centroids.join(inertia, "cluster").crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
                         .select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256")))
    return (assigned.join(F.broadcast(clusters), "cluster")
                    .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
