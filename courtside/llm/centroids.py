"""Centroid clustering of whole-number vectors with an exact, pruned nearest search.

Every round assigns each vector to its nearest centroid and moves the centroids
to the mean of theirs.  Most centroids are ruled out by two numbers.  For
vectors of d components with sums S and T and distances V and W from their own
means (times the square root of d, the standard deviations), the squared
distance is at least (S - T)**2 / d + (V - W)**2.  Centroids are kept in the
order of their sums, and a search walks outward from a vector's own sum on both
sides: once the first term alone exceeds the best distance found, a side is
done; if both terms do, only that centroid is skipped.  What remains is compared
in whole numbers, so results don't depend on the order of rows or on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root, scratch_path, ship_package

#: Greatest size of a whole-number component; products of sums then fit in 64 bits.
LIMIT = 1 << 20
#: Vectors that a task compares at a time.
BLOCK = 8192


def whole_vectors(column: pa.Array, dim: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete, and these as floor(scale * component)."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == dim)
    values = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(-1, dim)
    finite = np.isfinite(values).all(axis=1)
    return right[finite], np.clip(np.floor(values[finite] * scale), -LIMIT, LIMIT).astype(np.int64)


class Centroids:
    """Centroids (k, d) in the order of their sums, ready to be searched."""

    def __init__(self, centers: np.ndarray):
        self.number = np.argsort(centers.sum(axis=1), kind="stable")
        self.centers = centers[self.number]
        self.sums, self.spread = self._profile(self.centers)

    @staticmethod
    def _profile(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums, dim = vectors.sum(axis=1), vectors.shape[1]
        return sums, np.sqrt((dim * (vectors * vectors).sum(axis=1) - sums * sums) / dim)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number of and squared distance to each vector's nearest centroid (of
        equally near ones the smallest number), and how many distances it took."""
        n, dim = vectors.shape
        k = len(self.centers)
        sums, spread = self._profile(vectors)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.full(n, k)
        after = np.searchsorted(self.sums, sums)
        open_rows = {1: np.arange(n), -1: np.arange(n)}
        compared = 0
        for step in range(k):
            for side, rows in open_rows.items():
                at = after[rows] + step if side > 0 else after[rows] - 1 - step
                rows, at = rows[(0 <= at) & (at < k)], at[(0 <= at) & (at < k)]
                gap = (sums[rows] - self.sums[at]).astype(np.float64) ** 2 / dim
                # Slightly lower bounds than exact ones: rounding never rules out a nearest centroid.
                within = gap * (1 - 1e-9) <= best[rows]
                open_rows[side] = rows = rows[within]
                at, gap = at[within], gap[within]
                near = (gap + (spread[rows] - self.spread[at]) ** 2) * (1 - 1e-9) - 1 <= best[rows]
                rows, at = rows[near], at[near]
                compared += len(rows)
                apart = vectors[rows] - self.centers[at]
                distance = np.einsum("ij,ij->i", apart, apart)
                better = (distance < best[rows]) | ((distance == best[rows]) & (self.number[at] < number[rows]))
                best[rows[better]], number[rows[better]] = distance[better], self.number[at[better]]
            if not len(open_rows[1]) and not len(open_rows[-1]):
                break
        return number, best, compared


def _assigned(batches: Iterator[pa.RecordBatch], search: Centroids):
    """(ids, vectors, numbers, distances) of blocks of rows (id, whole vector)."""
    dim = search.centers.shape[1]
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            rows = batch.slice(first, BLOCK)
            vectors = rows.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, dim)
            yield rows.column(0), vectors, *search.nearest(vectors)[:2]


def _moved(vectors: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Centroids after one round; those without vectors stay where they are."""
    k, dim = centers.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centers)
        count, total = np.zeros(k, np.int64), np.zeros((k, dim), np.int64)
        for _, rows, number, _ in _assigned(batches, search):
            np.add.at(total, number, rows)
            count += np.bincount(number, minlength=k)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(count[used]),
             pa.ListArray.from_arrays(np.arange(0, len(used) * dim + 1, dim, dtype=np.int32), total[used].ravel())],
            names=["cluster", "n", "total"])

    parts = vectors.mapInArrow(totals, "cluster int, n long, total array<long>")
    means = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("total")[i]) for i in range(dim)]).alias("total"))
    centers = centers.copy()
    for row in means.collect():
        centers[row.cluster] = [part // row.n for part in row.total]
    return centers


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, scale: int = 64, seed: int = 1,
              vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``cluster``, squared ``distance`` to that
    centroid, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid`` (components).

    Vectors need exactly ``dim`` components, none null or non-finite; others get
    no row.  Components count as floor(scale * component), at most 2**20 in size.
    Centroids start as the ``k`` vectors whose ids hash lowest with ``seed``
    (fewer, if there are fewer vectors with an id; without any, the result is
    empty).  Rows that share an id are vectors of their own.  The driver holds
    the ``k`` centroids and no vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    source = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
    kind = source.schema["vec_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                rows = batch.slice(first, BLOCK)
                used, found = whole_vectors(rows.column(1), dim, scale)
                ends = np.arange(0, len(used) * dim + 1, dim, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(used)),
                     pa.ListArray.from_arrays(ends, found.astype(np.int32).ravel())], names=["vec_id", "vector"])

    path = scratch_path(spark, "whole-vectors")
    source.mapInArrow(whole, f"vec_id {kind}, vector array<int>").write.parquet(path)
    kept = spark.read.parquet(path)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(order, "vector").limit(k).select("vector").collect()
    centers = np.array([r.vector for r in first], np.int64).reshape(-1, dim)
    if not len(centers):
        kept = kept.where("false")
        centers = np.zeros((1, dim), np.int64)
    for _ in range(rounds):
        centers = _moved(kept, centers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _assigned(batches, Centroids(centers)):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    placed = kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").checkpoint()
    sums = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(i, total, sum(sums.values()), [int(x) for x in centers[i]]) for i, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
