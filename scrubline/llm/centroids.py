"""K-means clustering whose distances are mostly ruled out by Ptolemy's inequality.

For four points of Euclidean space, the product of one pair of opposite
distances is at most the sum of the two other products. With two fixed pivots
``p`` and ``s`` this bounds the distance of a vector ``v`` to a centroid ``c``::

    d(v, c) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)| / d(p, s)

A vector's distances to the pivots are computed once and kept beside it, so a
bound costs a few operations whatever the number of components. Bounds are
rounded down by more than the error of the stored distances. A centroid whose
bound lies above an exact distance already found can't be the nearest; all
others are compared exactly, in whole numbers.

The pivots are the first starting centroids. As centroids stay near where they
started, each is bounded through the pair made of its nearest pivot and the
next ones, where the bound is close to the distance itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.session import scratch_path

# Pivots whose distances are kept with every vector, and pairs that bound each centroid.
PIVOTS = 16
PAIRS = 2
# Share of a product by which stored distances (32-bit floats) can mislead a bound, with room to spare.
SLACK = 2.0**-20
# Beyond this size of a component, a squared distance of a few hundred components could pass 64 bits.
LARGEST = 2**26


def whole_vectors(vector: Column, length: int, scale: int = 64) -> Column:
    """A vector's components times ``scale``, rounded down; null if it has another length or an unsound component.

    Null, infinite and NaN components are unsound. A component beyond
    ``LARGEST`` after scaling fails the job, as its distances could not be held.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = lambda x: F.floor(x.cast("double") * scale)
    held = lambda x: F.when(F.abs(x.cast("double") * scale) <= LARGEST, scaled(x)).otherwise(
        F.raise_error(F.lit("a vector component is too large to cluster"))
    )
    return F.when((F.size(vector) == length) & sound, F.transform(vector, lambda x: held(x).cast("int")))


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = vectors.astype(np.int64) - point
    return (away * away).sum(axis=1)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple:
    """Each vector's nearest centroid, ties to the smaller number, its squared distance, and how many were computed."""
    lowest = np.zeros((len(vectors), len(centroids)))
    between = np.sqrt(np.array([squared_distances(pivots, p) for p in pivots], dtype=np.float64))
    for number, centroid in enumerate(centroids):
        away = np.sqrt(squared_distances(pivots, centroid).astype(np.float64))
        first, *others = np.argsort(away, kind="stable")[: PAIRS + 1]
        for other in others:
            if not between[first, other]:
                continue
            one, two = to_pivots[:, first] * away[other], to_pivots[:, other] * away[first]
            bound = (np.abs(one - two) - SLACK * (one + two)) / between[first, other]
            np.maximum(lowest[:, number], bound * (1 - SLACK), out=lowest[:, number])
    lowest *= lowest
    # Likely the nearest: its exact distance rules out most of the others.
    best = lowest.argmin(axis=1)
    distance = np.empty(len(vectors), dtype=np.int64)
    for number, centroid in enumerate(centroids):
        own = best == number
        distance[own] = squared_distances(vectors[own], centroid)
    guess, computed = best.copy(), len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((lowest[:, number] <= distance) & (guess != number))
        found = squared_distances(vectors[rows], centroid)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        distance[rows[closer]], best[rows[closer]] = found[closer], number
        computed += len(rows)
    return best, distance, computed


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def cluster(vectors: DataFrame, first: Column, k: int = 16, rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster whole-number vectors around ``k`` centroids: (assigned rows, final centroids).

    ``vectors`` has ``vec_id`` and ``vector``, arrays of equal length; null
    vectors take no part. The ``k`` rows lowest in ``first`` give the starting
    centroids, all rows if they are fewer. Every round assigns each vector to
    its nearest centroid and moves each centroid to the componentwise floor of
    its vectors' mean; one without vectors stays. Repeated rows count as often
    as they occur.

    The assigned rows have ``vec_id``, ``cluster`` and ``distance`` (squared).
    The driver holds only centroids and their sums.
    """
    spark = vectors.sparkSession
    sound = vectors.filter("vector is not null").select("vec_id", "vector")
    starts = sound.orderBy(first.asc_nulls_last(), "vec_id", "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in starts], dtype=np.int64)
    if not len(centroids):
        return sound.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    pivots = centroids[:PIVOTS]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), np.int64)
            away = np.sqrt(np.array([squared_distances(points, p) for p in pivots], dtype=np.float64).T)
            offsets = pa.array(np.arange(0, away.size + 1, len(pivots), dtype=np.int32))
            kept = pa.ListArray.from_arrays(offsets, pa.array(away.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, kept], ["vec_id", "vector", "to_pivots"])

    path = scratch_path(spark, "pivot-distances")
    kind = sound.schema["vec_id"].dataType.simpleString()
    sound.mapInArrow(measure, f"vec_id {kind}, vector array<int>, to_pivots array<float>").write.parquet(path)
    measured = spark.read.parquet(path)

    def assign(batch: pa.RecordBatch, centres: np.ndarray) -> tuple:
        points = _matrix(batch.column("vector"), np.int64)
        return points, *nearest_centroids(points, _matrix(batch.column("to_pivots"), np.float64), centres, pivots)[:2]

    for _ in range(rounds):

        def add_up(batches: Iterable[pa.RecordBatch], centres: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            """One row per cluster and component, with this task's sum and count."""
            sums, counts = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64)
            for batch in batches:
                points, best, _ = assign(batch, centres)
                for number in np.unique(best):
                    sums[number] += points[best == number].sum(axis=0)
                counts += np.bincount(best, minlength=len(centres))
            cell = np.arange(sums.size, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(sums.ravel()), pa.array(np.repeat(counts, sums.shape[1]))], ["cell", "total", "n"]
            )

        partial = measured.mapInArrow(add_up, "cell long, total long, n long").groupBy("cell")
        centroids = centroids.copy()
        for cell, total, n in partial.agg(F.sum("total"), F.sum("n")).collect():
            if n:
                centroids[divmod(cell, centroids.shape[1])] = total // n

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assign(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return measured.mapInArrow(label, f"vec_id {kind}, cluster int, distance long"), centroids.tolist()
