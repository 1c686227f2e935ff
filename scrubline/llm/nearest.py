"""Exact top-k search by inner product with balls around the data.

Vectors are dealt to blocks, and every block of queries meets every block of
data once. There the data are split into balls, each with a centre and a radius
that covers its vectors. No vector of a ball can score more with a query than
the centre does plus what the radius allows. Each query first meets the ball
that promises most, then only those that may still beat its worst k-th score;
all queries that meet a ball do so in one product of matrices. Each query's
best of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.session import materialize

# Most vectors in a block, and least number of blocks that the data are dealt to.
BLOCK_VECTORS = 16_384
LEAST_BLOCKS = 24
# Most queries, and most vectors of a ball, in one product of matrices.
AT_ONCE = 1024


def balls(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Split ``points`` by the nearest of some of them: the rows of each ball, the centres and the radii."""
    some = np.unique(np.linspace(0, len(points) - 1, int(len(points) ** 0.5) + 1).astype(int))
    centres = np.unique(points[some], axis=0)
    half = (centres**2).sum(axis=1) / 2
    lots = [points[at : at + AT_ONCE] for at in range(0, len(points), AT_ONCE)]
    own = np.concatenate([np.argmax(lot @ centres.T - half, axis=1) for lot in lots])
    away = np.sqrt(((points - centres[own]) ** 2).sum(axis=1))
    order = np.argsort(own, kind="stable")
    used, starts = np.unique(own[order], return_index=True)
    return np.split(order, starts[1:]), centres[used], np.maximum.reduceat(away[order], starts)


def top_k(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> Iterator:
    """Each query's ``k`` highest products with data of another id, ties to the smaller id.

    Yields ``(query id, data id, score)``, fewer than ``k`` for a query if the data are few.
    """
    # Products of integers are exact in floating point below 2^53, and much faster.
    largest = int(np.abs(queries).max()) * int(np.abs(data).max()) * data.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    left, right = queries.astype(kind), data.astype(kind)
    lowest = kind(-(2**63))
    scores = np.full((len(queries), k), lowest)
    ids = np.zeros((len(queries), k), dtype=np.int64)

    def meet(asking: np.ndarray, rows: np.ndarray) -> None:
        """Put the best of ``rows`` among what the queries ``asking`` have found."""
        found, names = left[asking] @ right[rows].T, data_ids[rows]
        own = np.flatnonzero(np.isin(query_ids[asking], names))
        found[own] = np.where(query_ids[asking[own]][:, None] == names, lowest, found[own])
        worst = scores[asking, -1][:, None]
        better = (found > worst) | ((found == worst) & (names < ids[asking, -1][:, None]))
        if len(rows) > k:
            many = np.flatnonzero(better.sum(axis=1) > k)
            better[many] &= found[many] >= np.partition(found[many], -k, axis=1)[:, -k, None]
        better &= found > lowest
        query, row = np.nonzero(better)
        changed = np.unique(query)
        # What these queries had before and what is better, in order; the first k of each stay.
        query = np.concatenate([np.repeat(changed, k), query])
        score = np.concatenate([scores[asking[changed]].ravel(), found[better]])
        name = np.concatenate([ids[asking[changed]].ravel(), names[row]])
        order = np.lexsort((name, -score if kind is np.float64 else ~score, query))
        starts = np.searchsorted(query[order], changed)
        first = order[starts[:, None] + np.arange(k)]
        scores[asking[changed]], ids[asking[changed]] = score[first], name[first]

    points, asked = data.astype(np.float64), queries.astype(np.float64)
    members, centres, radii = balls(points)
    length = np.sqrt((asked**2).sum(axis=1))[:, None]
    reach = np.sqrt((centres**2).sum(axis=1)) + radii
    for at in range(0, len(queries), AT_ONCE):
        lot = np.arange(at, min(at + AT_ONCE, len(queries)))
        most = asked[lot] @ centres.T + length[lot] * radii + 1e-9 * length[lot] * reach + 1e-6
        first = most.argmax(axis=1)
        for promising in (True, False):
            for ball, rows in enumerate(members):
                for part in range(0, len(rows), AT_ONCE):
                    wanted = (first == ball) == promising
                    asking = lot[wanted & (most[:, ball] >= scores[lot, -1])]
                    if len(asking):
                        meet(asking, rows[part : part + AT_ONCE])
    for row, name in enumerate(query_ids.tolist()):
        for score, other in zip(scores[row].tolist(), ids[row].tolist()):
            if score > lowest:
                yield name, other, int(score)


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """A vector's components times ``scale``, rounded down; null if any is null, infinite or not a number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Find the ``k`` best partners among all other rows for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers. Rows where either
    is null take no part, nor does an empty vector; vectors of different
    lengths don't meet. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller id.
    """
    sound = vectors.filter("vec_id is not null and size(vector) > 0")
    sound = materialize(sound.select("vec_id", "vector", is_query.alias("asks")))
    n, asking = sound.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(LEAST_BLOCKS, -(-n // BLOCK_VECTORS))
    query_blocks = max(1, -(-asking // BLOCK_VECTORS))
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    own = lambda size: F.pmod(F.xxhash64("vec_id"), F.lit(size)).cast("int")
    data = sound.select("vec_id", "vector", F.lit(False).alias("asks"), own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = sound.filter("asks").select("vec_id", "vector", "asks", every(blocks).alias("block"), own(query_blocks).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        names = table.column("vec_id").to_numpy()
        matrix = np.concatenate([c.values.to_numpy()[c.offsets[0].as_py() : c.offsets[-1].as_py()] for c in table.column("vector").chunks])
        matrix = matrix.reshape(len(names), -1)
        found = []
        if asks.any() and not asks.all():
            found = list(top_k(matrix[asks], names[asks], matrix[~asks], names[~asks], k))
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    cells = data.unionByName(queries).groupBy("block", "query_block", F.size("vector").alias("length"))
    best = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
