"""Centroid clustering against the same steps done plainly, on vectors made up here."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from scrubline.llm import centroids


def plain_clusters(vectors, k, rounds):
    """(cluster, squared distance) of every vector, and the centroids, by comparing everything exactly."""
    centres = [v for _, v in sorted(vectors)[:k]]
    for step in range(rounds + 1):
        away = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centres))
        best = [away(v) for _, v in vectors]
        if step < rounds:
            for i in range(len(centres)):
                own = [v for (_, v), (_, b) in zip(vectors, best) if b == i]
                centres[i] = [sum(c) // len(own) for c in zip(*own)] if own else centres[i]
    return [(i, d) for d, i in best], centres


def made_up_vectors():
    rng = random.Random(11)
    middles = [[rng.uniform(-3, 3) for _ in range(6)] for _ in range(5)]
    rows = [[m + rng.gauss(0, 0.3) for m in rng.choice(middles)] for _ in range(400)]
    rows += [[float(rng.randint(-1, 1)) for _ in range(6)] for _ in range(200)]  # many ties
    return rows + [rows[0]] * 50


def test_clusters_match_plain_steps(spark):
    rows = made_up_vectors()
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [1.0] * 5 + [math.inf]]
    made = [(i, v, "x") for i, v in enumerate([*rows, *odd])]
    table = spark.createDataFrame(made, "vec_id long, v array<double>, cluster string").repartition(5)
    vectors = table.select("vec_id", centroids.whole_vectors(F.col("v"), length=6).alias("vector"), "cluster")
    for k, rounds in [(20, 3), (3, 1)]:
        assigned, centres = centroids.cluster(vectors, F.col("vec_id"), k, rounds)
        whole = [(i, [math.floor(64 * x) for x in v]) for i, v in enumerate(rows)]
        wanted, wanted_centres = plain_clusters(whole, k, rounds)
        assert centres == wanted_centres
        assert sorted(map(tuple, assigned.collect())) == [(i, *w) for i, w in enumerate(wanted)]


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1, 2]), (2, None)], "vec_id long, vector array<int>")
    assigned, centres = centroids.cluster(one, F.col("vec_id"))
    assert ([tuple(r) for r in assigned.collect()], centres) == ([(1, 0, 0)], [[1, 2]])
    assigned, centres = centroids.cluster(one.filter("vector is null"), F.col("vec_id"))
    assert (assigned.collect(), centres) == ([], [])


def test_bounds_rule_out_most_distances():
    rng = np.random.default_rng(2)
    middles = rng.integers(-2000, 2000, (16, 64))
    points = middles[rng.integers(0, 16, 5000)] + rng.integers(-90, 90, (5000, 64))
    to_pivots = np.sqrt(np.array([centroids.squared_distances(points, p) for p in middles]).T).astype(np.float32)
    best, distance, computed = centroids.nearest_centroids(points, to_pivots.astype(np.float64), middles + 3, middles)
    every = np.array([centroids.squared_distances(points, c) for c in middles + 3])
    assert (best == every.argmin(axis=0)).all() and (distance == every.min(axis=0)).all()
    assert computed < 2 * len(points)
