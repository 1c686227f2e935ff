"""Numbering, sampling and ordering jobs on the sf0.01 tables, checked by brute force."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from scrubline.jobs.cleaning import CLEAN_RECORDS_SQL
from scrubline.operators.sampling import disjoint_sample, permuted


@pytest.mark.parametrize("size", [1, 2, 3, 97, 1000])
def test_permuted_numbers_are_a_permutation(spark, size):
    places = lambda seed: [r[0] for r in spark.range(size).select(permuted(F.col("id"), size, seed)).collect()]
    assert sorted(places(1)) == list(range(size))
    assert size < 90 or places(1) != places(2)


def test_permuted_numbers_spread_evenly(spark):
    """Over many seeds, every number lands in every quarter about equally often."""
    seeds = range(120)
    rows = spark.range(40).select(*[permuted(F.col("id"), 40, s).alias(f"s{s}") for s in seeds]).collect()
    for row in rows:
        quarters = Counter(place // 10 for place in row)
        assert all(10 <= quarters[q] <= 55 for q in range(4))


def test_places_are_computed_once_for_many_numbers_at_a_time(spark):
    plan = disjoint_sample(spark.range(50).toDF("row_id"), 50, which=[0, 3])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
