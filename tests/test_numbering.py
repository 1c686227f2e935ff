"""Numbering, scans and sampling, checked against brute force on rows built here."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scrubline.operators import numbering
from scrubline.operators.numbering import dense_number, number_in_place, running_scan
from scrubline.operators.sampling import bernoulli_sample, exact_sample, sample_size, shuffle_positions


def keyed(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint")


def test_dense_number_with_copies_and_blocks(spark):
    rnd = random.Random(7)
    rows = [(f, l) for f in (3, 1, 2) for l in range(40)]
    rows += [(1, 5)] * 9 + [(2, 39)] * 4  # re-delivered copies
    rnd.shuffle(rows)
    df = keyed(spark, rows).repartition(5)
    out = dense_number(df, ["file_id", "line_no"], [F.col("file_id"), F.floor(F.col("line_no") / 7)], "row_id")
    got = out.orderBy("row_id").toPandas()
    assert list(got.row_id) == list(range(len(rows)))
    expected = sorted(rows)
    assert [tuple(x) for x in got[["file_id", "line_no"]].itertuples(index=False)] == expected


def test_dense_number_across_ranges_of_blocks(spark):
    rows = [(f, l) for f in range(40, 0, -1) for l in range(0, 30, f)] + [(1, 7)] * 3
    out = dense_number(keyed(spark, rows), ["file_id", "line_no"], [F.col("file_id"), F.floor(F.col("line_no") / 4)], "row_id")
    got = out.orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(len(rows)))
    assert [(r.file_id, r.line_no) for r in got] == sorted(rows)


def test_expand_splits_huge_runs(spark, monkeypatch):
    monkeypatch.setattr(numbering, "EXPAND_CHUNK", 3)
    rows = [(1, 0)] * 10 + [(1, 1)] + [(0, 4)] * 2
    out = dense_number(keyed(spark, rows), ["file_id", "line_no"], [F.col("file_id")], "row_id")
    got = out.orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(13))
    assert [(r.file_id, r.line_no) for r in got] == sorted(rows)


def test_running_scan_matches_cumsum(spark):
    rnd = random.Random(3)
    rows = [(f, l, rnd.randint(0, 3)) for f in (1, 2) for l in range(100)]
    df = spark.createDataFrame(rows, "k bigint, pos bigint, v bigint")
    out = running_scan(df, "k", "pos", "v", "s", how="sum", width=8).toPandas().sort_values(["k", "pos"])
    pdf = pd.DataFrame(rows, columns=["k", "pos", "v"]).sort_values(["k", "pos"])
    assert list(out.s) == list(pdf.groupby("k").v.cumsum() - pdf.v)
    mx = running_scan(df, "k", "pos", "v", "m", how="max", inclusive=True, width=8).toPandas().sort_values(["k", "pos"])
    assert list(mx.m) == list(pdf.groupby("k").v.cummax())


@pytest.mark.parametrize("n,k", [(0, 0), (6, 0), (7, 1), (100, 8), (1000, 80), (37250, 2980)])
def test_exact_sample_size(spark, n, k):
    assert sample_size(n, 0.08) == k
    df = spark.range(n).withColumnRenamed("id", "row_id")
    got = exact_sample(df, 0.08, seed=11).collect()
    assert len(got) == k
    assert len({r.row_id for r in got}) == k


def test_exact_sample_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id").withColumn("x", F.col("row_id") * 2)
    a = {r.row_id for r in exact_sample(df.repartition(1), 0.1, seed=5).collect()}
    b = {r.row_id for r in exact_sample(df.repartition(13), 0.1, seed=5).collect()}
    c = {r.row_id for r in exact_sample(df, 0.1, seed=6).collect()}
    assert a == b and len(a) == 500 and a != c


def test_exact_sample_is_uniform_over_seeds(spark):
    df = spark.range(20).withColumnRenamed("id", "row_id")
    hits = [0] * 20
    for seed in range(60):
        for r in exact_sample(df, 0.25, seed=seed).collect():
            hits[r.row_id] += 1
    assert sum(hits) == 60 * 5
    assert min(hits) > 3 and max(hits) < 30


def test_exact_sample_per_group(spark):
    rows = [(g, i) for g, n in ((1, 100), (2, 7), (3, 6), (4, 1234)) for i in range(n)]
    df = spark.createDataFrame(rows, "g bigint, row_id bigint")
    got = exact_sample(df, 0.08, seed=1, group_cols=["g"]).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in got} == {1: 8, 2: 1, 4: 99}


def test_bernoulli_sample_bounds(spark):
    n, p = 20000, 0.08
    df = spark.range(n).withColumnRenamed("id", "row_id")
    kept = bernoulli_sample(df, p, seed=3).count()
    assert abs(kept - p * n) <= 4 * (n * p * (1 - p)) ** 0.5 + 1
    assert kept == bernoulli_sample(df.repartition(7), p, seed=3).count()


def test_shuffle_positions_permutation(spark):
    df = spark.range(3000).withColumnRenamed("id", "row_id")
    a = shuffle_positions(df, seed=9).toPandas().sort_values("row_id")
    b = shuffle_positions(df.repartition(3), seed=9).toPandas().sort_values("row_id")
    assert sorted(a.position) == list(range(3000))
    assert list(a.position) == list(b.position)
    assert list(a.position) != list(range(3000))


def test_number_in_order_matches_sort(spark):
    from scrubline.operators.numbering import number_in_order

    rnd = random.Random(5)
    rows = [(f"k{i}", rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, c bigint").repartition(7)
    got = number_in_order(df, [F.col("c").desc(), F.col("k")], "pos", start=1).toPandas().sort_values("pos")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert list(got.pos) == list(range(1, 501))
    assert list(zip(got.k, got.c)) == expected


@pytest.mark.parametrize("sent_blocks", [0, 1 << 14])
def test_number_in_place_matches_a_sort(spark, monkeypatch, sent_blocks):
    monkeypatch.setattr(numbering, "SENT_BLOCKS", sent_blocks)
    rnd = random.Random(11)
    rows = [(f, l) for f in (5, 2) for l in [0, 7, 8, 32767, 32768, *rnd.sample(range(100_000), 300)]]
    rows += [(5, 7)] * 5 + [(2, 32768)] * 2 + [(2, 8)] + [(None, 3), (2, None)]
    rnd.shuffle(rows)
    got = number_in_place(keyed(spark, rows).repartition(4), "file_id", "line_no", "row_id").orderBy("row_id").collect()
    in_order = sorted(rows, key=lambda r: [-1 if x is None else x for x in r])
    assert [(r.row_id, (r.file_id, r.line_no)) for r in got] == [(i, r) for i, r in enumerate(in_order) if None not in r]


def test_single_rows_are_told_from_copies_by_one_bit(spark):
    rows = [(1, line) for line in range(4090, 4100)] + [(1, 4095)] * 3 + [(1, 4096)]
    numbered = number_in_place(keyed(spark, rows), "file_id", "line_no", "row_id")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    filters = [step for step in plan.splitlines() if " Filter " in step or "BroadcastHashJoin" in step]
    # How many copies there are is added up for copied rows only, not to sort out all rows.
    assert any("getbit" in step for step in filters) and not any("aggregate(" in step for step in filters)
    assert [(r.row_id, r.line_no) for r in numbered.orderBy("row_id").collect()] == [(i, line) for i, (_, line) in enumerate(sorted(rows))]


def test_rows_are_read_again_for_copies_only_if_there_are_any(spark):
    rows = [(1, line) for line in (0, 5, 4096)] + [(2, 3), (2, None), (None, 1)]
    numbered = number_in_place(keyed(spark, rows), "file_id", "line_no", "row_id")
    assert "Union" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in numbered.orderBy("row_id").collect()] == [(1, 1, 0), (2, 1, 5), (3, 1, 4096), (5, 2, 3)]
    assert number_in_place(keyed(spark, []), "file_id", "line_no", "row_id").count() == 0
