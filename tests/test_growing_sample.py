"""The sample of a growing table, against sorting all records anew after each file. The records are made up."""

import os

import pytest
from pyspark.sql import functions as F
from scrubline.operators import growing_sample as growing
from scrubline.operators.sampling import sample_size

SIZES = [3, 0, 40, 5, 60]


def samples_by_sorting(spark, files, fraction, seed):
    places, found = [], []
    for df in files:
        hashed = df.select(F.xxhash64(F.lit(seed).cast("bigint"), "file_id", "line_no"), "file_id", "line_no")
        places = sorted(places + [tuple(r) for r in hashed.collect()])
        found.append({p[1:] for p in places[: sample_size(len(places), fraction)]})
    return found


@pytest.mark.parametrize("sorted_rows", [growing.SORTED_ROWS, 0])
def test_every_sample_equals_a_fresh_sort(spark, tmp_path, monkeypatch, sorted_rows):
    monkeypatch.setattr(growing, "SORTED_ROWS", sorted_rows)
    store, schema = str(tmp_path / "store"), "file_id long, line_no long"
    files = [spark.createDataFrame([(i, n) for n in range(size)], schema) for i, size in enumerate(SIZES)]
    for number, df in enumerate(files, start=1):
        assert growing.add_file(spark, store, number, df, fraction=0.3, seed=0)
        assert not growing.add_file(spark, store, number, df, fraction=0.3, seed=0)
    stays = growing.sample_stays(spark, store).collect()
    expected = samples_by_sorting(spark, files, 0.3, 0)
    for number, sample in enumerate(expected, start=1):
        inside = [(r.file_id, r.line_no) for r in stays if r.entered <= number <= r.last_in]
        assert len(inside) == len(set(inside)) and set(inside) == sample
    assert len(stays) > len({(r.file_id, r.line_no) for r in stays})  # some left and came back
    assert {tuple(r) for r in growing.current_sample(spark, store).collect()} == expected[-1]
    with pytest.raises(ValueError, match="can't follow"):
        growing.add_file(spark, store, len(SIZES) + 2, files[0])


def test_records_with_one_hash_are_told_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing.F, "xxhash64", lambda *_: F.lit(7).cast("bigint"))
    for number in (1, 2):
        df = spark.createDataFrame([(3 - number, n) for n in range(5)], "file_id long, line_no long")
        growing.add_file(spark, str(tmp_path), number, df, fraction=0.5)
    assert {tuple(r) for r in growing.current_sample(spark, str(tmp_path)).collect()} == {(1, n) for n in range(5)}


def test_files_added_at_once_match_a_fresh_sort_after_each(spark, tmp_path):
    schema = "file_id long, line_no long"
    files = [spark.createDataFrame([(i, n) for n in range(size)], schema) for i, size in enumerate(SIZES)]
    numbered = [df.withColumn("number", F.lit(number)) for number, df in enumerate(files, start=1)]
    store = str(tmp_path / "store")
    growing.add_files(spark, store, range(1, 4), numbered[0].union(numbered[1]).union(numbered[2]), fraction=0.3, seed=0)
    growing.add_files(spark, store, range(4, 6), numbered[3].union(numbered[4]), fraction=0.3, seed=0)
    stays = growing.sample_stays(spark, store).collect()
    for number, sample in enumerate(samples_by_sorting(spark, files, 0.3, 0), start=1):
        inside = [(r.file_id, r.line_no) for r in stays if r.entered <= number <= r.last_in]
        assert len(inside) == len(set(inside)) and set(inside) == sample
    assert len(os.listdir(store)) == 2 and growing.files_added(spark, store) == 5
