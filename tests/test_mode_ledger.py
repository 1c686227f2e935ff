"""Modes under corrections, against a full recount. The rows are made up for the tests."""

import random
from collections import Counter

import pytest

from scrubline.operators import mode_ledger

SCHEMA = "file_id long, group string, value string"


def recounted(files):
    pairs = Counter((g, v) for rows in files.values() for g, v in rows if g is not None)
    modes = {}
    for group in {g for g, _ in pairs}:
        own = {v: n for (g, v), n in pairs.items() if g == group}
        if named := {v: n for v, n in own.items() if v is not None}:
            mode = min(named, key=lambda v: (-named[v], v))
            modes[group] = (mode, named[mode], sum(own.values()))
    return modes


def test_corrections_equal_a_full_recount(spark, tmp_path):
    rng = random.Random(4)
    ledger, files = str(tmp_path / "ledger"), {}
    table = lambda ids: spark.createDataFrame([(i, g, v) for i in ids for g, v in files.get(i, [])], SCHEMA)
    for batch in range(1, 6):
        sent = rng.sample(range(6), 3)
        gone = rng.sample(range(6), 2) if batch > 1 else []
        for i in gone:
            files.pop(i, None)
        for i in sent:
            files[i] = [(rng.choice(["a", "b", None]), rng.choice(["x", "y", "Z", None])) for _ in range(rng.randint(1, 9))]
        withdrawn = spark.createDataFrame([(i,) for i in gone], "file_id long")
        assert mode_ledger.commit(spark, ledger, batch, table(sent), withdrawn)
        assert not mode_ledger.commit(spark, ledger, batch, table(sent), withdrawn)
        found = {r.group: tuple(r)[1:] for r in mode_ledger.current_modes(spark, ledger).collect()}
        assert found == recounted(files)
    with pytest.raises(ValueError, match="comes after"):
        mode_ledger.commit(spark, ledger, 0, table([]))


def test_two_runs_of_one_batch_count_once(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], SCHEMA)
    known = mode_ledger.complete_batches
    monkeypatch.setattr(mode_ledger, "complete_batches", lambda *_: {})  # neither run sees the other
    mode_ledger.commit(spark, str(tmp_path), 1, rows)
    mode_ledger.commit(spark, str(tmp_path), 1, rows)
    monkeypatch.setattr(mode_ledger, "complete_batches", known)
    assert [tuple(r) for r in mode_ledger.current_modes(spark, str(tmp_path)).collect()] == [("a", "x", 2, 2)]


def test_an_empty_ledger_has_no_modes(spark, tmp_path):
    assert mode_ledger.current_modes(spark, str(tmp_path)).collect() == []
