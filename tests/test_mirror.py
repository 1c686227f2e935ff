"""Keeping published files up to date. All file contents are made up for the tests."""

import os

from scrubline.sources.mirror import read_mirror, refresh


def test_a_later_run_fetches_only_new_and_changed_files(spark, tmp_path):
    source, store = tmp_path / "published", str(tmp_path / "store")
    os.makedirs(source)
    clock = iter(range(1_600_000_000, 1_700_000_000, 60))

    def put(name, text):
        (source / name).write_text(text)
        os.utime(source / name, (stamp := next(clock), stamp))

    def run():
        fetched = {os.path.basename(row.path): row.reason for row in refresh(spark, str(source), store).collect()}
        rows = read_mirror(spark, store).collect()
        return fetched, sorted((os.path.basename(r.path), r.record_no, r["values"], r.run) for r in rows)

    put("same.csv", "a,b\n1,NA\n2\n")
    put("[odd] name?.csv", "a\nx\n")
    put("grows.csv", "a\n1\n")
    put("breaks.csv", "a\n1\n")
    put("goes.csv", "a\n1\n")
    fetched, rows = run()
    same = [("same.csv", 0, ["1", None], 1), ("same.csv", 1, ["2", None], 1)]
    assert fetched == dict.fromkeys(["same.csv", "[odd] name?.csv", "grows.csv", "breaks.csv", "goes.csv"])
    assert rows == [("[odd] name?.csv", 0, ["x"], 1), *((f"{n}.csv", 0, ["1"], 1) for n in ("breaks", "goes", "grows")), *same]

    put("same.csv", (source / "same.csv").read_text())  # the same bytes at another time
    put("grows.csv", "a\n1\n3\n")
    put("breaks.csv", "a\n1,2\n")
    put("new.csv", "b\n5\n")
    (source / "goes.csv").rename(tmp_path / "goes.csv")
    fetched, rows = run()
    assert fetched == {"grows.csv": None, "breaks.csv": "bad_record", "new.csv": None}
    grown = [("grows.csv", 0, ["1"], 2), ("grows.csv", 1, ["3"], 2)]
    assert rows == [("[odd] name?.csv", 0, ["x"], 1), *grown, ("new.csv", 0, ["5"], 2), *same]

    assert run() == ({}, rows)
