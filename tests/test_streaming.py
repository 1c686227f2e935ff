"""Streams over files landed by the test (made-up outcome rows), stopped and restarted."""

import os

from pyspark.sql import functions as F

from scrubline.sources.tables import EXPORT_COLUMNS
from scrubline.streaming import jobs

COLS = ["file_id", "line_no", *EXPORT_COLUMNS]


def record(file_id, line_no, when, type_, subtype):
    # Made-up outcome record: id, name, time, month-year, birth date, type,
    # subtype, animal, sex, age, breed, color.
    return (file_id, line_no, "A1", "*Rex", when, "Jan 2020", "01/01/2019", type_, subtype,
            "Dog", "Intact Male", "1 year", "Mix", "Black")


FILES = [
    [record(1, 0, "03/01/2020 10:00:00 AM", "Adoption", "Foster"),
     record(1, 1, "03/02/2020 10:00:00 AM", "Adoption", ""),
     record(1, 1, "03/02/2020 10:00:00 AM", "Adoption", "")],
    [record(2, 0, "01/01/2020 10:00:00 AM", "Transfer", "Partner"),   # late: before 03/02 - 30 days
     record(2, 1, "02/15/2020 10:00:00 AM", "Unknown", ""),
     record(2, 2, "06/01/2020 10:00:00 AM", "", "x")],
    [record(3, 0, "04/20/2020 10:00:00 AM", "Adoption", "Offsite"),   # late: before 06/01 - 30 days
     record(3, 1, "05/05/2020 10:00:00 AM", "Adoption", "Offsite")],
]


def land(spark, landing, i):
    path = os.path.join(landing, f"arrival={i:03d}")
    spark.createDataFrame(FILES[i], ", ".join(f"{c} {'bigint' if c in ('file_id', 'line_no') else 'string'}" for c in COLS)) \
        .coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_600_000_000 + 60 * i,) * 2)


def run_in_two_parts(spark, tmp_path, job):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    src = f"{landing}/arrival=*/*.parquet"
    land(spark, landing, 0)
    land(spark, landing, 1)
    job(spark, src, sink, ckpt)
    land(spark, landing, 2)
    return job(spark, src, sink, ckpt)


def test_clean_names_dates_restart(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_clean_names_dates)
    rows = sorted((r.file_id, r.line_no, r.name) for r in out.collect())
    assert len(rows) == 8 and rows[0] == (1, 0, "Rex")


def test_type_counts_restart(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_type_counts)
    assert {r.outcome_type: r.row_count for r in out.collect()} == {"Adoption": 5, "Transfer": 1, "Unknown": 1}


def test_group_mode_restart(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_group_mode)
    got = {r.outcome_type: (r.mode, r.mode_count, r.type_rows) for r in out.collect()}
    assert got == {"Adoption": ("Offsite", 2, 5), "Transfer": ("Partner", 1, 1)}


def test_late_rows_restart(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_late_rows)
    got = sorted((r.file_id, r.line_no, str(r.watermark)) for r in out.collect())
    assert got == [(2, 0, "2020-02-01 10:00:00"), (3, 0, "2020-05-02 10:00:00")]


def test_monthly_counts_restart(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_monthly_outcome_counts)
    got = sorted((r.outcome_year, r.outcome_month, r.outcome_type or "", r.records) for r in out.collect())
    assert got == [(2020, 2, "Unknown", 1), (2020, 3, "Adoption", 3), (2020, 5, "Adoption", 1), (2020, 6, "", 1)]


def test_quarantine_and_incremental_restart(spark, tmp_path):
    q = run_in_two_parts(spark, tmp_path / "q", jobs.stream_quarantine_unknown_types)
    assert sorted((r.file_id, r.line_no, r.reason) for r in q.collect()) == [(2, 1, "unknown"), (2, 2, "missing")]
    inc = run_in_two_parts(spark, tmp_path / "i", jobs.incremental_clean_exports)
    got = sorted((r.file_id, r.line_no, r.outcome_subtype) for r in inc.collect())
    # Modes per file: file 1 fills from Foster, file 3 has no missing subtype.
    assert got == [(1, 0, "Foster"), (1, 1, "Foster"), (1, 1, "Foster"), (2, 0, "Partner"), (3, 0, "Offsite"), (3, 1, "Offsite")]
    assert inc.filter(F.col("name") != "Rex").count() == 0


def test_clean_records_uses_modes_seen_so_far(spark, tmp_path):
    files = [
        [record(1, 0, "03/01/2020 10:00:00 AM", "Adoption", "Foster"),
         record(1, 1, "03/02/2020 10:00:00 AM", "Adoption", "")],
        [record(2, 0, "03/03/2020 10:00:00 AM", "Adoption", "Offsite"),
         record(2, 1, "03/04/2020 10:00:00 AM", "Adoption", "Offsite"),
         record(2, 2, "03/05/2020 10:00:00 AM", "Adoption", "NULL")],
    ]
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    ddl = ", ".join(f"{c} {'bigint' if c in ('file_id', 'line_no') else 'string'}" for c in COLS)
    for i, rows in enumerate(files):
        path = os.path.join(landing, f"arrival={i:03d}")
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + 60 * i,) * 2)
        out = jobs.stream_clean_records(spark, f"{landing}/arrival=*/*.parquet", sink, ckpt)
    got = {(r.file_id, r.line_no): r.outcome_subtype for r in out.collect()}
    # The first arrival only knew Foster; the second saw Offsite twice by then.
    assert got == {(1, 0): "Foster", (1, 1): "Foster", (2, 0): "Offsite", (2, 1): "Offsite", (2, 2): "Offsite"}


def land_all(spark, tmp_path):
    for i in range(len(FILES)):
        land(spark, str(tmp_path / "landing"), i)
    return f"{tmp_path}/landing/arrival=*/*.parquet", str(tmp_path / "sink"), str(tmp_path / "ckpt")


def batches(folder):
    return sum(name.startswith("batch_id=") for name in os.listdir(folder))


def test_late_rows_of_files_in_one_batch(spark, tmp_path):
    src, sink, ckpt = land_all(spark, tmp_path)
    out = jobs.stream_late_rows(spark, src, sink, ckpt)
    got = sorted((r.file_id, r.line_no, str(r.watermark)) for r in out.collect())
    assert got == [(2, 0, "2020-02-01 10:00:00"), (3, 0, "2020-05-02 10:00:00")]
    assert batches(sink) == 1


def test_monthly_counts_of_files_in_one_batch(spark, tmp_path):
    src, sink, ckpt = land_all(spark, tmp_path)
    out = jobs.stream_monthly_outcome_counts(spark, src, sink, ckpt)
    got = sorted((r.outcome_year, r.outcome_month, r.outcome_type or "", r.records) for r in out.collect())
    assert got == [(2020, 2, "Unknown", 1), (2020, 3, "Adoption", 3), (2020, 5, "Adoption", 1), (2020, 6, "", 1)]
    assert batches(sink) == 1


def test_clean_records_of_files_in_one_batch(spark, tmp_path):
    src, sink, ckpt = land_all(spark, tmp_path)
    out = jobs.stream_clean_records(spark, src, sink, ckpt)
    got = sorted((r.file_id, r.line_no, r.outcome_subtype) for r in out.collect())
    # File 1 only knew Foster; Offsite is most common once file 3 is there.
    assert got == [(1, 0, "Foster"), (1, 1, "Foster"), (1, 1, "Foster"), (2, 0, "Partner"), (3, 0, "Offsite"), (3, 1, "Offsite")]
    assert batches(sink) == 1


def land_forty(spark, tmp_path):
    ddl = ", ".join(f"{c} {'bigint' if c in ('file_id', 'line_no') else 'string'}" for c in COLS)
    rows = [record(i, 0, "03/01/2020 10:00:00 AM", "Adoption", "Foster" if i % 3 else "Offsite") for i in range(40)]
    spark.createDataFrame(rows, ddl).repartition(40).write.parquet(str(tmp_path / "landing" / "arrival=000"))
    assert len([f for f in os.listdir(tmp_path / "landing" / "arrival=000") if f.endswith(".parquet")]) > 16
    return f"{tmp_path}/landing/arrival=*/*.parquet", str(tmp_path / "sink"), str(tmp_path / "ckpt")


def test_group_mode_takes_many_files_in_one_batch(spark, tmp_path):
    src, sink, ckpt = land_forty(spark, tmp_path)
    out = jobs.stream_group_mode(spark, src, sink, ckpt)
    assert [tuple(r) for r in out.collect()] == [("Adoption", "Foster", 26, 40)]
    assert batches(sink) == 1


def test_type_counts_take_many_files_in_one_batch(spark, tmp_path):
    src, sink, ckpt = land_forty(spark, tmp_path)
    out = jobs.stream_type_counts(spark, src, sink, ckpt)
    assert [tuple(r) for r in out.collect()] == [("Adoption", 40)]
    assert batches(sink) == 1
