"""Whole delivered files: what is read, what fails and why. All file contents are made up for the test."""

import io
import os
import zipfile
from datetime import datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from scrubline.jobs.delivered import clean_files
from scrubline.sources.tables import delivered_files

HEADER = 'Note,Name,"Outcome Type",Outcome Subtype,DateTime,Date of Birth,MonthYear,Kennel'
ISO = [
    "quiet,*Rex,Adoption,Foster,2019-05-13 18:20:00,2018-01-02,May 2019,K1",
    '"two\nlines",,Adoption,,2019-05-14 00:00:00,,,NA',
    ",Tom,,Foster,2019-05-14 00:00:00,,May 2019,K2",
    "short,Mia,Transfer",
]


def text(*records: str, header: str = HEADER) -> bytes:
    return "\n".join([header, *records]).encode() + b"\n"


def zipped(*members: bytes) -> bytes:
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{i}.csv", member)
    return target.getvalue()


def test_every_file_is_cleaned_or_reported(spark):
    day_first = "n,Rex,Adoption,Foster,13/05/2019 6:20:00 PM,20/01/2018,May 2019,K1"
    packed = zstandard.compress(text(*ISO * 50))
    files = {
        "iso.csv.zst": (zstandard.compress(text(*ISO)), None),
        "day_first.csv.zip": (zipped(text(day_first)), None),
        "no_records.csv": (text(), None),
        "cut.csv.zst": (packed[: len(packed) // 2], "unreadable"),
        "two.csv.zip": (zipped(text(day_first), text(day_first)), "unreadable"),
        "latin.csv": (text(day_first).replace(b"Rex", b"Zo\xeb"), "unreadable"),
        "empty.csv": (b"", "bad_header"),
        "twice.csv": (text(day_first, header=HEADER.replace("Kennel", "Name")), "bad_header"),
        "wide.csv": (text(day_first + ",more"), "bad_record"),
        "open.csv": (text(day_first, 'n,"Rex', day_first), "bad_record"),
        "date.csv": (text(day_first, "n,Rex,,,soon"), "bad_date"),
        "words.csv": (text(day_first.replace("May 2019", "May 2019 x")), "bad_month_year"),
    }
    table = [(i, name, bytearray(content)) for i, (name, (content, _)) in enumerate(files.items())]
    cleaned, report, _ = clean_files(spark.createDataFrame(table, "file_id long, file_name string, content binary"))

    found = {r.file_name: r for r in report.collect()}
    assert {name: r.reason for name, r in found.items()} == {name: reason for name, (_, reason) in files.items()}
    assert found["iso.csv.zst"][3:] == (4, 3, "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
    assert found["day_first.csv.zip"][3:] == (1, 1, "d/M/yyyy h:mm:ss a", "d/M/yyyy")
    assert found["no_records.csv"][3:5] == (0, 0)

    rows = {(r.file_id, r.record_no): r[2:] for r in cleaned.collect()}
    others = ["Note", "Kennel"]
    evening, midnight = datetime(2019, 5, 13, 18, 20), datetime(2019, 5, 14)
    assert rows == {
        (0, 0): ("Rex", evening, datetime(2018, 1, 2), "Adoption", "Foster", "May", "2019", others, ["quiet", "K1"]),
        (0, 1): ("Unknown", midnight, None, "Adoption", "Foster", "Foster", "Foster", others, ["two\nlines", "Foster"]),
        (0, 3): ("Mia", None, None, "Transfer", "Unknown", None, None, others, ["short", None]),
        (1, 0): ("Rex", evening, datetime(2018, 1, 20), "Adoption", "Foster", "May", "2019", others, ["n", "K1"]),
    }


def test_report_counts_the_cleaned_records(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    files = delivered_files(spark, base)
    cleaned, report, _ = clean_files(files)
    assert report.count() == files.count()
    assert cleaned.count() == (report.agg(F.sum("kept")).first()[0] or 0)


def test_lines_of_a_file_that_comes_twice_are_read_once(spark):
    from scrubline.sources.headed_csv import read_file_lines

    files = [(1, "a.csv", b"x,y\n1,2\n1,2\n"), (2, "b.csv", b"x\n3\n")]
    files = spark.createDataFrame([*files, files[0]], "file_id long, file_name string, content binary")
    lines, unreadable = read_file_lines(files)
    assert sorted(map(tuple, lines.collect())) == [(1, 0, "x,y"), (1, 1, "1,2"), (1, 2, "1,2"), (2, 0, "x"), (2, 1, "3")]
    assert unreadable.isEmpty()
