"""Stacking files with different columns and finding their types. All file contents are made up for the tests."""

import bz2
import csv
import gzip
import io
import lzma
import os
import zipfile

import pytest
import zstandard

from scrubline.functions import NULL_TOKENS
from scrubline.functions.inference import widest_type
from scrubline.jobs.delivered import stack_delivered_files
from scrubline.sources import headed_csv
from scrubline.sources.tables import delivered_files


def stacked(spark, *texts):
    table = [(i, f"{i}.csv", bytearray(text.encode())) for i, text in enumerate(texts)]
    files = spark.createDataFrame(table, "file_id long, file_name string, content binary")
    return headed_csv.stack_lines(*headed_csv.read_file_lines(files))


def unpacked(name, content):
    if name.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (member,) = archive.namelist()
            return archive.read(member)
    if name.endswith(".zst"):
        whole = zstandard.ZstdDecompressor().decompressobj()
        content = whole.decompress(content)
        assert whole.eof
        return content
    openers = {".gz": gzip.decompress, ".bz2": bz2.decompress, ".xz": lzma.decompress}
    return next((unpack(content) for end, unpack in openers.items() if name.endswith(end)), content)


def plainly_stacked(files):
    """The same stack with Python's csv module, file by file."""
    good = {}
    for row in sorted(files, key=lambda r: r.file_id):
        try:
            text = unpacked(row.file_name, bytes(row.content)).decode().removeprefix("﻿")
        except Exception:
            continue
        if text.count('"') % 2:
            continue
        header, *records = csv.reader(io.StringIO("\n".join(line.removesuffix("\r") for line in text.split("\n"))))
        records = [r for r in records if r]
        if len(set(header)) == len(header) and all(len(r) <= len(header) for r in records):
            good[row.file_id] = header, records
    names = list(dict.fromkeys(name for header, _ in good.values() for name in header))
    held = lambda header, record: {h: v for h, v in zip(header, record) if v not in NULL_TOKENS}
    return names, {
        (file_id, i): [held(header, record).get(name) for name in names]
        for file_id, (header, records) in good.items()
        for i, record in enumerate(records)
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_delivered_files_stack_as_with_the_csv_module(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    names, rows = plainly_stacked(delivered_files(spark, base).collect())
    found = stack_delivered_files(spark, base).collect()
    assert len(found) == len(rows)
    assert {(r.file_id, r.record_no): r.column_values for r in found} == rows
    assert all(r.column_names == names for r in found)


def parsed_lines(spark, *files):
    """Records by file and line, and how often the lines were read."""
    rows = [(i, n, line) for i, text in enumerate(files) for n, line in enumerate(text.split("\n"))]
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "file_id long, line_no long, line string")
    parsed, unclosed = headed_csv.parse_lines(lines, unique=True)
    fields = {(r.file_id, r.first_line_no): r.fields for r in parsed.collect()}
    return fields, {r.file_id for r in unclosed.collect()}, reads.value / len(rows)


def test_lines_are_read_once_for_their_quotes_and_once_for_their_fields(spark):
    fields, unclosed, reads = parsed_lines(spark, 'a,"b,c"\n1,2\n\n3', "\n4", "d")
    assert fields == {(0, 0): ["a", "b,c"], (0, 1): ["1", "2"], (0, 3): ["3"], (1, 0): [None], (1, 1): ["4"], (2, 0): ["d"]}
    assert not unclosed and reads == 2


def test_wide_header_over_several_lines_sets_the_width(spark):
    names = [f"c{i}" for i in range(40)]
    wide = ",".join(names[:20]) + ',"over\ntwo lines",' + ",".join(names[20:])
    fields, unclosed, _ = parsed_lines(spark, wide + "\n" + ",".join(names), "a,b\n1,2", 'a\n"never closed')
    assert fields[0, 0] == [*names[:20], "over\ntwo lines", *names[20:]] and fields[0, 2] == names
    assert fields[1, 0] == ["a", "b"] and fields[1, 1] == ["1", "2"] and unclosed == {2}


def test_names_that_spark_takes_for_the_same_stay_apart(spark):
    wide = ",".join(f"c{i}" for i in range(300))
    stack = stacked(spark, "Note,note,a.b`c,file_id\n1,2,3,4\n5\n", "x,Note\nNA,7\n", f"{wide}\n" + "9," * 299 + "8\n", "a,a\n1,2\n", "a\n1,2\n", 'a\n"1\n', "")
    assert stack.names == ["Note", "note", "a.b`c", "file_id", "x", *(f"c{i}" for i in range(300))]
    stack = headed_csv.write_stack(stack)
    rows = {(r[0], r[1]): list(r[2:7]) + [r[-1]] for r in stack.table.collect()}
    assert rows == {
        (0, 0): ["1", "2", "3", "4", None, None],
        (0, 1): ["5", None, None, None, None, None],
        (1, 0): ["7", None, None, None, None, None],
        (2, 0): [None] * 5 + ["8"],
    }
    assert dict(stack.left_out.collect()) == {3: "repeated_name", 4: "bad_record", 5: "bad_record"}


def test_types_are_found_per_file_and_widened(spark):
    stack = stacked(
        spark,
        "i,d,b,s,none,late\n1,1,True,x,,\n-2,2,NA,1,NaN,\n",
        "d,i,b,s,late\n1.5,+3,false,2019-01-02,4\n,,,,\n",
        "mixed,i\nTrue,9223372036854775807\n1,\n",
    )
    types = headed_csv.infer_types(stack)
    assert types == {"i": "bigint", "d": "double", "b": "boolean", "s": "string", "none": "double", "late": "bigint", "mixed": "string"}
    table = headed_csv.typed_table(stack, types)
    assert [kind for _, kind in table.dtypes[2:]] == list(types.values())
    first = table.filter("file_id = 1 and record_no = 0").first()
    assert first[2:] == (3, 1.5, False, "2019-01-02", None, 4, None)


def test_no_files(spark):
    stack = stacked(spark)
    assert (stack.names, stack.table.collect(), headed_csv.infer_types(stack)) == ([], [], {})


@pytest.mark.parametrize("types, wide", [([], "double"), (["bigint", "double"], "double"), (["boolean"], "boolean"), (["boolean", "bigint"], "string")])
def test_widest_type(types, wide):
    assert widest_type(types) == wide
