"""Raw export parsing on the real export_lines tables, checked against Python's csv module."""

import csv
import io
import os
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scrubline.functions import NULL_TOKENS
from scrubline.sources.tables import EXPORT_COLUMNS

RENAMES = {"MonthYear": "month_year", "DateTime": "datetime"}


def brute_force(base):
    lines = duckdb.sql(
        f"SELECT DISTINCT file_id, line_no, line FROM read_parquet('{base}/export_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    files = defaultdict(list)
    for fid, _, line in lines:
        files[fid].append(line[:-1] if line.endswith("\r") else line)
    records, rejected = [], {}
    for fid, text_lines in files.items():
        text = "\n".join(text_lines).removeprefix("\ufeff")
        parsed = list(csv.reader(io.StringIO(text)))
        header = [RENAMES.get(h, h.lower().replace(" ", "_")) for h in parsed[0]]
        if sorted(header) != sorted(EXPORT_COLUMNS):
            rejected[fid] = "bad_header"
            continue
        body = [r for r in parsed[1:] if r]
        if any(len(r) > len(header) for r in body):
            rejected[fid] = "long_record"
            continue
        for i, r in enumerate(body):
            values = dict(zip(header, [None if v in NULL_TOKENS else v for v in r]))
            records.append({"file_id": fid, "record_no": i, **{c: values.get(c) for c in EXPORT_COLUMNS}})
    return pd.DataFrame(records, columns=["file_id", "record_no", *EXPORT_COLUMNS]), rejected


def test_union_all_stacks_both_sources(spark, sf_dir):
    expected, _ = brute_force(sf_dir)
    n_rows = duckdb.sql(f"SELECT count(*) FROM read_parquet('{sf_dir}/outcome_rows.parquet')").fetchall()[0][0]
    got = exports_union(spark, sf_dir)
    assert got.count() == n_rows + len(expected)
    assert got.columns == ["file_id", "line_no", *EXPORT_COLUMNS]


def exports_union(spark, base):
    from scrubline.jobs.cleaning import union_all

    return union_all(spark, base)
