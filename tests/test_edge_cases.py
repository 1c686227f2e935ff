"""Edge cases on rows built here (all values made up)."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scrubline.jobs.profiles import format_scores, month_year_mismatch
from scrubline.plans.cleaning import clean_records
from scrubline.sources.tables import EXPORT_COLUMNS

COLS = "datetime string, date_of_birth string"


def chosen(spark, rows):
    scores = format_scores(spark.createDataFrame(rows, COLS)).filter("chosen").collect()
    return {r.column_name: (r.format, r.parsed, r.non_missing) for r in scores}


def test_format_detection_prefers_month_first_on_ties(spark):
    got = chosen(spark, [("01/02/2020 01:00:00 AM", "01/02/2020"), (None, "NA")])
    assert got == {"datetime": ("M/d/yyyy h:mm:ss a", 1, 1), "date_of_birth": ("M/d/yyyy", 1, 1)}


def test_format_detection_switches_to_day_first(spark):
    rows = [("01/02/2020 01:00:00 AM", "01/02/2020"), ("13/02/2020 01:00:00 PM", "13/02/2020")]
    got = chosen(spark, rows)
    assert got == {"datetime": ("d/M/yyyy h:mm:ss a", 2, 2), "date_of_birth": ("d/M/yyyy", 2, 2)}


def test_format_detection_iso_and_empty(spark):
    got = chosen(spark, [("2020-01-02 13:00:00", None), ("2020-01-03 14:00:00", "")])
    assert got == {"datetime": ("yyyy-MM-dd HH:mm:ss", 2, 2), "date_of_birth": ("M/d/yyyy", 0, 0)}


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("x", "Adoption", None)], "animal_id string, outcome_type string, outcome_subtype string")
    with pytest.raises(AnalysisException, match="name"):
        clean_records(df).collect()


def test_only_unknown_types_gives_empty_result(spark):
    df = spark.createDataFrame(
        [("Rex", "1/1/2020 1:00:00 AM", "Jan 2020", "1/1/2019", "Unknown", "x"),
         ("Bo", "1/1/2020 1:00:00 AM", "Jan 2020", "1/1/2019", "NULL", None)],
        "name string, datetime string, month_year string, date_of_birth string, outcome_type string, outcome_subtype string",
    )
    out = clean_records(df)
    assert out.count() == 0
    assert out.columns == ["name", "datetime", "date_of_birth", "outcome_type", "outcome_subtype", "month", "year"]


def mismatches(spark, folder, pairs):
    """The report on records that have the given outcome times and month-year texts."""
    rows = [(1, i, *pair) for i, pair in enumerate(pairs)]
    table = spark.createDataFrame(rows, "file_id long, line_no long, datetime string, month_year string")
    others = {c: F.lit(None).cast("string") for c in EXPORT_COLUMNS if c not in table.columns}
    table.withColumns(others).write.parquet(str(folder / "outcome_rows.parquet"))
    return month_year_mismatch(spark, str(folder))


def test_month_year_mismatch_lists_every_other_text(spark, tmp_path):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    right = [(f"{i}/01/0987 12:00:00 AM", f"{month} 0987") for i, month in enumerate(months, start=1)]
    wrong = [None, "", "NA", "May", "may 2020", "May  2020", " May 2020", "May 2020 x", "Jun 2020"]
    missing = [(None, None), ("", "May 2020"), ("NaN", "x")]
    report = mismatches(spark, tmp_path, right + missing + [("5/31/2020 11:59:59 PM", text) for text in wrong] * 2)
    got = [(r.expected, r.found) for r in report.orderBy("line_no").collect()]
    assert got == [("May 2020", text) for text in wrong] * 2
    # The outcome time is parsed once to compare it, and once more for the records that are listed.
    assert report._jdf.queryExecution().executedPlan().toString().count("raise_error") == 2


def test_month_year_mismatch_fails_on_a_time_that_does_not_exist(spark, tmp_path):
    with pytest.raises(Exception, match="cannot parse outcome time"):
        mismatches(spark, tmp_path, [("2/30/2020 1:00:00 AM", "Feb 2020")]).collect()
