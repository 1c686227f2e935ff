"""The cleaning job on eleven made-up records whose cleaned form is worked out by hand."""

import pytest

from scrubline.plans.cleaning import clean_records

COLUMNS = "row_id bigint, name string, datetime string, month_year string, date_of_birth string, " \
    "outcome_type string, outcome_subtype string, note string"

# Made-up records: punctuation, inner spaces, a missing name, non-ASCII
# letters, an id-like name, null tokens, tied modes, a short month-year, a
# type without subtypes, a missing type and the literal 'Unknown' type.
RAW = [
    (0, "*Max", "04/09/2019 06:20:00 PM", "Apr 2019", "05/02/2017", "Transfer", "Partner", "plain"),
    (1, "Mary Jo", "07/18/2018 12:00:00 AM", "Jul 2018", "07/12/2017", "Transfer", "Partner", "a, b"),
    (2, "", "08/16/2020 12:00:00 PM", "Aug 2020", "08/16/2019", "Transfer", "Barn", 'say "hi"'),
    (3, "Zoë", "03/10/2019 02:30:00 AM", "Mar 2019", "02/29/2016", "Transfer", "", ""),
    (4, "A123456", "01/05/2021 09:05:00 AM", "", "", "Transfer", "N/A", "no dates"),
    (5, "***", "02/01/2016 05:00:00 PM", "Feb 2016", "10/01/2015", "Adoption", "Offsite", "tie"),
    (6, "None", "03/01/2014 11:00:00 AM", "Mar 2014", "01/01/2014", "Adoption", "Foster", "tie"),
    (7, " Rex ", "10/01/2020 02:00:00 PM", "Oct", "06/01/2020", "Adoption", "", "tie"),
    (8, "Bo-2", "05/01/2020 09:00:00 AM", "May 2020", "05/01/2018", "Missing", "", ""),
    (9, "Kit", "06/01/2020 10:00:00 AM", "Jun 2020", "06/01/2019", "", "Partner", "null type"),
    (10, "Lu", "07/01/2020 10:00:00 AM", "Jul 2020", "07/01/2019", "Unknown", "", "literal type"),
]

EXPECTED_ALL = [
    (0, "Max", "2019-04-09 18:20:00", "2017-05-02 00:00:00", "Transfer", "Partner", "plain", "Apr", "2019"),
    (1, "MaryJo", "2018-07-18 00:00:00", "2017-07-12 00:00:00", "Transfer", "Partner", "a, b", "Jul", "2018"),
    (2, "Unknown", "2020-08-16 12:00:00", "2019-08-16 00:00:00", "Transfer", "Barn", 'say "hi"', "Aug", "2020"),
    (3, "Zo", "2019-03-10 02:30:00", "2016-02-29 00:00:00", "Transfer", "Partner", "Partner", "Mar", "2019"),
    (4, "A123456", "2021-01-05 09:05:00", None, "Transfer", "Partner", "no dates", "Partner", "Partner"),
    (5, "", "2016-02-01 17:00:00", "2015-10-01 00:00:00", "Adoption", "Offsite", "tie", "Feb", "2016"),
    (6, "Unknown", "2014-03-01 11:00:00", "2014-01-01 00:00:00", "Adoption", "Foster", "tie", "Mar", "2014"),
    (7, "Rex", "2020-10-01 14:00:00", "2020-06-01 00:00:00", "Adoption", "Foster", "tie", "Oct", "Foster"),
    (8, "Bo2", "2020-05-01 09:00:00", "2018-05-01 00:00:00", "Missing", "Unknown", None, "May", "2020"),
]


def _run(spark, scope):
    df = spark.createDataFrame(RAW, COLUMNS)
    out = clean_records(df, fill_scope=scope)
    rows = out.select(
        "row_id", "name", out.datetime.cast("string"), out.date_of_birth.cast("string"),
        "outcome_type", "outcome_subtype", "note", "month", "year",
    ).orderBy("row_id").collect()
    return [tuple(r) for r in rows], out


def test_golden_fill_all(spark):
    rows, out = _run(spark, "all")
    assert rows == EXPECTED_ALL
    assert out.columns[-2:] == ["month", "year"] and "month_year" not in out.columns
    assert dict(out.dtypes)["datetime"] == "timestamp_ntz"


def test_golden_fill_target(spark):
    rows, _ = _run(spark, "target")
    expected = [list(r) for r in EXPECTED_ALL]
    expected[3][6] = None
    expected[4][7] = expected[4][8] = None
    expected[7][8] = None
    assert rows == [tuple(r) for r in expected]


def test_bad_fill_scope(spark):
    with pytest.raises(ValueError):
        clean_records(spark.createDataFrame(RAW, COLUMNS), fill_scope="some")


def test_empty_input_keeps_schema(spark):
    out = clean_records(spark.createDataFrame([], COLUMNS))
    assert out.count() == 0
    assert out.columns == ["row_id", "name", "datetime", "date_of_birth", "outcome_type", "outcome_subtype",
                           "note", "month", "year"]
