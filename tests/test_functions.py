"""Column functions on small rows built here, odd values included."""

import pytest

from scrubline.functions import (
    NULL_TOKENS,
    clean_name,
    null_if_token,
    parse_date,
    parse_timestamp,
    split_month_year,
    strip_non_alnum,
    trim_whitespace,
    try_parse_date,
    try_parse_timestamp,
)


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_null_tokens_exact_and_case_sensitive(spark):
    assert len(NULL_TOKENS) == 19
    values = ["", "NA", "na", " NA", "N.A.", "None", "none", "Null", "NULL", "#N/A N/A", None, "x"]
    out = one_col(spark, values).select(null_if_token("v").alias("o")).collect()
    got = [r.o for r in out]
    assert got == [None, None, "na", " NA", "N.A.", None, "none", "Null", None, None, None, "x"]


def test_strip_non_alnum(spark):
    values = ["*Max", "Mary Jo", "Zo\u00eb", "***", "A123456", "Bo-2\t", "x\u00a0y\u3000", None, "NULL"]
    got = [r.o for r in one_col(spark, values).select(strip_non_alnum("v").alias("o")).collect()]
    assert got == ["Max", "MaryJo", "Zo", "", "A123456", "Bo2", "xy", None, "NULL"]


def test_trim_unicode_whitespace(spark):
    values = ["\tx\n", "\u00a0x\u3000", " a b ", "\u2003x\u0085", None, "", "\u200bx"]
    got = [r.o for r in one_col(spark, values).select(trim_whitespace("v").alias("o")).collect()]
    # U+200B (zero-width space) is not white space, so it stays.
    assert got == ["x", "x", "a b", "x", None, "", "\u200bx"]


def test_clean_name_rules(spark):
    values = ["*Max", "***", "None", "na", None, "", "\u00a0Rex ", "Unknown"]
    got = [r.o for r in one_col(spark, values).select(clean_name("v").alias("o")).collect()]
    assert got == ["Max", "", "Unknown", "na", "Unknown", "Unknown", "Rex", "Unknown"]


def test_parse_timestamp_formats(spark):
    values = [
        "04/09/2019 06:20:00 PM",
        "5/8/2019 6:20:00 PM",
        "07/18/2018 12:00:00 AM",
        "08/16/2020 12:00:00 PM",
        "03/10/2019 02:30:00 AM",
        None,
        "NULL",
    ]
    out = one_col(spark, values).select(parse_timestamp("v").cast("string").alias("o")).collect()
    assert [r.o for r in out] == [
        "2019-04-09 18:20:00",
        "2019-05-08 18:20:00",
        "2018-07-18 00:00:00",
        "2020-08-16 12:00:00",
        "2019-03-10 02:30:00",
        None,
        None,
    ]
    assert dict(one_col(spark, ["1/1/2020 1:00:00 AM"]).select(parse_timestamp("v").alias("o")).dtypes)["o"] == "timestamp_ntz"


@pytest.mark.parametrize(
    "bad", ["junk", "02/30/2019 01:00:00 AM", "13/01/2019 01:00:00 AM", "1/1/2019 13:00:00 PM", "1/1/2019 1:00:60 AM"]
)
def test_parse_timestamp_rejects(spark, bad):
    df = one_col(spark, [bad])
    assert df.select(try_parse_timestamp("v").alias("o")).first().o is None
    with pytest.raises(Exception):
        df.select(parse_timestamp("v")).collect()


def test_parse_date(spark):
    out = one_col(spark, ["05/02/2017", "2/29/2016", "", None]).select(parse_date("v").cast("string").alias("o"))
    assert [r.o for r in out.collect()] == ["2017-05-02 00:00:00", "2016-02-29 00:00:00", None, None]
    assert one_col(spark, ["02/29/2019"]).select(try_parse_date("v").alias("o")).first().o is None
    with pytest.raises(Exception):
        one_col(spark, ["02/30/2019"]).select(parse_date("v")).collect()


def test_split_month_year(spark):
    month, year = split_month_year("v")
    out = one_col(spark, ["May 2019", "Oct", None, "NA", ""]).select(month.alias("m"), year.alias("y")).collect()
    assert [(r.m, r.y) for r in out] == [("May", "2019"), ("Oct", None), (None, None), (None, None), (None, None)]
    with pytest.raises(Exception):
        one_col(spark, ["May  2019"]).select(*split_month_year("v")).collect()
    lenient = split_month_year("v", strict=False)
    assert one_col(spark, ["May 1 2019"]).select(lenient[1].alias("y")).first().y == "1"


def test_dates_with_line_ends_do_not_parse(spark):
    from scrubline.functions.dates import try_parse_date, try_parse_timestamp

    rows = [(f"04/09/2019 06:20:00 PM{end}", f"04/09/2019{end}") for end in ("", "\n", "\r")]
    df = spark.createDataFrame(rows, "t string, d string")
    parsed = df.select(try_parse_timestamp("t").isNotNull(), try_parse_date("d").isNotNull()).collect()
    assert [tuple(r) for r in parsed] == [(True, True), (False, False), (False, False)]
