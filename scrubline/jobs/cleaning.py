"""Cleaning jobs over ``outcome_rows``: the whole job and each of its stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import (
    clean_name,
    null_if_token,
    nullify_tokens,
    parse_date,
    parse_timestamp,
    split_month_year,
    strip_non_alnum,
    trim_whitespace,
)
from scrubline.functions.text import UNICODE_WHITESPACE
from scrubline.jobs.sql import DATE_SQL, DATETIME_SQL, NULLED_OUTCOMES, TYPE_MODES, nulled
from scrubline.operators.modes import group_mode_table, impute_group_mode
from scrubline.plans import cleaning
from scrubline.sources.tables import EXPORT_COLUMNS, outcome_rows

UNKNOWN = cleaning.UNKNOWN


def clean_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record cleaned; nulls filled from the type's subtype mode in all string columns."""
    return cleaning.clean_records(outcome_rows(spark, base), fill_scope="all")


def clean_records_target_scope(spark: SparkSession, base: str) -> DataFrame:
    """As ``clean_records``, but only the subtype is filled from the mode."""
    return cleaning.clean_records(outcome_rows(spark, base), fill_scope="target")


def clean_records_as_described(spark: SparkSession, base: str) -> DataFrame:
    """Every record kept: ids used as names blanked, only missing subtypes filled."""
    return cleaning.clean_records_as_described(outcome_rows(spark, base))


def cleaning_rule_changes(spark: SparkSession, base: str) -> DataFrame:
    """Cell by cell, what ``clean_records_as_described`` gives in place of ``clean_records``."""
    return cleaning.rule_changes(outcome_rows(spark, base))


def clean_each_export(spark: SparkSession, base: str) -> DataFrame:
    """Every export file cleaned on its own: modes are taken per file and type."""
    return cleaning.clean_records(outcome_rows(spark, base), group_keys=("file_id",))


def clean_names(spark: SparkSession, base: str) -> DataFrame:
    """Every record's name reduced to ASCII letters and digits; missing names become 'Unknown'."""
    return outcome_rows(spark, base).select("file_id", "line_no", clean_name("name").alias("name"))


def clean_dates(spark: SparkSession, base: str) -> DataFrame:
    """Outcome time and birth date parsed strictly; month-year split into month and year."""
    df = outcome_rows(spark, base).select("file_id", "line_no", "datetime", "date_of_birth", "month_year")
    return cleaning.clean_dates(df)


def clean_categories(spark: SparkSession, base: str) -> DataFrame:
    """Unknown types dropped and every null filled from the type's subtype mode; no other cleaning."""
    return cleaning.clean_categories(outcome_rows(spark, base))


def null_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every record with null-like field texts turned into real nulls."""
    return nullify_tokens(outcome_rows(spark, base))


def strip_names(spark: SparkSession, base: str) -> DataFrame:
    """The name with every character other than ASCII letters and digits removed."""
    df = outcome_rows(spark, base)
    return df.select("file_id", "line_no", strip_non_alnum("name").alias("name_stripped"))


def trim_names(spark: SparkSession, base: str) -> DataFrame:
    """The name without leading and trailing Unicode white space."""
    df = outcome_rows(spark, base)
    return df.select("file_id", "line_no", trim_whitespace("name").alias("name_trimmed"))


def parse_outcome_times(spark: SparkSession, base: str) -> DataFrame:
    """The outcome time as a timestamp without zone; unparseable text fails the job."""
    df = outcome_rows(spark, base)
    return df.select("file_id", "line_no", parse_timestamp("datetime").alias("outcome_time"))


def parse_birth_dates(spark: SparkSession, base: str) -> DataFrame:
    """The birth date as a timestamp at midnight; unparseable text fails the job."""
    df = outcome_rows(spark, base)
    return df.select("file_id", "line_no", parse_date("date_of_birth").alias("birth_time"))


def split_month_years(spark: SparkSession, base: str) -> DataFrame:
    """The month-year text split into month and year; more than two tokens fail the job."""
    df = outcome_rows(spark, base)
    month, year = split_month_year("month_year")
    return df.select("file_id", "line_no", month.alias("month"), year.alias("year"))


def fill_constant(spark: SparkSession, base: str, value: str = UNKNOWN) -> DataFrame:
    """Missing name, type and subtype become ``value``."""
    df = outcome_rows(spark, base)
    cols = ["name", "outcome_type", "outcome_subtype"]
    return df.select(
        "file_id", "line_no", *[F.coalesce(null_if_token(c), F.lit(value)).alias(c) for c in cols]
    )


def fill_all_columns(spark: SparkSession, base: str, value: str = UNKNOWN) -> DataFrame:
    """Missing values in all twelve text columns become ``value``."""
    df = outcome_rows(spark, base)
    return df.select(
        "file_id", "line_no", *[F.coalesce(null_if_token(c), F.lit(value)).alias(c) for c in EXPORT_COLUMNS]
    )


def exclude_sentinel(spark: SparkSession, base: str, sentinel: str = UNKNOWN) -> DataFrame:
    """Records whose type is not exactly ``sentinel``; missing types are kept as null."""
    df = outcome_rows(spark, base).select("file_id", "line_no", null_if_token("outcome_type").alias("outcome_type"))
    return df.filter(F.col("outcome_type").isNull() | (F.col("outcome_type") != sentinel))


def filter_equal(spark: SparkSession, base: str, value: str = "Transfer") -> DataFrame:
    """Records of exactly one outcome type (case and spaces matter)."""
    df = outcome_rows(spark, base)
    return df.filter(F.col("outcome_type") == value).select(
        "file_id", "line_no", "animal_id", "outcome_type", "outcome_subtype"
    )


def dropped_unknown_types(spark: SparkSession, base: str) -> DataFrame:
    """The records type cleaning drops, unchanged, with the reason."""
    return cleaning.dropped_unknown_types(outcome_rows(spark, base))


def impute_subtypes(spark: SparkSession, base: str) -> DataFrame:
    """Missing subtypes filled from the type's mode; nothing else changes, no row is dropped."""
    df = outcome_rows(spark, base).select(
        "file_id", "line_no", null_if_token("outcome_type").alias("outcome_type"),
        null_if_token("outcome_subtype").alias("outcome_subtype"),
    )
    known = df.filter(F.col("outcome_type").isNotNull())
    modes = group_mode_table(known, "outcome_type", "outcome_subtype", rows_col=None)
    return impute_group_mode(df, "outcome_type", "outcome_subtype", modes=modes)


CLEAN_RECORDS_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
kept AS (SELECT * FROM n WHERE coalesce(outcome_type, 'Unknown') <> 'Unknown'),
modes AS ({TYPE_MODES})
SELECT file_id, line_no,
  coalesce(animal_id, m) AS animal_id,
  coalesce(regexp_replace(name, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name,
  {DATETIME_SQL.format(c='datetime')} AS datetime,
  {DATE_SQL.format(c='date_of_birth')} AS date_of_birth,
  outcome_type,
  coalesce(outcome_subtype, m, 'Unknown') AS outcome_subtype,
  coalesce(animal_type, m) AS animal_type,
  coalesce(sex_upon_outcome, m) AS sex_upon_outcome,
  coalesce(age_upon_outcome, m) AS age_upon_outcome,
  coalesce(breed, m) AS breed,
  coalesce(color, m) AS color,
  coalesce(string_split(month_year, ' ')[1], m) AS month,
  coalesce(string_split(month_year, ' ')[2], m) AS year
FROM kept LEFT JOIN modes USING (outcome_type)
"""

CLEAN_RECORDS_TARGET_SCOPE_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
kept AS (SELECT * FROM n WHERE coalesce(outcome_type, 'Unknown') <> 'Unknown'),
modes AS ({TYPE_MODES})
SELECT file_id, line_no, animal_id,
  coalesce(regexp_replace(name, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name,
  {DATETIME_SQL.format(c='datetime')} AS datetime,
  {DATE_SQL.format(c='date_of_birth')} AS date_of_birth,
  outcome_type,
  coalesce(outcome_subtype, m, 'Unknown') AS outcome_subtype,
  animal_type, sex_upon_outcome, age_upon_outcome, breed, color,
  string_split(month_year, ' ')[1] AS month,
  string_split(month_year, ' ')[2] AS year
FROM kept LEFT JOIN modes USING (outcome_type)
"""

CLEAN_RECORDS_AS_DESCRIBED_SQL = f"""
WITH raw AS ({NULLED_OUTCOMES}),
n AS (SELECT * REPLACE (coalesce(outcome_type, 'Unknown') AS outcome_type, trim(name, '{UNICODE_WHITESPACE}') AS name) FROM raw),
modes AS ({TYPE_MODES})
SELECT file_id, line_no, animal_id,
  CASE WHEN regexp_full_match(name, 'A[0-9]+') THEN '' ELSE coalesce(name, 'Unknown') END AS name,
  {DATETIME_SQL.format(c='datetime')} AS datetime,
  {DATE_SQL.format(c='date_of_birth')} AS date_of_birth,
  outcome_type,
  coalesce(outcome_subtype, m, 'Unknown') AS outcome_subtype,
  animal_type, sex_upon_outcome, age_upon_outcome, breed, color,
  string_split(month_year, ' ')[1] AS month,
  string_split(month_year, ' ')[2] AS year
FROM n LEFT JOIN modes USING (outcome_type)
"""

_CHANGED_CELLS = " UNION ALL ".join(
    f"SELECT file_id, line_no, '{c}' AS column_name, c.{c} AS coded, d.{c} AS described "
    f"FROM c JOIN d USING (file_id, line_no) WHERE c.{c} IS DISTINCT FROM d.{c}"
    for c in [*[c for c in EXPORT_COLUMNS if c not in ("datetime", "date_of_birth", "month_year")], "month", "year"]
)

CLEANING_RULE_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({CLEAN_RECORDS_SQL})),
d AS (SELECT DISTINCT * FROM ({CLEAN_RECORDS_AS_DESCRIBED_SQL}))
{_CHANGED_CELLS}
UNION ALL
SELECT file_id, line_no, 'record', NULL, 'Unknown' FROM d ANTI JOIN c USING (file_id, line_no)
"""

CLEAN_EACH_EXPORT_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
kept AS (SELECT * FROM n WHERE coalesce(outcome_type, 'Unknown') <> 'Unknown'),
modes AS (
  SELECT file_id, outcome_type, outcome_subtype AS m FROM kept WHERE outcome_subtype IS NOT NULL
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY file_id, outcome_type ORDER BY count(*) DESC, outcome_subtype) = 1
)
SELECT file_id, line_no,
  coalesce(animal_id, m) AS animal_id,
  coalesce(regexp_replace(name, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name,
  {DATETIME_SQL.format(c='datetime')} AS datetime,
  {DATE_SQL.format(c='date_of_birth')} AS date_of_birth,
  outcome_type,
  coalesce(outcome_subtype, m, 'Unknown') AS outcome_subtype,
  coalesce(animal_type, m) AS animal_type,
  coalesce(sex_upon_outcome, m) AS sex_upon_outcome,
  coalesce(age_upon_outcome, m) AS age_upon_outcome,
  coalesce(breed, m) AS breed,
  coalesce(color, m) AS color,
  coalesce(string_split(month_year, ' ')[1], m) AS month,
  coalesce(string_split(month_year, ' ')[2], m) AS year
FROM kept LEFT JOIN modes USING (file_id, outcome_type)
"""

CLEAN_NAMES_SQL = f"""
SELECT file_id, line_no,
  coalesce(regexp_replace({nulled('name')}, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name
FROM outcome_rows
"""

CLEAN_DATES_SQL = f"""
WITH n AS ({NULLED_OUTCOMES})
SELECT file_id, line_no,
  {DATETIME_SQL.format(c='datetime')} AS datetime,
  {DATE_SQL.format(c='date_of_birth')} AS date_of_birth,
  string_split(month_year, ' ')[1] AS month,
  string_split(month_year, ' ')[2] AS year
FROM n
"""

CLEAN_CATEGORIES_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
kept AS (SELECT * FROM n WHERE coalesce(outcome_type, 'Unknown') <> 'Unknown'),
modes AS ({TYPE_MODES})
SELECT file_id, line_no,
  coalesce(animal_id, m) AS animal_id, coalesce(name, m) AS name,
  coalesce(datetime, m) AS datetime, coalesce(month_year, m) AS month_year,
  coalesce(date_of_birth, m) AS date_of_birth, outcome_type,
  coalesce(outcome_subtype, m, 'Unknown') AS outcome_subtype,
  coalesce(animal_type, m) AS animal_type, coalesce(sex_upon_outcome, m) AS sex_upon_outcome,
  coalesce(age_upon_outcome, m) AS age_upon_outcome, coalesce(breed, m) AS breed,
  coalesce(color, m) AS color
FROM kept LEFT JOIN modes USING (outcome_type)
"""

NULL_TOKENS_SQL = NULLED_OUTCOMES

STRIP_NAMES_SQL = "SELECT file_id, line_no, regexp_replace(name, '[^a-zA-Z0-9]', '', 'g') AS name_stripped FROM outcome_rows"

PARSE_OUTCOME_TIMES_SQL = f"""
SELECT file_id, line_no, {DATETIME_SQL.format(c=nulled('datetime'))} AS outcome_time FROM outcome_rows
"""

PARSE_BIRTH_DATES_SQL = f"""
SELECT file_id, line_no, {DATE_SQL.format(c=nulled('date_of_birth'))} AS birth_time FROM outcome_rows
"""

SPLIT_MONTH_YEARS_SQL = f"""
SELECT file_id, line_no,
  string_split({nulled('month_year')}, ' ')[1] AS month,
  string_split({nulled('month_year')}, ' ')[2] AS year
FROM outcome_rows
"""

FILL_CONSTANT_SQL = f"""
SELECT file_id, line_no,
  coalesce({nulled('name')}, 'Unknown') AS name,
  coalesce({nulled('outcome_type')}, 'Unknown') AS outcome_type,
  coalesce({nulled('outcome_subtype')}, 'Unknown') AS outcome_subtype
FROM outcome_rows
"""

FILL_ALL_COLUMNS_SQL = (
    "SELECT file_id, line_no, "
    + ", ".join(f"coalesce({nulled(c)}, 'Unknown') AS {c}" for c in EXPORT_COLUMNS)
    + " FROM outcome_rows"
)

EXCLUDE_SENTINEL_SQL = f"""
SELECT file_id, line_no, {nulled('outcome_type')} AS outcome_type FROM outcome_rows
WHERE {nulled('outcome_type')} IS NULL OR outcome_type <> 'Unknown'
"""

FILTER_EQUAL_SQL = """
SELECT file_id, line_no, animal_id, outcome_type, outcome_subtype FROM outcome_rows
WHERE outcome_type = 'Transfer'
"""

DROPPED_UNKNOWN_TYPES_SQL = f"""
SELECT *, CASE WHEN {nulled('outcome_type')} IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM outcome_rows
WHERE {nulled('outcome_type')} IS NULL OR outcome_type = 'Unknown'
"""

IMPUTE_SUBTYPES_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}), modes AS ({TYPE_MODES})
SELECT file_id, line_no, outcome_type, coalesce(outcome_subtype, m) AS outcome_subtype
FROM n LEFT JOIN modes USING (outcome_type)
"""


def distinct_types(spark: SparkSession, base: str) -> DataFrame:
    """The distinct non-missing outcome types, compared exactly."""
    df = outcome_rows(spark, base).select(null_if_token("outcome_type").alias("outcome_type"))
    return df.dropna().distinct()


def assign_columns(spark: SparkSession, base: str) -> DataFrame:
    """Records with the name replaced in place by its cleaned form and month and year appended."""
    df = outcome_rows(spark, base)
    month, year = split_month_year("month_year")
    return df.withColumns({"name": clean_name("name"), "month": month, "year": year})


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    """Records without the month-year text, which cleaning replaces by month and year."""
    return outcome_rows(spark, base).drop("month_year")


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """Export records from both sources stacked by column name, duplicates kept.

    ``outcome_rows`` are exported records already split into fields;
    ``export_lines`` holds raw files, parsed here.  The parsed records'
    ``record_no`` plays the part of ``line_no``.
    """
    from scrubline.sources.csv_text import parse_export_lines
    from scrubline.sources.tables import export_lines

    parsed, _ = parse_export_lines(export_lines(spark, base))
    rows = nullify_tokens(outcome_rows(spark, base))
    return rows.unionByName(parsed.withColumnRenamed("record_no", "line_no"))


DISTINCT_TYPES_SQL = f"""
SELECT DISTINCT {nulled('outcome_type')} AS outcome_type FROM outcome_rows
WHERE {nulled('outcome_type')} IS NOT NULL
"""

ASSIGN_COLUMNS_SQL = f"""
SELECT file_id, line_no, animal_id,
  coalesce(regexp_replace({nulled('name')}, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name,
  datetime, month_year, date_of_birth, outcome_type, outcome_subtype, animal_type,
  sex_upon_outcome, age_upon_outcome, breed, color,
  string_split({nulled('month_year')}, ' ')[1] AS month,
  string_split({nulled('month_year')}, ' ')[2] AS year
FROM outcome_rows
"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (month_year) FROM outcome_rows"
