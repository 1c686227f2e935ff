"""Reports over ``outcome_rows``: counts, modes, audits and data-quality checks.

Every report is one or two aggregations.  Aggregations run with map-side
partial aggregation, so a hot key (a dominant type, the placeholder animal
id, the empty name) only costs one partial row per task before the shuffle.
Rankings run on aggregated tables, never on the records themselves: type
positions come from a distributed sort of the distinct types, and windows
only rank small tables (a top-k list, the candidates of a format check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions import (
    NULL_TOKENS,
    clean_name,
    is_missing,
    null_if_token,
    nullify_tokens,
    parse_timestamp,
    split_token_count,
    try_parse_date,
    try_parse_timestamp,
)
from scrubline.functions.dates import try_parse_iso_date, try_parse_iso_timestamp
from scrubline.functions.inference import count_shapes, shape_type
from scrubline.jobs.sql import DATETIME_SQL, NULLED_OUTCOMES, TYPE_MODES, TOKEN_LIST, nulled
from scrubline.operators.modes import group_mode_table, group_modes_table, value_pair_counts
from scrubline.operators.numbering import number_in_order
from scrubline.plans.cleaning import UNKNOWN, split_unknown_types
from scrubline.sources.tables import EXPORT_COLUMNS, export_files, outcome_rows

TYPE, SUBTYPE = "outcome_type", "outcome_subtype"


def _typed(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    """Type and subtype with null tokens as nulls, plus ``extra`` columns as read."""
    df = outcome_rows(spark, base)
    return df.select(*extra, null_if_token(TYPE).alias(TYPE), null_if_token(SUBTYPE).alias(SUBTYPE))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per non-missing outcome type, ranked by count (ties by type)."""
    counts = _typed(spark, base).filter(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return number_in_order(counts, [F.col("row_count").desc(), F.col(TYPE)], "position", start=1)


def type_subtype_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (type, subtype) pair, missing values forming their own category."""
    return value_pair_counts(_typed(spark, base), TYPE, SUBTYPE).withColumnRenamed("count", "row_count")


def group_modes(spark: SparkSession, base: str) -> DataFrame:
    """All tied most-frequent subtypes per type."""
    df = _typed(spark, base).filter(F.col(TYPE).isNotNull())
    return group_modes_table(df, TYPE, SUBTYPE, count_col="subtype_count")


def group_mode(spark: SparkSession, base: str) -> DataFrame:
    """The imputation's mode per type (ties to the lowest code point) and the type's row count."""
    df = _typed(spark, base).filter(F.col(TYPE).isNotNull())
    return group_mode_table(df, TYPE, SUBTYPE, rows_col="type_rows")


def groups_without_mode(spark: SparkSession, base: str) -> DataFrame:
    """Known types whose subtypes are all missing: nothing to impute them from."""
    df = _typed(spark, base).withColumn(TYPE, F.coalesce(F.col(TYPE), F.lit(UNKNOWN)))
    df = df.filter(F.col(TYPE) != UNKNOWN)
    out = group_mode_table(df, TYPE, SUBTYPE, rows_col="type_rows", keep_without_mode=True)
    return out.filter(F.col("mode").isNull()).select(TYPE, "type_rows")


def subtype_mode_by_type_and_animal(spark: SparkSession, base: str) -> DataFrame:
    """Subtype mode per (type, animal type); a missing animal type is its own group."""
    df = outcome_rows(spark, base).select(
        null_if_token(TYPE).alias(TYPE),
        null_if_token("animal_type").alias("animal_type"),
        null_if_token(SUBTYPE).alias(SUBTYPE),
    )
    df = df.filter(F.col(TYPE).isNotNull())
    return group_mode_table(df, [TYPE, "animal_type"], SUBTYPE, rows_col="group_rows")


def imputation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per known type: its mode and how many missing subtypes it fills, or leaves 'Unknown'."""
    df = _typed(spark, base).withColumn(TYPE, F.coalesce(F.col(TYPE), F.lit(UNKNOWN)))
    df = df.filter(F.col(TYPE) != UNKNOWN)
    t = group_mode_table(
        df, TYPE, SUBTYPE, rows_col="type_rows", missing_col="missing_subtypes", keep_without_mode=True
    )
    has_mode = F.col("mode").isNotNull()
    return t.select(
        TYPE,
        "type_rows",
        "missing_subtypes",
        "mode",
        F.when(has_mode, F.col("missing_subtypes")).otherwise(F.lit(0)).alias("filled_with_mode"),
        F.when(~has_mode, F.col("missing_subtypes")).otherwise(F.lit(0)).alias("filled_with_unknown"),
    )


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per text column: absent (null) values and null-token values, in one pass."""
    df = outcome_rows(spark, base)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in EXPORT_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"a_{c}"))
        aggs.append(F.count(F.when(F.col(c).isin(*NULL_TOKENS), 1)).alias(f"t_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("absent"), F.col(f"t_{c}").alias("token"))
            for c in EXPORT_COLUMNS
        ]
    )
    return wide.select(F.inline(rows), "total_rows")


def animal_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes per animal id (copies counted once) with the first and last outcome time."""
    df = outcome_rows(spark, base).select(
        "file_id", "line_no", "animal_id", try_parse_timestamp(null_if_token("datetime")).alias("t")
    )
    # Copies of a record agree in every column, so one aggregation collapses
    # them before counting per animal.
    records = df.groupBy("file_id", "line_no", "animal_id").agg(F.min("t").alias("t"))
    return records.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.min("t").alias("first_outcome"),
        F.max("t").alias("last_outcome"),
    )


def monthly_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned records per (year, month, type) with how many subtypes were imputed."""
    df = nullify_tokens(outcome_rows(spark, base).select("datetime", TYPE, SUBTYPE))
    kept, _ = split_unknown_types(df)
    t = parse_timestamp("datetime")
    return kept.groupBy(
        F.year(t).alias("outcome_year"), F.month(t).alias("outcome_month"), F.col(TYPE)
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col(SUBTYPE).isNull(), 1)).alias("imputed_subtypes"),
    )


def name_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct animals per cleaned name."""
    df = outcome_rows(spark, base).select(clean_name("name").alias("name"), "animal_id")
    return df.groupBy("name").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("animal_id").alias("animals")
    )


def top_names(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most common cleaned names, missing and empty names left out."""
    df = outcome_rows(spark, base).select(clean_name("name").alias("name"))
    counts = df.filter(~F.col("name").isin(UNKNOWN, "")).groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("name")).limit(k)
    rank = Window.orderBy(F.col("records").desc(), F.col("name"))
    return top.select(F.row_number().over(rank).alias("rank"), "name", "records")


def name_cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows per kind of change name cleaning makes."""
    df = outcome_rows(spark, base).select("name")
    cleaned = clean_name("name")
    kind = (
        F.when(is_missing("name"), "missing")
        .when(cleaned == "", "emptied")
        .when(cleaned == F.col("name"), "unchanged")
        .when(F.col("name").rlike(r"[\p{L}\p{Nd}&&[^\x00-\x7F]]"), "non_ascii_lost")
        .otherwise("changed")
    )
    return df.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("records"))


def date_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Date texts that the strict parse would reject, one row per (record, column)."""
    df = outcome_rows(spark, base)
    checks = {
        "datetime": try_parse_timestamp,
        "date_of_birth": try_parse_date,
    }
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                null_if_token(c).alias("value"),
                parse(null_if_token(c)).isNull().alias("bad"),
            )
            for c, parse in checks.items()
        ]
    )
    exploded = df.select("file_id", "line_no", F.inline(cells))
    return exploded.filter(F.col("value").isNotNull() & F.col("bad")).select(
        "file_id", "line_no", "column_name", "value"
    )


def split_width_violations(spark: SparkSession, base: str) -> DataFrame:
    """Month-year texts with more than two space-separated tokens."""
    df = outcome_rows(spark, base).select("file_id", "line_no", null_if_token("month_year").alias("value"))
    df = df.withColumn("tokens", split_token_count("value"))
    return df.filter(F.col("value").isNotNull() & (F.col("tokens") > 2))


def month_year_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Records whose month-year text disagrees with their outcome time, or is incomplete."""
    expected = F.date_format(parse_timestamp("datetime"), "MMM yyyy")
    out = outcome_rows(spark, base).select("file_id", "line_no", expected.alias("expected"), F.col("month_year").alias("found"))
    # Spark parses the time anew wherever a filter names it, so this one names it once. No expected text is empty.
    return out.filter(F.coalesce("found", F.lit("")) != F.col("expected"))


# Candidate formats per date column, in preference order, with their parsers.
DATETIME_CANDIDATES = (
    ("M/d/yyyy h:mm:ss a", lambda c: try_parse_timestamp(c)),
    ("d/M/yyyy h:mm:ss a", lambda c: try_parse_timestamp(c, day_first=True)),
    ("yyyy-MM-dd HH:mm:ss", try_parse_iso_timestamp),
)
DATE_CANDIDATES = (
    ("M/d/yyyy", lambda c: try_parse_date(c)),
    ("d/M/yyyy", lambda c: try_parse_date(c, day_first=True)),
    ("yyyy-MM-dd", try_parse_iso_date),
)
FORMAT_CANDIDATES = {"datetime": DATETIME_CANDIDATES, "date_of_birth": DATE_CANDIDATES}


def format_scores(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (keys..., column, candidate): values it parses and values present.

    All candidates of both columns are scored in a single aggregation; the
    result is stacked into rows and ranked per column on the small table.
    """
    aggs, cells = [], []
    for col, cands in FORMAT_CANDIDATES.items():
        v = null_if_token(col)
        aggs.append(F.count(v).alias(f"n_{col}"))
        for i, (fmt, parse) in enumerate(cands):
            aggs.append(F.count(parse(v)).alias(f"p_{col}_{i}"))
            cells.append(
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.lit(fmt).alias("format"),
                    F.lit(i).alias("candidate"),
                    F.col(f"p_{col}_{i}").alias("parsed"),
                    F.col(f"n_{col}").alias("non_missing"),
                )
            )
    wide = df.groupBy(*keys).agg(*aggs)
    scores = wide.select(*keys, F.inline(F.array(*cells)))
    best = Window.partitionBy(*keys, "column_name").orderBy(F.col("parsed").desc(), F.col("candidate"))
    return scores.withColumn("chosen", F.row_number().over(best) == 1)


def detect_datetime_format(spark: SparkSession, base: str) -> DataFrame:
    """Scores of each candidate format per date column, and the one chosen."""
    scores = format_scores(outcome_rows(spark, base))
    return scores.select("column_name", "format", "parsed", "non_missing", "chosen")


def detect_datetime_format_per_file(spark: SparkSession, base: str) -> DataFrame:
    """The chosen format per export file and date column."""
    scores = format_scores(outcome_rows(spark, base), keys=("file_id",))
    return scores.filter("chosen").select("file_id", "column_name", "format", "parsed", "non_missing")


def csv_infer_schema(spark: SparkSession, base: str) -> DataFrame:
    """The type a numeric/boolean-inferring CSV reader would give each text column.

    One aggregation counts, per column, the non-null values and those that
    are not integers, not decimals and not booleans; the type follows from
    which counts are zero.  Dates are never inferred.
    """
    df = nullify_tokens(outcome_rows(spark, base).select(*EXPORT_COLUMNS))
    wide = df.agg(*[count.alias(f"{kind}_{c}") for c in EXPORT_COLUMNS for kind, count in count_shapes(F.col(c)).items()])
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(shape_type(lambda kind, c=c: F.col(f"{kind}_{c}")), F.lit("double")).alias("inferred_type"),
            F.col(f"values_{c}").alias("non_null"),
        )
        for c in EXPORT_COLUMNS
    ]
    return wide.select(F.inline(F.array(*cells)))


def export_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per received export file: records, copies, time range, rows to drop or fill."""
    df = outcome_rows(spark, base).select(
        "file_id",
        "line_no",
        try_parse_timestamp(null_if_token("datetime")).alias("t"),
        (is_missing(TYPE) | (F.col(TYPE) == UNKNOWN)).alias("unknown_type"),
        is_missing(SUBTYPE).alias("missing_subtype"),
    )
    per_file = df.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("line_no").alias("distinct_records"),
        F.min("t").alias("first_outcome"),
        F.max("t").alias("last_outcome"),
        F.count(F.when(F.col("unknown_type"), 1)).alias("unknown_types"),
        F.count(F.when(F.col("missing_subtype"), 1)).alias("missing_subtypes"),
    )
    files = export_files(spark, base).select("file_id", "file_uri", "received_at")
    return files.join(per_file, "file_id", "inner").select(
        "file_id", "file_uri", "received_at", "records", "distinct_records",
        "first_outcome", "last_outcome", "unknown_types", "missing_subtypes",
    )


VALUE_COUNTS_SQL = f"""
WITH n AS ({NULLED_OUTCOMES})
SELECT outcome_type, count(*) AS row_count,
  row_number() OVER (ORDER BY count(*) DESC, outcome_type) AS position
FROM n WHERE outcome_type IS NOT NULL GROUP BY 1
"""

TYPE_SUBTYPE_COUNTS_SQL = f"""
WITH n AS ({NULLED_OUTCOMES})
SELECT outcome_type, outcome_subtype, count(*) AS row_count FROM n GROUP BY 1, 2
"""

GROUP_MODES_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
c AS (SELECT outcome_type, outcome_subtype, count(*) AS k FROM n
      WHERE outcome_type IS NOT NULL AND outcome_subtype IS NOT NULL GROUP BY 1, 2)
SELECT outcome_type, outcome_subtype, k AS subtype_count FROM c
QUALIFY k = max(k) OVER (PARTITION BY outcome_type)
"""

GROUP_MODE_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
modes AS (
  SELECT outcome_type, outcome_subtype AS mode, count(*) AS mode_count FROM n
  WHERE outcome_type IS NOT NULL AND outcome_subtype IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY outcome_type ORDER BY count(*) DESC, outcome_subtype) = 1
),
rows AS (SELECT outcome_type, count(*) AS type_rows FROM n GROUP BY 1)
SELECT outcome_type, mode, mode_count, type_rows FROM modes JOIN rows USING (outcome_type)
"""

GROUPS_WITHOUT_MODE_SQL = f"""
WITH n AS ({NULLED_OUTCOMES})
SELECT coalesce(outcome_type, 'Unknown') AS outcome_type, count(*) AS type_rows FROM n
WHERE coalesce(outcome_type, 'Unknown') <> 'Unknown'
GROUP BY 1 HAVING count(outcome_subtype) = 0
"""

SUBTYPE_MODE_BY_TYPE_AND_ANIMAL_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
modes AS (
  SELECT outcome_type, animal_type, outcome_subtype AS mode, count(*) AS mode_count FROM n
  WHERE outcome_type IS NOT NULL AND outcome_subtype IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY outcome_type, animal_type ORDER BY count(*) DESC, outcome_subtype) = 1
),
g AS (SELECT outcome_type, animal_type, count(*) AS group_rows FROM n WHERE outcome_type IS NOT NULL GROUP BY 1, 2)
SELECT m.outcome_type, m.animal_type, mode, mode_count, group_rows
FROM modes m JOIN g ON m.outcome_type = g.outcome_type AND m.animal_type IS NOT DISTINCT FROM g.animal_type
"""

IMPUTATION_REPORT_SQL = f"""
WITH n AS (SELECT * REPLACE (coalesce(outcome_type, 'Unknown') AS outcome_type) FROM ({NULLED_OUTCOMES})),
modes AS ({TYPE_MODES}),
g AS (SELECT outcome_type, count(*) AS type_rows, count(*) - count(outcome_subtype) AS missing_subtypes
      FROM n WHERE outcome_type <> 'Unknown' GROUP BY 1)
SELECT outcome_type, type_rows, missing_subtypes, m AS mode,
  CASE WHEN m IS NOT NULL THEN missing_subtypes ELSE 0 END AS filled_with_mode,
  CASE WHEN m IS NULL THEN missing_subtypes ELSE 0 END AS filled_with_unknown
FROM g LEFT JOIN modes USING (outcome_type)
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS absent, "
    f"count(*) FILTER (WHERE {c} IN ({TOKEN_LIST})) AS token, count(*) AS total_rows FROM outcome_rows"
    for c in EXPORT_COLUMNS
)

ANIMAL_OUTCOME_COUNTS_SQL = f"""
SELECT animal_id, count(DISTINCT (file_id, line_no)) AS outcomes,
  min({DATETIME_SQL.format(c=nulled('datetime'))}) AS first_outcome,
  max({DATETIME_SQL.format(c=nulled('datetime'))}) AS last_outcome
FROM outcome_rows GROUP BY 1
"""

MONTHLY_OUTCOME_COUNTS_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
k AS (SELECT {DATETIME_SQL.format(c='datetime')} AS t, outcome_type, outcome_subtype FROM n
      WHERE coalesce(outcome_type, 'Unknown') <> 'Unknown')
SELECT CAST(year(t) AS INTEGER) AS outcome_year, CAST(month(t) AS INTEGER) AS outcome_month, outcome_type,
  count(*) AS records, count(*) - count(outcome_subtype) AS imputed_subtypes
FROM k GROUP BY 1, 2, 3
"""

NAME_FREQUENCY_SQL = f"""
SELECT coalesce(regexp_replace({nulled('name')}, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name,
  count(*) AS records, count(DISTINCT animal_id) AS animals
FROM outcome_rows GROUP BY 1
"""

TOP_NAMES_SQL = f"""
WITH c AS (
  SELECT coalesce(regexp_replace({nulled('name')}, '[^a-zA-Z0-9]', '', 'g'), 'Unknown') AS name, count(*) AS records
  FROM outcome_rows GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, name) AS INTEGER) AS rank, name, records
FROM c WHERE name NOT IN ('Unknown', '') ORDER BY records DESC, name LIMIT 20
"""

SPLIT_WIDTH_VIOLATIONS_SQL = f"""
SELECT file_id, line_no, month_year AS value, CAST(len(string_split(month_year, ' ')) AS INTEGER) AS tokens
FROM outcome_rows WHERE {nulled('month_year')} IS NOT NULL AND len(string_split(month_year, ' ')) > 2
"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT file_id, line_no, 'datetime' AS column_name, datetime AS value FROM outcome_rows
WHERE {nulled('datetime')} IS NOT NULL AND try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') IS NULL
UNION ALL
SELECT file_id, line_no, 'date_of_birth', date_of_birth FROM outcome_rows
WHERE {nulled('date_of_birth')} IS NOT NULL AND try_strptime(date_of_birth, '%m/%d/%Y') IS NULL
"""

MONTH_YEAR_MISMATCH_SQL = f"""
WITH p AS (
  SELECT file_id, line_no, month_year AS found,
    strftime({DATETIME_SQL.format(c=nulled('datetime'))}, '%b %Y') AS expected
  FROM outcome_rows
)
SELECT file_id, line_no, expected, found FROM p
WHERE expected IS NOT NULL AND found IS DISTINCT FROM expected
"""

EXPORT_FILE_SUMMARY_SQL = f"""
WITH s AS (
  SELECT file_id, count(*) AS records, count(DISTINCT line_no) AS distinct_records,
    min({DATETIME_SQL.format(c=nulled('datetime'))}) AS first_outcome,
    max({DATETIME_SQL.format(c=nulled('datetime'))}) AS last_outcome,
    count(*) FILTER (WHERE {nulled('outcome_type')} IS NULL OR outcome_type = 'Unknown') AS unknown_types,
    count(*) FILTER (WHERE {nulled('outcome_subtype')} IS NULL) AS missing_subtypes
  FROM outcome_rows GROUP BY 1
)
SELECT f.file_id, f.file_uri, f.received_at, records, distinct_records, first_outcome, last_outcome,
  unknown_types, missing_subtypes
FROM export_files f JOIN s USING (file_id)
"""

_DT_SHAPE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)"
_D_SHAPE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

# (column, format, candidate index, DuckDB test that the value parses).
_FORMAT_TESTS = (
    ("datetime", "M/d/yyyy h:mm:ss a", 0,
     f"regexp_full_match(datetime, '{_DT_SHAPE}') AND try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL"),
    ("datetime", "d/M/yyyy h:mm:ss a", 1,
     f"regexp_full_match(datetime, '{_DT_SHAPE}') AND try_strptime(datetime, '%d/%m/%Y %I:%M:%S %p') IS NOT NULL"),
    ("datetime", "yyyy-MM-dd HH:mm:ss", 2,
     "regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
     "AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL"),
    ("date_of_birth", "M/d/yyyy", 0,
     f"regexp_full_match(date_of_birth, '{_D_SHAPE}') AND try_strptime(date_of_birth, '%m/%d/%Y') IS NOT NULL"),
    ("date_of_birth", "d/M/yyyy", 1,
     f"regexp_full_match(date_of_birth, '{_D_SHAPE}') AND try_strptime(date_of_birth, '%d/%m/%Y') IS NOT NULL"),
    ("date_of_birth", "yyyy-MM-dd", 2,
     "regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
     "AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL"),
)


def _format_scores_sql(keys: str) -> str:
    select_keys = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    return " UNION ALL ".join(
        f"SELECT {select_keys}'{col}' AS column_name, '{fmt}' AS format, {i} AS candidate, "
        f"count(*) FILTER (WHERE {test}) AS parsed, count({col}) AS non_missing FROM n{group}"
        for col, fmt, i, test in _FORMAT_TESTS
    )


DETECT_DATETIME_FORMAT_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}), s AS ({_format_scores_sql("")})
SELECT column_name, format, parsed, non_missing,
  row_number() OVER (PARTITION BY column_name ORDER BY parsed DESC, candidate) = 1 AS chosen
FROM s
"""

DETECT_DATETIME_FORMAT_PER_FILE_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}), s AS ({_format_scores_sql("file_id")})
SELECT file_id, column_name, format, parsed, non_missing FROM s
QUALIFY row_number() OVER (PARTITION BY file_id, column_name ORDER BY parsed DESC, candidate) = 1
"""

CSV_INFER_SCHEMA_SQL = f"""
WITH n AS ({NULLED_OUTCOMES})
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  CASE WHEN count({c}) = 0 THEN 'double'
       WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, '[+-]?[0-9]+')
            AND TRY_CAST({c} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c},
            '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)')) = 0 THEN 'double'
       WHEN count(*) FILTER (WHERE {c} IS NOT NULL
            AND {c} NOT IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) = 0 THEN 'boolean'
       ELSE 'string' END AS inferred_type,
  count({c}) AS non_null
FROM n"""
    for c in EXPORT_COLUMNS
)

NAME_CLEANING_AUDIT_SQL = f"""
WITH c AS (
  SELECT name, {nulled('name')} IS NULL AS missing,
    regexp_replace(name, '[^a-zA-Z0-9]', '', 'g') AS cleaned
  FROM outcome_rows
)
SELECT CASE WHEN missing THEN 'missing'
            WHEN cleaned = '' THEN 'emptied'
            WHEN cleaned = name THEN 'unchanged'
            WHEN regexp_matches(regexp_replace(name, '[\\x00-\\x7F]', '', 'g'), '[\\p{{L}}\\p{{Nd}}]') THEN 'non_ascii_lost'
            ELSE 'changed' END AS kind,
  count(*) AS records
FROM c GROUP BY 1
"""


def type_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Outcome-type spellings that differ only in case or edge white space.

    Cleaning compares types exactly, so 'Adoption', 'adoption' and
    'Adoption ' get separate modes and separate rows in every report.  This
    groups the spellings by their trimmed lower-case form and names the most
    frequent one (ties to the lowest code point) as the group's usual
    spelling; only groups with more than one spelling are listed.
    """
    from scrubline.functions import trim_whitespace

    df = _typed(spark, base).filter(F.col(TYPE).isNotNull())
    counts = df.groupBy(TYPE).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "normalized_type", F.lower(trim_whitespace(TYPE))
    )
    groups = counts.groupBy("normalized_type").agg(
        F.min(F.struct((-F.col("row_count")).alias("neg"), F.col(TYPE).alias("v"))).alias("_best"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    groups = groups.filter(F.col("_spellings") > 1).select(
        "normalized_type", F.col("_best.v").alias("usual_spelling")
    )
    return counts.join(groups, "normalized_type").select("normalized_type", TYPE, "row_count", "usual_spelling")


def subtype_fill_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per export file and known type: the file's mode and how many missing subtypes it fills.

    The per-file counterpart of ``imputation_report``, auditing the
    cleaning that takes modes within each file.
    """
    df = _typed(spark, base, "file_id").withColumn(TYPE, F.coalesce(F.col(TYPE), F.lit(UNKNOWN)))
    df = df.filter(F.col(TYPE) != UNKNOWN)
    t = group_mode_table(
        df, ["file_id", TYPE], SUBTYPE, rows_col="type_rows", missing_col="missing_subtypes", keep_without_mode=True
    )
    has_mode = F.col("mode").isNotNull()
    return t.select(
        "file_id",
        TYPE,
        "type_rows",
        "missing_subtypes",
        "mode",
        F.when(has_mode, F.col("missing_subtypes")).otherwise(F.lit(0)).alias("filled_with_mode"),
        F.when(~has_mode, F.col("missing_subtypes")).otherwise(F.lit(0)).alias("filled_with_unknown"),
    )


# The Unicode white space removed by functions.text.trim_whitespace, as DuckDB
# chr() calls: tab to CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WHITESPACE_SQL = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) " \
    "|| ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) " \
    "|| chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) " \
    "|| chr(8239) || chr(8287) || chr(12288)"

TYPE_SPELLING_VARIANTS_SQL = f"""
WITH n AS ({NULLED_OUTCOMES}),
c AS (
  SELECT outcome_type, count(*) AS row_count, lower(trim(outcome_type, {_WHITESPACE_SQL})) AS normalized_type
  FROM n WHERE outcome_type IS NOT NULL GROUP BY 1
),
g AS (
  SELECT normalized_type, outcome_type AS usual_spelling FROM c
  QUALIFY row_number() OVER (PARTITION BY normalized_type ORDER BY row_count DESC, outcome_type) = 1
     AND count(*) OVER (PARTITION BY normalized_type) > 1
)
SELECT normalized_type, outcome_type, row_count, usual_spelling FROM c JOIN g USING (normalized_type)
"""

SUBTYPE_FILL_BY_FILE_SQL = f"""
WITH n AS (SELECT * REPLACE (coalesce(outcome_type, 'Unknown') AS outcome_type) FROM ({NULLED_OUTCOMES})),
modes AS (
  SELECT file_id, outcome_type, outcome_subtype AS m FROM n WHERE outcome_subtype IS NOT NULL
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY file_id, outcome_type ORDER BY count(*) DESC, outcome_subtype) = 1
),
g AS (SELECT file_id, outcome_type, count(*) AS type_rows, count(*) - count(outcome_subtype) AS missing_subtypes
      FROM n WHERE outcome_type <> 'Unknown' GROUP BY 1, 2)
SELECT file_id, outcome_type, type_rows, missing_subtypes, m AS mode,
  CASE WHEN m IS NOT NULL THEN missing_subtypes ELSE 0 END AS filled_with_mode,
  CASE WHEN m IS NULL THEN missing_subtypes ELSE 0 END AS filled_with_unknown
FROM g LEFT JOIN modes USING (file_id, outcome_type)
"""


def duplicate_record_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive re-delivered records per export file.

    A record is re-delivered when its (file_id, line_no) occurs more than
    once.  Consecutive re-delivered line numbers form a run (gaps and
    islands): numbering the re-delivered lines of each file in order, a run
    is where ``line_no - number`` stays constant.  The numbering is the
    blocked, distributed one, so a file with many copies is not sorted in
    one task.  One row per run: its first and last line, its length in
    lines and the extra copies it holds.
    """
    from scrubline.operators.numbering import dense_number

    keys = outcome_rows(spark, base).groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    repeated = keys.filter(F.col("copies") > 1)
    numbered = dense_number(
        repeated, ["file_id", "line_no"], [F.col("file_id"), F.floor(F.col("line_no") / 65536)], "_k", unique=True
    )
    first = numbered.groupBy("file_id").agg(F.min("_k").alias("_k0"))
    islands = numbered.join(first, "file_id").withColumn("_island", F.col("line_no") - (F.col("_k") - F.col("_k0")))
    return islands.groupBy("file_id", "_island").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
    ).drop("_island")


DUPLICATE_RECORD_RUNS_SQL = """
WITH k AS (SELECT file_id, line_no, count(*) AS copies FROM outcome_rows GROUP BY 1, 2 HAVING count(*) > 1),
i AS (SELECT *, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS island FROM k)
SELECT file_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS lines,
  sum(copies - 1) AS extra_copies
FROM i GROUP BY file_id, island
"""


def subtype_drift_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per known type and outcome year: that year's subtype mode and its share.

    The cleaning job fills every year from one mode per type; this shows
    whether recording practice changed over the years.  ``share`` is the
    mode's rows over the year's rows of the type with a subtype; years whose
    rows all lack a subtype are left out.  Rows with a missing or
    unparseable outcome time are left out.
    """
    df = outcome_rows(spark, base).select(
        null_if_token(TYPE).alias(TYPE),
        null_if_token(SUBTYPE).alias(SUBTYPE),
        F.year(try_parse_timestamp(null_if_token("datetime"))).alias("outcome_year"),
    )
    df = df.filter(F.col(TYPE).isNotNull() & (F.col(TYPE) != UNKNOWN) & F.col("outcome_year").isNotNull())
    modes = group_mode_table(
        df, [TYPE, "outcome_year"], SUBTYPE, rows_col="year_rows", missing_col="_missing"
    )
    labelled = F.col("year_rows") - F.col("_missing")
    return modes.select(
        TYPE, "outcome_year", "mode", "mode_count", labelled.alias("labelled_rows"),
        (F.col("mode_count") / labelled).alias("share"),
    )


SUBTYPE_DRIFT_BY_YEAR_SQL = f"""
WITH n AS (
  SELECT outcome_type, outcome_subtype, CAST(year(try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS outcome_year
  FROM ({NULLED_OUTCOMES})
),
k AS (SELECT * FROM n WHERE outcome_type IS NOT NULL AND outcome_type <> 'Unknown' AND outcome_year IS NOT NULL),
m AS (
  SELECT outcome_type, outcome_year, outcome_subtype AS mode, count(*) AS mode_count FROM k
  WHERE outcome_subtype IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY outcome_type, outcome_year ORDER BY count(*) DESC, outcome_subtype) = 1
),
l AS (SELECT outcome_type, outcome_year, count(outcome_subtype) AS labelled_rows FROM k GROUP BY 1, 2)
SELECT outcome_type, outcome_year, mode, mode_count, labelled_rows, mode_count / labelled_rows AS share
FROM m JOIN l USING (outcome_type, outcome_year)
"""
