"""Questions about single animals: stays that followed an adoption, ages, and last known details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions import is_missing, null_if_token, parse_date, parse_timestamp, strip_non_alnum
from scrubline.jobs.sql import DATE_SQL, DATETIME_SQL, nulled
from scrubline.sources.tables import outcome_rows, paper_rows

# The id that stands for many animals without one of their own.
PLACEHOLDER_ID = "A000000"

AGE_PATTERN = r"^([0-9]{1,9}) (years?|months?|weeks?|days?)\z"
DAYS_PER_UNIT = {"year": 365, "month": 30, "week": 7, "day": 1}


def returns_after_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Adoptions whose animal later left the shelter again: the next outcome and the days between."""
    records = outcome_rows(spark, base).filter(F.col("animal_id") != PLACEHOLDER_ID)
    records = records.select(
        "animal_id", parse_timestamp("datetime").alias("at"), "file_id", "line_no", "outcome_type"
    ).filter("at is not null")
    record = F.struct("file_id", "line_no", "outcome_type")
    adoption = F.when(F.col("outcome_type") == "Adoption", F.struct("file_id", "line_no"))
    # All records of an animal are few once the placeholder is gone, so one
    # shuffle by animal serves both steps. The set drops re-delivered copies.
    moments = records.repartition("animal_id").groupBy("animal_id", "at").agg(
        F.min(record).alias("first"), F.collect_set(adoption).alias("adoptions")
    )
    later = Window.partitionBy("animal_id").orderBy("at")
    followed = moments.select(
        "animal_id", "adoptions", F.col("at").alias("adopted_at"),
        F.lead("at").over(later).alias("next_at"), F.lead("first").over(later).alias("next"),
    ).filter("next_at is not null")
    return followed.select("*", F.inline("adoptions")).select(
        "file_id",
        "line_no",
        "animal_id",
        "adopted_at",
        "next_at",
        F.coalesce(null_if_token(F.col("next.outcome_type")), F.lit("Unknown")).alias("next_type"),
        F.datediff("next_at", "adopted_at").alias("days"),
    )


def age_in_days(spark: SparkSession, base: str) -> DataFrame:
    """The age text of every record in days, texts that are no age, and the days since birth."""
    columns = ["file_id", "line_no", "age_upon_outcome", "datetime", "date_of_birth"]
    rows = outcome_rows(spark, base).select(*columns).unionByName(paper_rows(spark, base).select(*columns))
    age = F.col("age_upon_outcome")
    unit = F.regexp_extract(age, AGE_PATTERN, 2)
    days = F.coalesce(*[F.when(unit.startswith(name), F.lit(n)) for name, n in DAYS_PER_UNIT.items()])
    rows = rows.withColumn("age_days", F.regexp_extract(age, AGE_PATTERN, 1).try_cast("long") * days)
    return rows.select(
        "file_id",
        "line_no",
        "age_days",
        F.when(F.col("age_days").isNull() & ~is_missing(age), age).alias("unparsed"),
        F.datediff(parse_timestamp("datetime"), parse_date("date_of_birth")).cast("long").alias("days_since_birth"),
    )


def animal_register(spark: SparkSession, base: str) -> DataFrame:
    """One row per animal: each detail as last recorded in any export or paper form.

    Records that lack a detail are passed over for it, so a row can combine
    several.  The placeholder id stands for no single animal and is left out.
    """
    details = ["name", "date_of_birth", "animal_type", "sex_upon_outcome", "breed", "color"]
    columns = ["animal_id", "datetime", "file_id", "line_no", *details]
    rows = outcome_rows(spark, base).select(*columns).unionByName(paper_rows(spark, base).select(*columns))
    rows = rows.filter(F.col("animal_id") != PLACEHOLDER_ID).withColumn("at", parse_timestamp("datetime"))

    def last_known(column: str) -> Column:
        # Nulls sort first, so records without a time count as the oldest.
        known = F.struct("at", "file_id", "line_no", F.col(column).alias("value"))
        return F.max(F.when(~is_missing(column), known))["value"].alias(column)

    register = rows.groupBy("animal_id").agg(F.max("at").alias("last_outcome_at"), *[last_known(c) for c in details])
    return register.withColumns({"name": strip_non_alnum("name"), "date_of_birth": parse_date("date_of_birth")})


RETURNS_AFTER_ADOPTION_SQL = f"""
WITH r AS (
  SELECT DISTINCT file_id, line_no, animal_id, outcome_type, {DATETIME_SQL.format(c=nulled('datetime'))} AS t
  FROM outcome_rows WHERE animal_id <> 'A000000'
),
pairs AS (
  SELECT a.file_id, a.line_no, a.animal_id, a.t AS adopted_at, b.t AS next_at,
    coalesce({nulled('b.outcome_type')}, 'Unknown') AS next_type,
    row_number() OVER (PARTITION BY a.file_id, a.line_no ORDER BY b.t, b.file_id, b.line_no) AS place
  FROM r a JOIN r b ON a.animal_id = b.animal_id AND b.t > a.t
  WHERE a.outcome_type = 'Adoption'
)
SELECT file_id, line_no, animal_id, adopted_at, next_at, next_type,
  date_diff('day', adopted_at::DATE, next_at::DATE) AS days
FROM pairs WHERE place = 1
"""

AGE_IN_DAYS_SQL = f"""
WITH r AS (
  SELECT file_id, line_no, age_upon_outcome AS age, datetime, date_of_birth FROM outcome_rows
  UNION ALL
  SELECT file_id, line_no, age_upon_outcome, datetime, date_of_birth FROM paper_rows
),
d AS (
  SELECT *, CASE WHEN regexp_full_match(age, '[0-9]{{1,9}} (year|month|week|day)s?')
    THEN split_part(age, ' ', 1)::BIGINT * CASE left(split_part(age, ' ', 2), 1)
      WHEN 'y' THEN 365 WHEN 'm' THEN 30 WHEN 'w' THEN 7 ELSE 1 END END AS age_days
  FROM r
)
SELECT file_id, line_no, age_days,
  CASE WHEN age_days IS NULL THEN {nulled('age')} END AS unparsed,
  date_diff('day', {DATE_SQL.format(c=nulled('date_of_birth'))}::DATE, {DATETIME_SQL.format(c=nulled('datetime'))}::DATE)
    AS days_since_birth
FROM d
"""

ANIMAL_REGISTER_SQL = f"""
WITH r AS (
  SELECT animal_id, datetime, file_id, line_no, name, date_of_birth, animal_type, sex_upon_outcome, breed, color
  FROM outcome_rows
  UNION ALL
  SELECT animal_id, datetime, file_id, line_no, name, date_of_birth, animal_type, sex_upon_outcome, breed, color
  FROM paper_rows
),
n AS (
  SELECT animal_id, {DATETIME_SQL.format(c=nulled('datetime'))} AS t, file_id, line_no, {nulled('name')} AS name,
    {nulled('date_of_birth')} AS date_of_birth, {nulled('animal_type')} AS animal_type,
    {nulled('sex_upon_outcome')} AS sex_upon_outcome, {nulled('breed')} AS breed, {nulled('color')} AS color
  FROM r WHERE animal_id <> 'A000000'
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY t NULLS FIRST, file_id, line_no) AS place FROM n
)
SELECT animal_id, max(t) AS last_outcome_at,
  regexp_replace(arg_max(name, place) FILTER (WHERE name IS NOT NULL), '[^a-zA-Z0-9]', '', 'g') AS name,
  {DATE_SQL.format(c='arg_max(date_of_birth, place) FILTER (WHERE date_of_birth IS NOT NULL)')} AS date_of_birth,
  arg_max(animal_type, place) FILTER (WHERE animal_type IS NOT NULL) AS animal_type,
  arg_max(sex_upon_outcome, place) FILTER (WHERE sex_upon_outcome IS NOT NULL) AS sex_upon_outcome,
  arg_max(breed, place) FILTER (WHERE breed IS NOT NULL) AS breed,
  arg_max(color, place) FILTER (WHERE color IS NOT NULL) AS color
FROM o GROUP BY animal_id
"""
