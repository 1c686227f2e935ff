"""Approximate reports that keep memory bounded per group (see ``operators.sketches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import null_if_token, parse_timestamp
from scrubline.jobs.sql import TOKEN_LIST
from scrubline.operators.sketches import distinct_estimate, top_items
from scrubline.sources.tables import outcome_rows

TYPE, SUBTYPE = "outcome_type", "outcome_subtype"

# Subtypes reported as heavy hitters: estimated share at least this.  The
# sketch error (under 0.1%) keeps every subtype of true share 5% above it
# and every subtype under 4% below it.
HEAVY_SHARE = 0.045


def _typed(spark: SparkSession, base: str) -> DataFrame:
    df = outcome_rows(spark, base)
    return df.select(null_if_token(TYPE).alias(TYPE), null_if_token(SUBTYPE).alias(SUBTYPE)).filter(
        F.col(TYPE).isNotNull()
    )


def approx_distinct_animals(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct animals per (type, outcome year)."""
    df = outcome_rows(spark, base).select(
        null_if_token(TYPE).alias(TYPE),
        F.year(parse_timestamp("datetime")).alias("outcome_year"),
        "animal_id",
    )
    df = df.filter(F.col(TYPE).isNotNull() & F.col("outcome_year").isNotNull())
    return df.groupBy(TYPE, "outcome_year").agg(distinct_estimate("animal_id").alias("animals_estimate"))


def approx_group_mode(spark: SparkSession, base: str) -> DataFrame:
    """A near-most-common subtype per type from one bounded-memory pass."""
    top = top_items(_typed(spark, base), [TYPE], SUBTYPE, k=1)
    return top.select(
        TYPE,
        F.col("_top")[0]["item"].alias("mode_estimate"),
        F.col("_top")[0]["count"].cast("bigint").alias("count_estimate"),
        F.col("_rows").alias("subtype_rows"),
    )


def approx_subtype_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Subtypes making up at least 5% of their type's non-missing subtypes, with shares."""
    # At most 1 / HEAVY_SHARE items can pass the cut, so k = 32 keeps them all.
    top = top_items(_typed(spark, base), [TYPE], SUBTYPE, k=32)
    items = top.select(TYPE, "_rows", F.explode("_top").alias("_it"))
    shares = items.select(
        TYPE,
        F.col("_it.item").alias(SUBTYPE),
        (F.col("_it.count") / F.col("_rows")).alias("share_estimate"),
    )
    return shares.filter(F.col("share_estimate") >= HEAVY_SHARE)


# Exact distinct animals per (type, year), the quantity the estimate approximates.
APPROX_DISTINCT_ANIMALS_EXACT_SQL = """
SELECT outcome_type, outcome_year, count(DISTINCT animal_id) AS animals
FROM (SELECT CASE WHEN outcome_type IN ({tokens}) THEN NULL ELSE outcome_type END AS outcome_type,
             year(try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p')) AS outcome_year, animal_id FROM outcome_rows)
WHERE outcome_type IS NOT NULL AND outcome_year IS NOT NULL GROUP BY 1, 2
""".format(tokens=TOKEN_LIST)
