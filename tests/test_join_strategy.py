"""The mode join leaves the choice between broadcast and shuffle to Spark, with the same result."""

import pytest
from pyspark.sql import functions as F

from scrubline.plans.cleaning import clean_categories, clean_records, clean_records_as_described, fill_from_type_mode
from scrubline.sources.tables import EXPORT_COLUMNS


def skewed(spark):
    # Made-up rows: one hot type holding most rows, plus a long tail of types.
    hot = spark.range(20000).select(F.lit("Hot").alias("outcome_type"),
                                    F.when(F.col("id") % 3 == 0, "p").when(F.col("id") % 3 == 1, None).otherwise("q").alias("outcome_subtype"))
    tail = spark.range(500).select(F.concat(F.lit("T"), (F.col("id") % 50).cast("string")).alias("outcome_type"),
                                   F.when(F.col("id") % 2 == 0, "s").alias("outcome_subtype"))
    return hot.unionByName(tail).withColumn("row", F.monotonically_increasing_id())


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_when_small_and_shuffle_beyond(spark):
    df = skewed(spark).cache()
    small = fill_from_type_mode(df)
    broadcast_rows = sorted(tuple(r) for r in small.collect())
    assert "BroadcastHashJoin" in plan_of(small)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = fill_from_type_mode(df)
        shuffled_rows = sorted(tuple(r) for r in large.collect())
        assert "BroadcastHashJoin" not in plan_of(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert shuffled_rows == broadcast_rows
    hot = [r for r in shuffled_rows if r[0] == "Hot"]
    assert {r[1] for r in hot} == {"p", "q"} and len(hot) == 20000
    df.unpersist()



def test_small_mode_table_is_broadcast_however_large_its_source(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        # The plan before it runs: no record is shuffled by its type.
        assert "BroadcastHashJoin" in plan_of(fill_from_type_mode(skewed(spark)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


CLEANINGS = {
    "clean_categories": clean_categories,
    "clean_records_as_described": clean_records_as_described,
    "clean_records_target_scope": lambda df: clean_records(df, fill_scope="target"),
}


@pytest.mark.parametrize("name", CLEANINGS)
def test_cleaning_shuffles_no_records_by_type(spark, name):
    others = {c: F.lit(None).cast("string") for c in EXPORT_COLUMNS if not c.startswith("outcome_")}
    records = skewed(spark).withColumns(others)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        assert "BroadcastHashJoin" in plan_of(CLEANINGS[name](records))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
