"""Learned subtype imputation over ``outcome_rows`` (see ``operators.learned``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import nullify_tokens
from scrubline.operators.learned import SUBTYPE, TYPE, age_unit, fit_predict
from scrubline.plans.cleaning import UNKNOWN
from scrubline.sources.tables import outcome_rows

FEATURES = ("animal_type", "sex_upon_outcome", "age_upon_outcome")


def learned_subtype_imputation(spark: SparkSession, base: str, eval_modulus: int = 5) -> DataFrame:
    """Predicted subtypes for records missing one, and for held-out evaluation records.

    Evaluation records are labelled records of files with ``file_id %
    eval_modulus == 0``; they never train the model.  ``is_eval`` marks them.
    """
    df = nullify_tokens(outcome_rows(spark, base).select("file_id", "line_no", TYPE, SUBTYPE, *FEATURES))
    df = df.withColumn("age_unit", age_unit("age_upon_outcome"))
    eligible = df.filter(F.col(TYPE).isNotNull() & (F.col(TYPE) != UNKNOWN))
    labelled = F.col(SUBTYPE).isNotNull()
    in_eval = F.pmod(F.col("file_id"), F.lit(eval_modulus)) == 0
    train = eligible.filter(labelled & ~in_eval).withColumn("_key", F.xxhash64("file_id", "line_no"))
    targets = eligible.filter(~labelled | in_eval).withColumn("is_eval", labelled)
    scored = fit_predict(train, targets)
    return scored.select(
        "file_id", "line_no", TYPE, "is_eval",
        F.coalesce(F.col("predicted_subtype"), F.lit(UNKNOWN)).alias("predicted_subtype"),
    )
