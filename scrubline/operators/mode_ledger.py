"""Most common values per group that stay right when files are withdrawn or sent again.

A ledger is a folder of numbered batches.  A batch holds signed counts of
(group, value) pairs per file: what its files hold now, less what the ledger
had for them before.  Sums over all batches are therefore the counts of the
rows that hold, and a correction reads the new version of its own files and
their old counts, never the rows of other files.

A batch counts once Spark has finished writing it.  One that is committed
again changes nothing, and a batch only looks at those before it, so two runs
of the same batch can't cancel each other out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.versions import complete_batches


def commit(spark: SparkSession, ledger: str, batch: int, rows: DataFrame, withdrawn: DataFrame | None = None) -> bool:
    """Count ``rows`` (``file_id``, ``group``, ``value``) as all that their files hold from now on.

    The files in ``withdrawn`` (``file_id``) hold nothing any more, unless they
    are in ``rows`` too.  Returns False, and does nothing, if the batch is
    complete already; a new batch must have a higher number than all others.
    """
    done = complete_batches(spark, ledger)
    if batch in done:
        return False
    if done and batch < max(done):
        raise ValueError(f"batch {batch} comes after batch {max(done)} was committed")
    keys = ["file_id", "group", "value"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    if done:
        touched = rows.select("file_id")
        if withdrawn is not None:
            touched = touched.union(withdrawn.select("file_id"))
        before = spark.read.parquet(*done.values()).join(touched.distinct(), "file_id", "left_semi")
        counts = counts.union(before.select(*keys, -F.col("n"))).groupBy(*keys).agg(F.sum("n").alias("n")).filter("n != 0")
    counts.write.parquet(f"{ledger}/batch-{batch:010d}-{uuid.uuid4().hex[:8]}")
    return True


def current_modes(spark: SparkSession, ledger: str) -> DataFrame:
    """Each group's most frequent non-null value, ties to the lowest, with ``mode_count`` and ``group_rows``.

    Null groups and groups without any value are left out.
    """
    done = complete_batches(spark, ledger)
    if not done:
        return spark.createDataFrame([], "group string, mode string, mode_count long, group_rows long")
    pairs = spark.read.parquet(*done.values()).filter("group is not null").groupBy("group", "value").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))
    modes = pairs.filter("n > 0").groupBy("group").agg(best.alias("best"), F.sum("n").alias("group_rows"))
    return modes.filter("best is not null").select(
        "group", F.col("best.value").alias("mode"), (-F.col("best.less")).alias("mode_count"), "group_rows"
    )
