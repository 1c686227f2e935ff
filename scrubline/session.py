"""Where jobs keep derived tables between their steps."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for derived tables, set up for this session.

    A cluster names it in ``spark.checkpoint.dir``. Only a session that runs
    inside one process (``local[...]``) may leave it out and gets a temporary
    folder; anywhere else executors could not see each other's files, so a
    missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "spark.checkpoint.dir is not set: it must name a folder that the driver and "
                "all executors share"
            )
        configured = tempfile.mkdtemp(prefix="scrubline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    For derived tables that are read more than once, or whose lineage should
    end here. The rows outlive lost executors. Spark deletes the files when
    nothing refers to the table any more, if the session was started with
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_sized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in files, so that Spark knows its real size.

    For small tables made from large ones that are joined to many rows. Spark
    takes :func:`materialize`'s result to be as large as it estimated before,
    and then shuffles all rows by the join's key instead of sending the small
    table to them.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
