"""Per-batch versioned tables for ``foreachBatch`` streams.

A micro-batch writes its output under ``<path>/batch_id=<id>`` with
overwrite.  When a batch is replayed after a failure it rewrites the same
folder with the same content, so the sink holds every batch exactly once.
Small running state (a watermark, open counts) is kept the same way: the
state after batch N is written as version N and batch N reads version N-1,
so replays see the state they saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COL = "batch_id"


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a complete version under ``path`` (a listing, no data read)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COL}="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _empty(spark: SparkSession, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame([], schema_ddl)


def read_versions(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All complete versions written under ``path``, with their ``batch_id``; empty when none."""
    if not _versions(spark, path):
        return spark.createDataFrame([], f"{schema_ddl}, {BATCH_COL} bigint")
    return spark.read.parquet(path)


def read_before(spark: SparkSession, path: str, schema_ddl: str, batch_id: int) -> DataFrame:
    """The latest version written by a batch before ``batch_id`` (empty before the first).

    Only that one version is read, so the cost per batch does not grow with
    the number of batches the stream has run.
    """
    earlier = [v for v in _versions(spark, path) if v < batch_id]
    if not earlier:
        return _empty(spark, schema_ddl)
    return spark.read.schema(schema_ddl).parquet(f"{path.rstrip('/')}/{BATCH_COL}={earlier[-1]}")


def read_latest(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    return read_before(spark, path, schema_ddl, 1 << 62)
