"""A data set of published CSV files that later runs bring up to date.

The store is a folder with one version per run (see ``versions``).  A version
is a table of all published files: path, size, modification time, checksum,
and the version that holds the file's records or the reason that it has none.
Beside it, in ``_records``, lie the records of the files fetched in that run.

A run first lists the files, which reads none of them.  It fetches those that
are new or whose size or time has changed, and keeps the records it has where
the bytes turn out to be the same.  Files no longer published drop out.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.session import materialize
from scrubline.sources.headed_csv import read_file_lines, read_records
from scrubline.sources.versions import current_version, next_version

FILE_COLUMNS = "path string, length long, modified timestamp, sha256 string, records_in string, reason string"


def _name(version: str) -> str:
    return version.rsplit("/", 1)[1]


def _published(spark: SparkSession, source: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)


def known_files(spark: SparkSession, store: str) -> DataFrame:
    """The files of the store's current version, with ``FILE_COLUMNS``; none before the first run."""
    try:
        return spark.read.parquet(current_version(spark, store))
    except FileNotFoundError:
        return spark.createDataFrame([], FILE_COLUMNS)


def refresh(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Bring ``store`` up to date with the files under ``source``; returns the files fetched in this run.

    Compression goes by a file name's ending, columns by its header.  A file
    that can't be read whole has a ``reason`` and no records, even if an
    earlier version of it had some.
    """
    version = next_version(spark, store)
    known = known_files(spark, store)
    listed = materialize(_published(spark, source).select("path", "length", F.col("modificationTime").alias("modified")))
    unchanged = listed.join(known, ["path", "length", "modified"]).select(*known.columns)
    # Spark's reader takes paths from the driver, which holds every file's path while it lists them.
    changed = [row.path for row in listed.join(unchanged, "path", "left_anti").select("path").collect()]
    if changed:
        literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in changed]
        content = _published(spark, literal).withColumn("file_id", F.xxhash64("path"))
        sums = content.select(
            "file_id", "path", "length", F.col("modificationTime").alias("modified"), F.sha2("content", 256).alias("sha256")
        )
        sums = materialize(sums)
        # Bytes that were only written anew keep their records.
        same = materialize(sums.join(known.select("path", "sha256", "records_in", "reason"), ["path", "sha256"]))
        new = content.join(same, "file_id", "left_anti").select("file_id", F.col("path").alias("file_name"), "content")
        records, _, faults = read_records(*read_file_lines(new))
        records.write.parquet(f"{version}/_records")
        fresh = sums.join(same, "file_id", "left_anti").join(faults, "file_id", "left")
        in_this = F.when(F.col("reason").isNull(), F.lit(_name(version)))
        fetched = materialize(fresh.withColumn("records_in", in_this).select(*known.columns))
        unchanged = unchanged.union(same.select(*known.columns)).union(fetched)
    else:
        fetched = known.limit(0)
    # The version is complete, and current, once this table is.
    unchanged.write.mode("append").parquet(version)
    return fetched


def read_mirror(spark: SparkSession, store: str) -> DataFrame:
    """All current records: ``path``, ``record_no``, ``values`` in header order, and ``run``, that fetched them."""
    files = known_files(spark, store).filter("records_in is not null")
    files = files.select("path", F.xxhash64("path").alias("file_id"), "records_in")
    held = [row.records_in for row in files.select("records_in").distinct().collect()]
    if not held:
        return spark.createDataFrame([], "path string, record_no long, values array<string>, run int")
    records = spark.read.parquet(*[f"{store.rstrip('/')}/{version}/_records" for version in held])
    records_in = F.regexp_extract(F.col("_metadata.file_path"), r"/(version-[^/]+)/_records/", 1)
    run = F.split("records_in", "-")[1].cast("int")
    # One row per file; adaptive execution broadcasts it on its measured size.
    return (
        records.select("*", records_in.alias("records_in"))
        .join(files, ["file_id", "records_in"])
        .select("path", "record_no", "values", run.alias("run"))
    )
