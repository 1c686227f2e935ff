"""The whole job on CSV files of any compression, columns and date format: sample, clean, write.

Every file is a run of its own and gets an output of its own, with its own
columns. The outputs of all files, and the list of those that failed, make up
one version of the target folder, which replaces the previous one when it is
complete::

    target/version-0000000001-.../file_id=7/part=00000000/part-....txt
    target/version-0000000001-.../_failed/part-....parquet
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.jobs.delivered import MAIN_NAMES, clean_files
from scrubline.operators.numbering import dense_number
from scrubline.operators.sampling import DEFAULT_FRACTION, DEFAULT_SEED
from scrubline.plans.cleaning import TYPE
from scrubline.session import materialize, scratch_path
from scrubline.sources import csv_files
from scrubline.sources.tables import delivered_files
from scrubline.sources.versions import next_version

# Widest stretch of a file's record numbers that one task orders.
RECORD_BLOCK = 1 << 16


def read_folder(spark: SparkSession, source: str) -> DataFrame:
    """The files under ``source`` as ``file_id``, a hash of the path, ``file_name`` and ``content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return files.select(F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def place_rows(cleaned: DataFrame) -> DataFrame:
    """Give each file's rows a ``position`` from 0: the largest type first, equally large ones by name."""
    sizes = materialize(cleaned.groupBy("file_id", TYPE).agg((-F.count(F.lit(1))).alias("_size")))
    order = ["file_id", "_size", TYPE, "record_no"]
    blocks = [F.col(c) for c in order[:-1]] + [F.floor(F.col("record_no") / RECORD_BLOCK)]
    placed = dense_number(cleaned.join(sizes, ["file_id", TYPE]), order, blocks, "_place", unique=True)
    starts = placed.groupBy("file_id").agg(F.min("_place").alias("_start"))
    return placed.join(starts, "file_id").withColumn("position", F.col("_place") - F.col("_start")).drop("_place", "_start", "_size")


def csv_line(fields: Column) -> Column:
    """An array of texts as a CSV record; only fields that need it are quoted."""
    quoted = lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))
    shown = lambda f: F.when(f.rlike(r'[",\r\n]|^\s|\s\z'), quoted(f)).otherwise(F.coalesce(f, F.lit("")))
    return F.array_join(F.transform(fields, shown), ",")


def write_each_file(rows: DataFrame, headers: DataFrame, failed: DataFrame, target: str) -> str:
    """Write a CSV output per file, in order of ``position``, as a new version of ``target``; returns its folder.

    Each output has the file's own columns in their order, but Month and Year
    at the end in place of MonthYear, behind an unnamed column of record numbers.
    """
    version = next_version(rows.sparkSession, target)
    failed.write.parquet(f"{version}/_failed")

    month_year = MAIN_NAMES["month_year"]
    kept = {c: name for c, name in MAIN_NAMES.items() if c != "month_year"}
    is_other = lambda name: ~name.isin(*MAIN_NAMES.values())
    header = F.transform("header", lambda name: F.coalesce(name, F.lit("")))
    # Where each column's value lies: first the main columns, then the others in their order.
    place = lambda name, i: F.when(
        is_other(name), F.size(F.filter(F.slice("header", F.lit(1), i), is_other)) + len(kept)
    ).otherwise(F.array_position(F.array(*map(F.lit, kept.values())), name).cast("int") - 1)
    headers = headers.withColumn("header", header).withColumn("places", F.transform("header", place))
    headers = headers.select(
        "file_id",
        F.filter("places", lambda p: p >= 0).alias("places"),
        csv_line(F.concat(F.array(F.lit("")), F.filter("header", lambda h: h != month_year), F.array(F.lit("Month"), F.lit("Year")))).alias("names"),
    )
    headers = materialize(headers)

    per_part = csv_files.ROWS_PER_FILE
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    last = F.greatest(F.lit(0), F.floor((F.coalesce("n", F.lit(0)) - 1) / per_part)).cast("int")
    tops = headers.join(counts, "file_id", "left").select(
        "file_id", F.explode(F.sequence(F.lit(0), last)).alias("part"), F.lit(-1).cast("long").alias("position"), F.col("names").alias("line")
    )
    text = lambda c, kind: F.date_format(c, "yyyy-MM-dd HH:mm:ss") if kind == "timestamp_ntz" else F.col(c)
    kinds = dict(rows.dtypes)
    values = F.concat(F.array(*[text(c, kinds[c]) for c in kept]), "other_values")
    own = F.transform("places", lambda p: F.get(values, p))
    line = csv_line(F.concat(F.array(F.col("row_id").cast("string")), own, F.array("month", "year")))
    lines = rows.join(headers, "file_id").select(
        "file_id", F.floor(F.col("position") / per_part).cast("int").alias("part"), "position", line.alias("line")
    )
    (
        tops.union(lines)
        .withColumn("part", F.lpad(F.col("part").cast("string"), 8, "0"))
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "position")
        .select("file_id", "part", "line")
        .write.mode("append")
        .partitionBy("file_id", "part")
        .text(version)
    )
    return version


def etl_files(
    files: DataFrame, target: str, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Sample, clean and write every file on its own: (written rows, report).

    ``files`` has ``file_id``, ``file_name`` and ``content``. Exactly
    ``round(fraction * N)`` of a file's N records are cleaned; ``row_id`` is a
    record's number in its file. A file with a fault anywhere gives no output
    and doesn't stop the others; the report has its reason, as does the
    ``_failed`` table beside the outputs.
    """
    cleaned, report, headers = clean_files(files, fraction, seed)
    rows = materialize(place_rows(cleaned).withColumnRenamed("record_no", "row_id"))
    headers = headers.join(report.filter("reason is null"), "file_id", "left_semi")
    write_each_file(rows, headers, report.filter("reason is not null").select("file_id", "file_name", "reason"), target)
    return rows, report


def etl_folder(
    spark: SparkSession, source: str, target: str, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """:func:`etl_files` for all files in a folder and those below it."""
    return etl_files(read_folder(spark, source), target, fraction, seed)


def etl_delivered_files(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Sample, clean and write every delivered file; returns the written rows with their place in their output."""
    rows, _ = etl_files(delivered_files(spark, base), target or scratch_path(spark, "delivered-outputs"))
    return rows.select(
        "file_id", "row_id", "position", "name", "datetime", "date_of_birth", TYPE, "outcome_subtype",
        "month", "year", "other_names", "other_values",
    )
