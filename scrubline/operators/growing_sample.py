"""An exact-size sample of a table that grows file by file.

Every record has a place in a seeded random order: its hash, then its own
columns.  After each file the sample holds the first ``round(fraction * N)``
of all N records so far, so it is a uniform choice at any time, whatever the
partitioning.  Later files move the end of the sample, the *cut*, up or down.

The store is a folder with one subfolder per step, which adds one file or many:

* ``_keys``: the records of these files with their hashes, sorted by hash.
  Parquet keeps each row group's range, so a later step opens only those around
  the cuts and never the files themselves.
* ``_changes``: the records that entered or left the sample, with the file.
* the state: how many records so far share each hash prefix, and the last cut.
  It is written last, and the files count once it is complete.

A step finds the cut after each of its files, all at once.  Its work grows with
these files and with the few records between two cuts.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.operators.sampling import DEFAULT_FRACTION, DEFAULT_SEED, sample_size
from scrubline.sources.versions import complete_batches

# Most files in one step.
FILES_AT_ONCE = 256
# Bits of the hash whose counts are kept: at most 65,536 rows.
PREFIX_BITS = 16
# Bits of the hash told apart at once when looking for the cuts.
STEP_BITS = 8
# Most records sorted to find the cuts of a step; with more, further bits are told apart first.
SORTED_ROWS = 1 << 20


def _counts(keys: DataFrame, width: int) -> DataFrame:
    """Records per file and hash prefix, leaving out the last ``width`` bits."""
    return keys.groupBy("number", F.shiftright("_h", width).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))


def _find_cuts(keys: DataFrame, counts: DataFrame, files: range, fraction: float) -> dict[int, tuple]:
    """The last record in the sample, hash first, after each of ``files``; none where the sample is empty.

    ``counts`` are those of the first ``PREFIX_BITS`` bits. Earlier records
    have the number before the first file.
    """
    places, parents, width = None, {}, 64
    while True:
        width -= STEP_BITS
        kept = 64 - PREFIX_BITS
        if width >= kept:
            level = counts.groupBy("number", F.shiftright("prefix", width - kept).alias("prefix")).agg(F.sum("n").alias("n"))
        else:
            level = _counts(keys, width)
        if places is not None:
            level = level.filter(F.shiftright("prefix", STEP_BITS).isin(sorted(set(parents.values()))))
        # One row per file of the step and prefix around a cut.
        found = level.toArrow()
        prefixes, at = np.unique(found["prefix"].to_numpy(), return_inverse=True)
        so_far = np.zeros((len(files) + 1, len(prefixes)), dtype=np.int64)
        so_far[found["number"].to_numpy() - files.start + 1, at] = found["n"].to_numpy()
        so_far = so_far.cumsum(axis=0)[1:]
        if places is None:
            sizes = {file: sample_size(int(total), fraction) for file, total in zip(files, so_far.sum(axis=1))}
            places = {file: size for file, size in sizes.items() if size}
        if not places:
            return {}
        rows = 0
        for file, place in places.items():
            inside = np.flatnonzero((prefixes >> STEP_BITS) == parents[file]) if file in parents else np.arange(len(prefixes))
            upto = so_far[file - files.start, inside].cumsum()
            hit = int(np.searchsorted(upto, place))
            n = int(so_far[file - files.start, inside[hit]])
            places[file], parents[file], rows = place - int(upto[hit]) + n, int(prefixes[inside[hit]]), rows + n
        if rows <= SORTED_ROWS or width == 0:
            break
    spark, order = keys.sparkSession, ["_h", *[c for c in keys.columns if c not in ("_h", "number")]]
    wanted = spark.createDataFrame([(f, parents[f], places[f]) for f in places], "file int, prefix long, place long")
    near = F.col("_h").between(min(parents.values()) << width, ((max(parents.values()) + 1) << width) - 1)
    around = keys.filter(near).withColumn("prefix", F.shiftright("_h", width))
    ranked = around.join(F.broadcast(wanted), "prefix").filter("number <= file")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("file").orderBy(*order)))
    return {row.file: tuple(row[c] for c in order) for row in ranked.filter("rank = place").collect()}


def _changes(new: DataFrame, earlier: DataFrame, cuts: dict[int, tuple], old: tuple | None, files: range) -> DataFrame:
    """The records that enter or leave the sample with each of ``files``: their ids, ``inside`` and ``number``."""
    ids = [f for f in new.schema.fields if f.name not in ("_h", "number")]
    record = T.StructType([T.StructField("_h", T.LongType()), *[T.StructField(f.name, f.dataType) for f in ids]])
    schema = T.StructType([T.StructField("file", T.IntegerType()), T.StructField("cut", record), T.StructField("before", record)])
    steps = [(file, cuts.get(file), cuts.get(file - 1, old if file == files.start else None)) for file in files]
    # One row per file of the step.
    table = F.broadcast(new.sparkSession.createDataFrame(steps, schema))

    def within(cut: str) -> Column:
        return F.coalesce(F.struct("_h", *[f.name for f in ids]) <= F.col(cut), F.lit(False))

    def listed(changed: DataFrame) -> DataFrame:
        return changed.select(*[f.name for f in ids], within("cut").alias("inside"), F.col("file").alias("number"))

    entered = new.join(table, F.col("number") == F.col("file")).filter(within("cut"))
    hashes = [cut[0] for step in steps for cut in step[1:] if cut is not None]
    if not hashes:
        return listed(entered)
    # Stated on the hash alone too, so that the scan skips all row groups outside.
    near = F.col("_h") <= max(hashes)
    if all(cut is not None for _, *both in steps for cut in both):
        near &= F.col("_h") >= min(hashes)
    moved = earlier.union(new).filter(near).join(table, F.col("number") < F.col("file")).filter(within("cut") != within("before"))
    return listed(entered).union(listed(moved))


def _steps(spark: SparkSession, store: str) -> tuple[list[str], int]:
    """The folders of all complete steps, and the number of the last file added."""
    done = complete_batches(spark, store)
    if not done:
        return [], 0
    # A folder is named by its first file and, if it has more than one, its last.
    last = max(done)
    name = done[last].rsplit("/", 1)[1].split("-")
    return [done[first] for first in sorted(done)], int(name[2]) if len(name) > 3 else last


def files_added(spark: SparkSession, store: str) -> int:
    """How many files the sample in ``store`` has seen."""
    return _steps(spark, store)[1]


def add_files(
    spark: SparkSession,
    store: str,
    files: range,
    records: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> None:
    """Add the files numbered ``files`` and update the sample after each.

    ``records`` has the ``number`` of each record's file and the columns that
    identify the record, without nulls, and no record twice or in an earlier
    file; files may be empty.  All calls must use the same fraction and seed.
    """
    done, last = _steps(spark, store)
    if files.start != last + 1:
        raise ValueError(f"file {files.start} can't follow file {last}")
    ids = [c for c in records.columns if c != "number"]
    ends = f"{files.start:010d}" + (f"-{files[-1]:010d}" if len(files) > 1 else "")
    folder = f"{store}/batch-{ends}-{uuid.uuid4().hex[:8]}"
    hashed = records.select(*ids, F.xxhash64(F.lit(seed).cast("bigint"), *ids).alias("_h"), F.col("number").cast("int"))
    hashed.orderBy("_h").write.parquet(f"{folder}/_keys")
    new = spark.read.schema(hashed.schema).parquet(f"{folder}/_keys")
    counts, old = _counts(new, 64 - PREFIX_BITS), None
    keys = hashed.drop("number").schema
    earlier = new.limit(0)
    if done:
        state = spark.read.parquet(done[-1])
        cut = (state.select("cut").first() or [None])[0]
        old = cut and tuple(cut[c] for c in ("_h", *ids))
        earlier = spark.read.schema(keys).parquet(*[f"{path}/_keys" for path in done]).withColumn("number", F.lit(last))
        counts = counts.union(state.select(F.lit(last), "prefix", "n"))
    cuts = _find_cuts(earlier.union(new), counts, files, fraction)
    _changes(new, earlier, cuts, old, files).write.parquet(f"{folder}/_changes")
    end = cuts.get(files[-1])
    values = F.lit(None) if end is None else F.struct(*[F.lit(end[("_h", *ids).index(c)]).alias(c) for c in keys.names])
    counts = counts.groupBy("prefix").agg(F.sum("n").alias("n"))
    counts.withColumn("cut", values.cast(keys.simpleString())).coalesce(1).write.mode("append").parquet(folder)


def add_file(
    spark: SparkSession,
    store: str,
    number: int,
    records: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> bool:
    """Add the records of file ``number``, counted from 1, as :func:`add_files` does.

    Returns False, and does nothing, if the file has been added before.
    """
    if number <= files_added(spark, store):
        return False
    add_files(spark, store, range(number, number + 1), records.withColumn("number", F.lit(number)), fraction, seed)
    return True


def current_sample(spark: SparkSession, store: str) -> DataFrame:
    """The records in the sample after the last file."""
    last = files_added(spark, store)
    return sample_stays(spark, store).filter(F.col("last_in") == last).drop("entered", "last_in")


def sample_stays(spark: SparkSession, store: str) -> DataFrame:
    """One row per record and unbroken stay in the sample: the first and last file after which it was in.

    At least one file must have been added.
    """
    done, last = _steps(spark, store)
    changes = spark.read.parquet(*[f"{path}/_changes" for path in done])
    ids = [c for c in changes.columns if c not in ("inside", "number")]
    left = F.lead("number").over(Window.partitionBy(*ids).orderBy("number"))
    stays = changes.select(
        *ids, "inside", F.col("number").alias("entered"), F.coalesce(left - 1, F.lit(last)).alias("last_in")
    )
    return stays.filter("inside").drop("inside")
