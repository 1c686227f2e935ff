"""Streaming cleaning jobs over landed export files.

Each job takes the landing folder, a sink folder and a checkpoint folder,
runs until it has caught up with the landed files, and returns the sink as
a batch DataFrame.  Running it again after more files land, or after a
stop at any point, continues from the checkpoint: no row is lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions import clean_name, null_if_token, nullify_tokens, parse_timestamp
from scrubline.plans import cleaning
from scrubline.session import materialize
from scrubline.streaming import state
from scrubline.streaming.source import ARRIVAL, arriving_stream, outcome_stream, run_until_caught_up

TYPE, SUBTYPE = "outcome_type", "outcome_subtype"
DEFAULT_DELAY_DAYS = 30

# Landed files per micro-batch.  Every batch has a fixed cost, in time and in
# what its tasks report, so few large ones catch up soonest.
FILES_PER_BATCH = 256


def stream_clean_names_dates(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Names and dates cleaned row by row, appended to a parquet sink exactly once."""
    rows = outcome_stream(spark, landing, files_per_batch)
    cleaned = cleaning.clean_dates(rows.withColumn("name", clean_name("name"))).select(
        "file_id", "line_no", "name", "datetime", "date_of_birth", "month", "year"
    )
    run_until_caught_up(cleaned.writeStream.format("parquet").outputMode("append"), checkpoint, sink)
    return spark.read.parquet(sink)


def stream_quarantine_unknown_types(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Records with a missing or 'Unknown' type diverted, unchanged, to a quarantine sink."""
    quarantined = cleaning.dropped_unknown_types(outcome_stream(spark, landing, files_per_batch))
    run_until_caught_up(quarantined.writeStream.format("parquet").outputMode("append"), checkpoint, sink)
    return spark.read.parquet(sink)


def _snapshot_writer(path: str, build=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch) if build else batch
        state.write_version(out, path, batch_id)

    return write


def stream_type_counts(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running row counts per outcome type, kept in the stream's state store.

    After every micro-batch the full count table is written as a new
    version; the result is the latest version.
    """
    rows = outcome_stream(spark, landing, files_per_batch).select(null_if_token(TYPE).alias(TYPE))
    counts = rows.filter(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(F.count(F.lit(1)).alias("row_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(sink))
    run_until_caught_up(writer, checkpoint)
    return state.read_latest(spark, sink, f"{TYPE} string, row_count bigint")


def stream_group_mode(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Each type's subtype mode, maintained from (type, subtype) counts in the state store."""
    rows = outcome_stream(spark, landing, files_per_batch).select(
        null_if_token(TYPE).alias(TYPE), null_if_token(SUBTYPE).alias(SUBTYPE)
    )
    pairs = rows.filter(F.col(TYPE).isNotNull()).groupBy(TYPE, SUBTYPE).agg(F.count(F.lit(1)).alias("n"))

    writer = pairs.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(sink, _weighted_modes))
    run_until_caught_up(writer, checkpoint)
    return state.read_latest(spark, sink, f"{TYPE} string, mode string, mode_count bigint, type_rows bigint")


def _weighted_modes(counts: DataFrame) -> DataFrame:
    """Mode per type from a table of (type, subtype, n) counts; null subtypes only add to type_rows."""
    best = F.min(F.when(F.col(SUBTYPE).isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col(SUBTYPE).alias("v"))))
    per_type = counts.groupBy(TYPE).agg(best.alias("_b"), F.sum("n").alias("type_rows"))
    return per_type.filter(F.col("_b").isNotNull()).select(
        TYPE, F.col("_b.v").alias("mode"), (-F.col("_b.neg")).alias("mode_count"), "type_rows"
    )


def _event_rows(batch: DataFrame) -> DataFrame:
    return batch.withColumn("event_time", parse_timestamp("datetime"))


_WATERMARK_DDL = "max_event timestamp_ntz"


def _wall_clock(value) -> Column:
    """A time without zone as a column; passed as text, since a literal would be moved between zones."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def _previous_max_event(spark: SparkSession, wm_path: str, batch_id: int):
    """Greatest event time of all arrivals before ``batch_id`` (one value from a one-row state)."""
    return state.read_before(spark, wm_path, _WATERMARK_DDL, batch_id).agg(F.max("max_event")).first()[0]


def _flag_late(spark: SparkSession, batch: DataFrame, batch_id: int, wm_path: str, delay_days: int):
    """(rows with event_time and the watermark of their arrival, greatest event time so far) for one batch."""
    seen = _previous_max_event(spark, wm_path, batch_id)
    rows = _event_rows(batch)
    # One row per landed file of the batch.
    arrivals = materialize(rows.groupBy(ARRIVAL).agg(F.max("event_time").alias("newest")))
    earlier = F.max("newest").over(Window.orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, -1))
    watermark = F.greatest(earlier, _wall_clock(seen)) - F.make_dt_interval(days=F.lit(delay_days))
    flagged = rows.join(F.broadcast(arrivals.select(ARRIVAL, watermark.alias("watermark"))), ARRIVAL)
    batch_max = arrivals.agg(F.max("newest")).first()[0]
    newest = max([t for t in (seen, batch_max) if t is not None], default=None)
    return flagged, newest


def _write_max_event(spark: SparkSession, newest, wm_path: str, batch_id: int) -> None:
    row = spark.createDataFrame([(newest,)], _WATERMARK_DDL)
    state.write_version(row, wm_path, batch_id)


def stream_late_rows(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    delay_days: int = DEFAULT_DELAY_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rows whose event time is behind the watermark of their arrival.

    The watermark of an arrival is the greatest event time of all earlier
    arrivals minus ``delay_days``; it is kept as versioned state beside the
    sink, one version per batch.
    """
    wm_path = f"{checkpoint.rstrip('/')}-watermark"

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged, newest = _flag_late(spark, batch, batch_id, wm_path, delay_days)
        late = flagged.filter(F.col("event_time") < F.col("watermark"))
        state.write_version(late.select("file_id", "line_no", "event_time", "watermark"), sink, batch_id)
        _write_max_event(spark, newest, wm_path, batch_id)

    stream = arriving_stream(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    return state.read_versions(
        spark, sink, "file_id bigint, line_no bigint, event_time timestamp_ntz, watermark timestamp_ntz"
    ).drop(state.BATCH_COL)


_MONTHLY_DDL = "outcome_year int, outcome_month int, outcome_type string, records bigint"


def stream_monthly_outcome_counts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    delay_days: int = DEFAULT_DELAY_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Counts per (event month, type) over rows that are not late, finalized by watermark.

    Open months are versioned state; a month is appended to the sink once
    the watermark passes its end.  Reading the result after the input has
    ended adds the months still open, which no later arrival can change.
    """
    wm_path = f"{checkpoint.rstrip('/')}-watermark"
    open_path = f"{checkpoint.rstrip('/')}-open"
    keys = ["outcome_year", "outcome_month", TYPE]

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged, newest = _flag_late(spark, batch, batch_id, wm_path, delay_days)
        on_time = flagged.filter(
            F.col("event_time").isNotNull() & (F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
        )
        fresh = on_time.groupBy(
            F.year("event_time").alias("outcome_year"),
            F.month("event_time").alias("outcome_month"),
            null_if_token(TYPE).alias(TYPE),
        ).agg(F.count(F.lit(1)).alias("records"))
        prior = state.read_before(spark, open_path, _MONTHLY_DDL, batch_id)
        merged = fresh.unionByName(prior).groupBy(*keys).agg(F.sum("records").alias("records"))
        month_end = F.add_months(F.make_date("outcome_year", "outcome_month", F.lit(1)), 1).cast("timestamp_ntz")
        if newest is None:
            done = F.lit(False)
        else:
            new_wm = _wall_clock(newest) - F.make_dt_interval(days=F.lit(delay_days))
            done = month_end <= new_wm
        merged = materialize(merged.withColumn("_done", done))
        state.write_version(merged.filter("_done").drop("_done"), sink, batch_id)
        state.write_version(merged.filter(~F.col("_done")).drop("_done"), open_path, batch_id)
        _write_max_event(spark, newest, wm_path, batch_id)

    stream = arriving_stream(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    finalized = state.read_versions(spark, sink, _MONTHLY_DDL).drop(state.BATCH_COL)
    return finalized.unionByName(state.read_latest(spark, open_path, _MONTHLY_DDL))


_PAIR_DDL = "outcome_type string, outcome_subtype string, n bigint"


def _modes_by_arrival(pairs: DataFrame) -> DataFrame:
    """Each type's mode after every arrival that has the type, from (arrival, type, subtype, n) counts.

    Counts only grow, so the best of all counts reached so far is the mode.
    """
    so_far = Window.partitionBy(TYPE, SUBTYPE).orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = pairs.withColumn("n", F.sum("n").over(so_far))
    best = F.min(F.when(F.col(SUBTYPE).isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col(SUBTYPE).alias("v"))))
    of_type = Window.partitionBy(TYPE).orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_type = reached.groupBy(ARRIVAL, TYPE).agg(best.alias("_b"))
    return per_type.select(ARRIVAL, TYPE, F.min("_b").over(of_type)["v"].alias("_mode"))


def stream_clean_records(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Records cleaned as they arrive, filled from the type modes of all rows seen so far.

    The (type, subtype) counts seen so far are versioned state; each
    arrival adds its own counts, takes the modes, and cleans its rows with
    them.  Early arrivals are filled from fewer rows than late ones.
    """
    counts_path = f"{checkpoint.rstrip('/')}-pairs"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = nullify_tokens(batch)
        pairs = rows.filter(F.col(TYPE).isNotNull()).groupBy(ARRIVAL, TYPE, SUBTYPE).agg(F.count(F.lit(1)).alias("n"))
        # Earlier batches count as one arrival before all others: nulls sort first.
        prior = state.read_before(spark, counts_path, _PAIR_DDL, batch_id)
        pairs = materialize(pairs.unionByName(prior, allowMissingColumns=True))
        modes = _modes_by_arrival(pairs).filter(F.col(ARRIVAL).isNotNull())
        kept, _ = cleaning.split_unknown_types(rows)
        staged = cleaning.clean_dates(cleaning.clean_names(kept))
        cleaned = cleaning.fill_from_type_mode(staged, group_keys=(ARRIVAL,), modes=modes)
        state.write_version(cleaned.drop(ARRIVAL), sink, batch_id)
        state.write_version(pairs.groupBy(TYPE, SUBTYPE).agg(F.sum("n").alias("n")), counts_path, batch_id)

    stream = arriving_stream(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    return spark.read.parquet(sink).drop(state.BATCH_COL)


def incremental_clean_exports(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Each landed export file cleaned once, on its own, into a persistent output table.

    A micro-batch takes up to ``files_per_batch`` landed files and cleans
    each file on its own (modes per file); its rows are written as that
    batch's version of the sink, and the stream's checkpoint records the
    files as done only after the write.  A run stopped at any point replays
    the unfinished batch into the same version, so every file appears
    exactly once however often the job is restarted.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_records(batch, group_keys=("file_id",))
        state.write_version(cleaned, sink, batch_id)

    stream = outcome_stream(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    return spark.read.parquet(sink).drop(state.BATCH_COL)
