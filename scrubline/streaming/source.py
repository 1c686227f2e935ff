"""Reading landed export files as a stream, and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from scrubline.sources.tables import EXPORT_COLUMNS

OUTCOME_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)


# Which landed file a row came with; later files are greater.
ARRIVAL = "arrival"


def outcome_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """Outcome rows from parquet files landing under ``landing``, oldest file first."""
    return (
        spark.readStream.schema(OUTCOME_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def arriving_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """The rows of :func:`outcome_stream` with their ``arrival``."""
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(ARRIVAL)
    return outcome_stream(spark, landing, files_per_batch).select("*", arrival)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, in as many batches as the source dictates, then stop.

    Progress lives in ``checkpoint``: a stopped or failed run resumes where
    it left off, and a batch that was cut short is replayed with the same
    input.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
