"""The parquet tables the cleaning jobs read.

``outcome_rows`` holds exported records with every field as the text found
in the file; ``export_files`` lists delivered files; ``export_lines`` holds
the raw text of further files, one row per physical line; ``delivered_files``
holds whole files as bytes and ``paper_rows`` records typed in from paper forms.
Each reader takes
the folder holding the tables and selects columns explicitly, so Spark
prunes the parquet scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve text columns of an exported outcome record, in export order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "animal_id",
    "name",
    "datetime",
    "month_year",
    "date_of_birth",
    "outcome_type",
    "outcome_subtype",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)

OUTCOME_COLUMNS: tuple[str, ...] = ("file_id", "line_no", *EXPORT_COLUMNS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def outcome_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "outcome_rows").select(*OUTCOME_COLUMNS)


def paper_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "paper_rows").select(*OUTCOME_COLUMNS)


def delivered_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delivered_files").select("file_id", "file_name", "content")


def export_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_files").select(
        "file_id", "file_uri", "exported_at", "received_at", "codec"
    )


def export_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_lines").select("file_id", "line_no", "line")
