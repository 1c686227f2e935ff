"""Cleaning whole CSV files as they were delivered, with every file accounted for.

Each file is read and cleaned as a run of its own: it may be compressed, may
have further columns in any order, and its date columns are read in the
format that fits most of their values. A file that fails anywhere gives no
records and a row with the reason in the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import clean_name, null_if_token, split_month_year, split_token_count
from scrubline.jobs.profiles import DATE_CANDIDATES, DATETIME_CANDIDATES, format_scores
from scrubline.operators.modes import join_group_table
from scrubline.operators.numbering import running_scan
from scrubline.operators.sampling import DEFAULT_SEED, exact_sample
from scrubline.plans.cleaning import SUBTYPE, TYPE, UNKNOWN, type_modes
from scrubline.session import materialize, materialize_sized, scratch_path
from scrubline.sources.csv_text import HEADER_NAMES
from scrubline.sources.headed_csv import parse_lines, quoted, read_file_lines, stack_lines, write_stack
from scrubline.sources.tables import delivered_files

# The columns that every file must have.
MAIN_COLUMNS = ("name", "datetime", "month_year", "date_of_birth", TYPE, SUBTYPE)
MAIN_NAMES = {c: HEADER_NAMES[c] for c in MAIN_COLUMNS}


def _parse_as(column: str, chosen: str, candidates: tuple) -> Column:
    """The column's text parsed in the format that ``chosen`` names; null if it does not fit."""
    return F.coalesce(*[F.when(F.col(chosen) == name, parse(F.col(column))) for name, parse in candidates])


def _read_records(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, headers, unclosed): numbered records of files with a good header, all headers, open quotes."""
    parsed, unclosed = parse_lines(lines, unique=True)
    named_once = F.forall(
        F.array(*map(F.lit, MAIN_NAMES.values())),
        lambda name: F.size(F.filter("header", lambda h: h == name)) == 1,
    )
    headers = parsed.filter("first_line_no = 0").select("file_id", F.col("fields").alias("header"))
    headers = headers.withColumn("header_ok", F.coalesce(named_once, F.lit(False)))

    rows = parsed.filter("first_line_no > 0").join(headers.filter("header_ok"), "file_id")
    value = lambda name: null_if_token(F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1))
    is_other = lambda pair: ~F.coalesce(pair["name"].isin(*MAIN_NAMES.values()), F.lit(False))
    pairs = F.zip_with("header", "fields", lambda h, f: F.struct(F.coalesce(h, F.lit("")).alias("name"), f.alias("value")))
    others = F.filter(pairs, is_other)
    rows = rows.select(
        "file_id",
        "first_line_no",
        F.coalesce(F.size("fields") > F.size("header"), F.lit(True)).alias("too_wide"),
        *[value(name).alias(c) for c, name in MAIN_NAMES.items()],
        F.transform(others, lambda o: o["name"]).alias("other_names"),
        F.transform(others, lambda o: null_if_token(o["value"])).alias("other_values"),
        F.lit(1).alias("_one"),
    )
    return running_scan(rows, "file_id", "first_line_no", "_one", "record_no"), headers, unclosed


def clean_files(
    files: DataFrame, fraction: float | None = None, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, report, headers) of whole files given as ``file_id``, ``file_name`` and ``content``.

    ``records`` are cleaned with modes of their own file; columns besides the
    main ones are kept as two arrays, names and values. ``report`` has one row
    per file: the reason it failed, or its number of records, of those kept,
    and its date formats. ``headers`` has the names of each file's columns.

    With a ``fraction``, exactly that share of each file's records is drawn
    first, and only these are cleaned, with their own modes. A file is still
    judged, and its date formats are chosen, by all of its records.
    """
    lines, unreadable = read_file_lines(files)
    records, headers, unclosed = _read_records(lines)
    records = materialize(records)

    scores = format_scores(records, keys=("file_id",)).filter("chosen")
    chosen = lambda column: F.max(F.when(F.col("column_name") == column, F.col("format")))
    formats = scores.groupBy("file_id").agg(
        chosen("datetime").alias("datetime_format"), chosen("date_of_birth").alias("birth_format")
    )
    # One row per file; kept with its real size, it is sent to the records.
    formats = materialize_sized(formats)
    with_dates = lambda rows: rows.join(formats, "file_id").withColumns(
        {
            "outcome_time": _parse_as("datetime", "datetime_format", DATETIME_CANDIDATES),
            "birth_time": _parse_as("date_of_birth", "birth_format", DATE_CANDIDATES),
        }
    )
    bad_date = F.expr("datetime is not null and outcome_time is null or date_of_birth is not null and birth_time is null")
    known = F.coalesce(F.col(TYPE), F.lit(UNKNOWN)) != UNKNOWN
    checks = with_dates(records).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(known).alias("kept"),
        F.max("too_wide").alias("too_wide"),
        F.max(bad_date).alias("bad_date"),
        F.max(F.coalesce(split_token_count("month_year") > 2, F.lit(False))).alias("bad_month_year"),
        F.max("datetime_format").alias("datetime_format"),
        F.max("birth_format").alias("birth_format"),
    )
    unreadable = unreadable.select("file_id", F.lit(True).alias("unreadable"))
    joined = (
        files.select("file_id", "file_name")
        .join(unreadable, "file_id", "left")
        .join(headers.select("file_id", "header_ok"), "file_id", "left")
        .join(unclosed.select("file_id", F.lit(True).alias("unclosed")), "file_id", "left")
        .join(checks, "file_id", "left")
    )
    reason = (
        F.when(F.col("unreadable"), "unreadable")
        .when(~F.coalesce("header_ok", F.lit(False)), "bad_header")
        .when(F.col("unclosed") | F.col("too_wide"), "bad_record")
        .when(F.col("bad_date"), "bad_date")
        .when(F.col("bad_month_year"), "bad_month_year")
    )
    # A file without records has nothing to choose a format by and takes the first.
    of_cleaned = {
        "records": F.lit(0),
        "kept": F.lit(0),
        "datetime_format": F.lit(DATETIME_CANDIDATES[0][0]),
        "birth_format": F.lit(DATE_CANDIDATES[0][0]),
    }
    report = materialize(
        joined.withColumn("reason", reason).select(
            "file_id",
            "file_name",
            "reason",
            *[F.when(F.col("reason").isNull(), F.coalesce(c, none)).alias(c) for c, none in of_cleaned.items()],
        )
    )

    kept = records.join(materialize_sized(report.filter("reason is null").select("file_id")), "file_id", "left_semi")
    if fraction is not None:
        kept = materialize(exact_sample(kept, fraction, seed, id_col="record_no", group_cols=["file_id"]))
    kept = with_dates(kept.filter(known))
    filled = join_group_table(kept, type_modes(kept, ("file_id",)), ["file_id", TYPE])
    month, year = split_month_year("month_year", strict=False)
    mode = F.col("_mode")
    cleaned = filled.select(
        "file_id",
        F.col("record_no").cast("long"),
        clean_name("name").alias("name"),
        F.col("outcome_time").alias("datetime"),
        F.col("birth_time").alias("date_of_birth"),
        TYPE,
        F.coalesce(SUBTYPE, mode, F.lit(UNKNOWN)).alias(SUBTYPE),
        F.coalesce(month, mode).alias("month"),
        F.coalesce(year, mode).alias("year"),
        "other_names",
        F.transform("other_values", lambda v: F.coalesce(v, mode)).alias("other_values"),
    )
    return cleaned, report, headers.filter("header_ok").select("file_id", "header")


def clean_delivered_files(spark: SparkSession, base: str, failed_path: str | None = None) -> DataFrame:
    """The cleaned records of every delivered file that could be read and cleaned whole.

    The files that failed are written with their reasons to ``failed_path``,
    by default a new folder under the session's shared scratch space.
    """
    cleaned, report, _ = clean_files(delivered_files(spark, base))
    failed = report.filter("reason is not null").select("file_id", "file_name", "reason")
    failed.write.parquet(failed_path or scratch_path(spark, "failed-files"))
    return cleaned


def delivered_file_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per delivered file: its records, those kept and its date formats, or why it failed."""
    return clean_files(delivered_files(spark, base))[1]


def stack_delivered_files(spark: SparkSession, base: str, left_out_path: str | None = None) -> DataFrame:
    """Every delivered file's records in one table that has each column of any file.

    The table itself, with one column per name, is written to the session's
    shared scratch space. This returns its rows with names and values as two
    arrays. Files that are left out are written with their reasons to
    ``left_out_path``, by default a new folder in the same place.
    """
    stack = write_stack(stack_lines(*read_file_lines(delivered_files(spark, base)), unique=True))
    stack.left_out.write.parquet(left_out_path or scratch_path(spark, "left-out-files"))
    names = F.array(*map(F.lit, stack.names)).cast("array<string>")
    values = F.array(*map(quoted, stack.columns)).cast("array<string>")
    return stack.table.select("file_id", "record_no", names.alias("column_names"), values.alias("column_values"))
