"""Parsing raw export CSV text, held as one row per physical line, into records.

The export files follow CSV quoting: a field holding commas, quotes, line
breaks or edge white space is double-quoted, with inner quotes doubled.  A
quoted field with a line break spans several physical lines, so a record is
found from the quote parity of the lines before it: a line starts a record
when an even number of quotes precedes it in its file.  Only lines with an
odd number of quotes change that parity; they are scanned per file in
blocks (see ``running_scan``), so a file holding most of the lines is still
spread over many tasks.

Rules:

* copies of a line (same file and line number) are read once;
* one trailing CR is dropped from each line; lines of a record join with LF;
* line 0 is the header; a leading U+FEFF is dropped from it;
* blank records are skipped;
* header names map to columns by name, in any order (see ``HEADER_NAMES``);
* a short record is padded with nulls; a file with any record wider than
  its header is rejected (``long_record``), as is a file whose header does
  not name the twelve export columns each once (``bad_header``) and a file
  whose last quote never closes (``unclosed_quote``);
* fields equal to a null token, quoted or not, become null;
* ``record_no`` numbers a file's records from 0 in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.nulls import NULL_TOKENS
from scrubline.operators.numbering import running_scan
from scrubline.session import materialize, materialize_sized
from scrubline.sources.tables import EXPORT_COLUMNS

# The names that an export file's header gives the columns.
HEADER_NAMES = {
    "animal_id": "Animal ID",
    "name": "Name",
    "datetime": "DateTime",
    "month_year": "MonthYear",
    "date_of_birth": "Date of Birth",
    "outcome_type": "Outcome Type",
    "outcome_subtype": "Outcome Subtype",
    "animal_type": "Animal Type",
    "sex_upon_outcome": "Sex upon Outcome",
    "age_upon_outcome": "Age upon Outcome",
    "breed": "Breed",
    "color": "Color",
}

# Put behind the last field of a record to tell where it ends.
END = "\u0001end\u0001"

RECORD_COLUMNS = ("file_id", "record_no", *EXPORT_COLUMNS)


def split_fields(text, width: int = len(EXPORT_COLUMNS)) -> F.Column:
    """The fields of one CSV record, unquoted, with ``END`` behind the last; null if it has too many.

    The array has ``width`` places for fields and one more. Empty fields are null.
    """
    places = [f"f{i}" for i in range(width + 1)]
    schema = ", ".join(f"{place} string" for place in places)
    options = {"quote": '"', "escape": '"', "maxCharsPerColumn": "-1"}
    parsed = F.from_csv(F.concat(text, F.lit("," + END)), F.lit(schema), options)
    fields = F.transform(F.array(parsed), lambda p: F.array(*[p[place] for place in places]))[0]
    return F.transform(F.array(fields), lambda f: F.when(F.array_contains(f, END), f))[0]


def assemble_records(lines: DataFrame, unique: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Physical lines (file_id, line_no, line) to logical records (file_id, first_line_no, text).

    Also returns the files whose last quote never closes, with the line
    where it opens, and each file's first line (file_id, text, open), where
    ``open`` tells that its record goes on in the next line.  ``unique``
    promises that no line comes twice.

    Only lines with an odd number of quotes change whether the next line is
    inside a quoted field, and they are rare: the i-th such line of a file
    opens a multi-line record when i is even and closes it when i is odd.
    So only those lines are scanned (in blocks, per file); the lines they
    enclose are attached through a join with the small table of enclosed
    line numbers, and only multi-line records are grouped.  Every other line
    is a record by itself and never leaves its task.
    """
    once = lines if unique else lines.dropDuplicates(["file_id", "line_no"])
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 0, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    clean = once.select("file_id", "line_no", text.alias("text"), (quotes % 2 == 1).alias("_odd"))

    # Few lines have an odd number of quotes or are the first of their file.
    # They are read several times below, so they are picked from all lines once.
    head = F.when(F.col("line_no") == 0, F.col("text"))
    marked = materialize(clean.filter("_odd OR line_no = 0").select("file_id", "line_no", head.alias("text"), "_odd"))
    firsts = marked.filter("line_no = 0").select("file_id", "text", F.col("_odd").alias("open"))
    toggles = marked.filter("_odd").select("file_id", "line_no", F.lit(1).alias("_one"))
    toggles = materialize(running_scan(toggles, "file_id", "line_no", "_one", "_i", how="sum"))
    opens = toggles.filter(F.col("_i") % 2 == 0).select(
        "file_id", (F.col("_i") / 2).cast("bigint").alias("_pair"), F.col("line_no").alias("_open")
    )
    closes = toggles.filter(F.col("_i") % 2 == 1).select(
        "file_id", ((F.col("_i") - 1) / 2).cast("bigint").alias("_pair"), F.col("line_no").alias("_close")
    )
    spans = opens.join(closes, ["file_id", "_pair"], "left")
    # A quote that never closes would turn the rest of its file into one
    # field; such a file is rejected rather than gathered into one record.
    unclosed = spans.filter(F.col("_close").isNull()).groupBy("file_id").agg(
        F.min("_open").alias("first_line_no")
    )
    enclosed = spans.filter(F.col("_close").isNotNull()).select(
        "file_id",
        F.explode(F.sequence(F.col("_open"), F.col("_close"))).alias("line_no"),
        F.col("_open").alias("_first"),
    )
    # Enclosed lines are the few lines of multi-line records; kept with its
    # real size, their table is sent to the lines if small.
    owned = clean.join(materialize_sized(enclosed), ["file_id", "line_no"], "left")

    single = owned.filter(F.col("_first").isNull()).select(
        "file_id", F.col("line_no").alias("first_line_no"), "text"
    )
    grouped = (
        owned.filter(F.col("_first").isNotNull())
        .groupBy("file_id", F.col("_first").alias("first_line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
        .select("file_id", "first_line_no", F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"))
    )
    return single.unionByName(grouped), unclosed, firsts


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) from raw export lines.

    ``records`` has ``RECORD_COLUMNS``; ``rejected`` has one row per file
    that cannot be read as the export schema: ``file_id``, ``reason``
    ('bad_header' or 'long_record') and ``first_line_no``.
    """
    recs, unclosed, _ = assemble_records(lines)
    recs = recs.filter((F.col("first_line_no") == 0) | (F.col("text") != ""))
    # Parsed once and checkpointed: the header check, the width check and the
    # mapping all read it, and no later read repeats the line scans.
    parsed = materialize(recs.select("file_id", "first_line_no", split_fields(F.col("text")).alias("fields")))
    wanted = F.array(*[F.lit(name) for name in sorted([*HEADER_NAMES.values(), END])])
    header = parsed.filter(F.col("first_line_no") == 0).select(
        "file_id",
        F.col("fields").alias("header"),
        F.coalesce(F.array_sort("fields") == wanted, F.lit(False)).alias("header_ok"),
    )
    # One row per file; adaptive execution broadcasts it on its measured size.
    fields = parsed.filter(F.col("first_line_no") > 0).join(header, "file_id", "inner")
    wide = fields.filter(F.col("fields").isNull()).join(unclosed, ["file_id", "first_line_no"], "left_anti")
    long = wide.groupBy("file_id").agg(
        F.min("first_line_no").alias("first_line_no")
    )
    bad = header.filter(~F.col("header_ok")).select(
        "file_id", F.lit("bad_header").alias("reason"), F.lit(0).cast("bigint").alias("first_line_no")
    )
    long_only = long.join(bad.select("file_id"), "file_id", "left_anti").select(
        "file_id", F.lit("long_record").alias("reason"), F.col("first_line_no").cast("bigint")
    )
    open_only = (
        unclosed.join(bad.select("file_id"), "file_id", "left_anti")
        .join(long.select("file_id"), "file_id", "left_anti")
        .select("file_id", F.lit("unclosed_quote").alias("reason"), F.col("first_line_no").cast("bigint"))
    )
    rejected = bad.unionByName(long_only).unionByName(open_only)

    dropped = long.select("file_id").unionByName(unclosed.select("file_id"))
    good = fields.filter("header_ok").join(dropped, "file_id", "left_anti")
    # Places behind the end of a short record are null, as are missing values.
    place = {c: F.array_position("header", F.lit(name)).cast("int") - 1 for c, name in HEADER_NAMES.items()}
    field = lambda c: F.get("fields", place[c])
    mapped = good.select(
        "file_id",
        "first_line_no",
        *[F.when(~field(c).isin(*NULL_TOKENS, END), field(c)).alias(c) for c in EXPORT_COLUMNS],
        F.lit(1).alias("_one"),
    )
    numbered = running_scan(mapped, "file_id", "first_line_no", "_one", "record_no")
    records = numbered.select("file_id", F.col("record_no").cast("bigint"), *EXPORT_COLUMNS)
    return records, rejected
