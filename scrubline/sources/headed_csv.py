"""CSV files with any header: each file names its own columns, in its own order.

Parsing follows the rules of ``csv_text``.  A file gives records only if it is
whole: one that can't be read, names a column twice, has over 16,384 columns, a
record wider than its header or a quote that never closes is left out and
reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import null_if_token
from scrubline.functions.inference import count_shapes, shape_type, widest_type
from scrubline.operators.numbering import running_scan
from scrubline.session import materialize, materialize_sized, scratch_path
from scrubline.sources.csv_text import END, assemble_records, split_fields
from scrubline.sources.fetch import read_packed_lines

# Spark parses fields by a schema of fixed width; each file takes the first of these that holds its header.
WIDTHS = (32, 256, 2_048, 16_384)

# Neighbouring lines of a file that stay together when its lines are spread over tasks.
SPREAD_LINES = 1 << 12

# Compression by the ending of the file name.
CODECS = {".gz": "gzip", ".bz2": "bzip2", ".zst": "zstd", ".xz": "xz", ".zip": "zip"}


def read_file_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, unreadable) of whole files given as ``file_id``, ``file_name`` and ``content``.

    No line comes twice, even if a file does. A file is unpacked by one task; its lines are spread over many.
    """
    codec = F.coalesce(*[F.when(F.lower("file_name").endswith(end), F.lit(name)) for end, name in CODECS.items()])
    read = read_packed_lines(files.select("file_id", codec.alias("codec"), "content"), one_member=True)
    read = materialize(read.repartition("file_id", F.floor(F.col("line_no") / SPREAD_LINES)))
    lines = read.filter("error is null").select("file_id", "line_no", "line")
    if not files.groupBy("file_id").count().filter("count > 1").isEmpty():
        lines = lines.dropDuplicates(["file_id", "line_no"])
    return lines, read.filter("error is not null").select("file_id", F.col("error").alias("reason"))


def parse_lines(lines: DataFrame, unique: bool = False) -> tuple[DataFrame, DataFrame]:
    """(parsed, unclosed): every record's fields, and the files with a quote that never closes.

    ``parsed`` has ``file_id``, ``first_line_no`` (0: the header) and
    ``fields``, null for a record too wide to be one of its file.  ``unique``
    promises that no line comes twice.
    """
    texts, unclosed, headers = assemble_records(lines, unique)
    texts = texts.filter((F.col("first_line_no") == 0) | (F.col("text") != ""))
    commas = F.length("text") - F.length(F.replace("text", F.lit(","), F.lit("")))
    width = F.coalesce(*[F.when(commas < w, w) for w in WIDTHS])
    # Only a header that spans several lines has to be looked up among all records.
    if not headers.filter("open").isEmpty():
        headers = texts.filter("first_line_no = 0")
    widths = materialize_sized(headers.select("file_id", width.alias("width")))
    # At most one row for each of the widths.
    present = [row.width for row in widths.filter("width is not null").distinct().collect()] or [WIDTHS[0]]
    # One row per file; adaptive execution broadcasts it on its measured size.
    fields = F.coalesce(*[F.when(F.col("width") == w, split_fields(F.col("text"), w)) for w in sorted(present)])
    parsed = texts.join(widths, "file_id").select("file_id", "first_line_no", fields.alias("fields"))
    held = F.slice("fields", F.lit(1), F.array_position("fields", F.lit(END)).cast("int") - 1)
    return materialize(parsed.withColumn("fields", held)), unclosed


def read_records(
    lines: DataFrame, unreadable: DataFrame | None = None, unique: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, headers, faults) of files given as ``file_id``, ``line_no`` and ``line``.

    ``records`` has ``file_id``, ``record_no`` from 0 and ``values``, one for
    each name in the file's header; null tokens and what a record lacks are
    null.  ``headers`` has ``file_id`` and ``header``.  ``faults`` has the files
    that give nothing, with the reason.
    """
    parsed, unclosed = parse_lines(lines, unique)
    # An unnamed column has the empty text as its name.
    names = F.transform("fields", lambda name: F.coalesce(name, F.lit("")))
    headers = materialize_sized(parsed.filter("first_line_no = 0").select("file_id", names.alias("header")))
    rows = parsed.filter("first_line_no > 0").join(headers, "file_id")
    too_wide = rows.filter("fields is null or size(fields) > size(header)").select("file_id")
    faults = (
        headers.filter("header is null").select("file_id", F.lit("wide_header").alias("reason"))
        .union(too_wide.union(unclosed.select("file_id")).select("file_id", F.lit("bad_record")))
    )
    if unreadable is not None:
        faults = faults.union(unreadable.select("file_id", F.lit("unreadable")))
    faults = materialize_sized(faults.groupBy("file_id").agg(F.max("reason").alias("reason")))

    headers = materialize_sized(headers.join(faults, "file_id", "left_anti"))
    good = parsed.filter("first_line_no > 0").join(headers, "file_id").withColumn("_one", F.lit(1))
    numbered = running_scan(good, "file_id", "first_line_no", "_one", "record_no")
    values = F.transform("header", lambda _, i: null_if_token(F.get("fields", i)))
    return numbered.select("file_id", F.col("record_no").cast("long"), values.alias("values")), headers, faults


@dataclass
class Stack:
    """Files with different columns as one table.

    ``table`` has ``file_id``, ``record_no`` and ``columns``, which hold the
    texts under the headers' ``names``.  The two differ where Spark could not
    tell names apart.  ``left_out`` has ``file_id`` and ``reason``.
    """

    table: DataFrame
    names: list[str]
    columns: list[str]
    left_out: DataFrame


def column_names(names: list[str], taken: tuple[str, ...] = ("file_id", "record_no")) -> list[str]:
    """A column name for each header name, all different even if case doesn't count."""
    used, columns = set(taken), []
    for name in names:
        column, number = name or "unnamed", 2
        while column.lower() in used:
            column, number = f"{name or 'unnamed'}_{number}", number + 1
        used.add(column.lower())
        columns.append(column)
    return columns


def quoted(column: str) -> Column:
    """A column by its exact name, whatever characters that has."""
    return F.col("`" + column.replace("`", "``") + "`")


def stack_lines(lines: DataFrame, unreadable: DataFrame | None = None, unique: bool = False) -> Stack:
    """Stack files, given as ``file_id``, ``line_no`` and ``line``, by the names of their columns.

    The table has every column that any file names, in order of first
    appearance by ``file_id``.  Repeated records stay.  Null tokens are null,
    as is what a record or its file lacks.  ``unique`` promises that no line comes twice.
    """
    records, headers, faults = read_records(lines, unreadable, unique)
    repeated = headers.filter("size(array_distinct(header)) < size(header)")
    left_out = materialize_sized(faults.union(repeated.select("file_id", F.lit("repeated_name"))))
    headers = headers.join(left_out, "file_id", "left_anti")

    places = headers.select("file_id", F.posexplode("header").alias("place", "name"))
    firsts = places.groupBy("name").agg(F.min(F.struct("file_id", "place")).alias("first"))
    # A table's columns are part of its schema, which the driver holds in any case.
    names = [row.name for row in firsts.orderBy("first").collect()]
    columns = column_names(names)

    # Where each column's value lies in the file's records; null if the file lacks it.
    place = lambda name: F.nullif(F.array_position("header", name), F.lit(0)).cast("int") - 1
    own = headers.select("file_id", F.transform(F.array(*map(F.lit, names)).cast("array<string>"), place).alias("places"))
    value = lambda i: F.get("values", F.get("places", F.lit(i)))
    table = records.join(own, "file_id").select(
        "file_id",
        "record_no",
        *[value(i).alias(column, metadata={"header": name}) for i, (column, name) in enumerate(zip(columns, names))],
    )
    return Stack(table, names, columns, left_out)


def infer_types(stack: Stack) -> dict[str, str]:
    """Each column's type over all files: found per file, then widened to hold every file's values."""
    if not stack.columns:
        return {}
    shapes = [count.alias(f"{kind}_{i}") for i, c in enumerate(stack.columns) for kind, count in count_shapes(quoted(c)).items()]
    per_file = stack.table.groupBy("file_id").agg(*shapes)
    types = [shape_type(lambda kind, i=i: F.col(f"{kind}_{i}")).alias(f"t_{i}") for i in range(len(stack.columns))]
    over_files = per_file.select(*types).agg(*[F.collect_set(f"t_{i}") for i in range(len(stack.columns))])
    return dict(zip(stack.columns, map(widest_type, over_files.first())))


def typed_table(stack: Stack, types: dict[str, str]) -> DataFrame:
    """The stacked files with every column read as the type that ``types`` names."""
    return stack.table.withColumns({c: quoted(c).cast(kind) for c, kind in types.items() if kind != "string"})


def write_stack(stack: Stack) -> Stack:
    """Keep the stacked table as a Parquet table in the shared scratch space, and go on from there."""
    spark = stack.table.sparkSession
    path = scratch_path(spark, "stacked-files")
    stack.table.write.parquet(path)
    return Stack(spark.read.parquet(path), stack.names, stack.columns, stack.left_out)
