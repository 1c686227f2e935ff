"""Ingesting export files listed by URI.

The ``export_files`` table lists where each file was published and how it
is compressed.  Files are fetched by executor tasks, one task per file (a
compressed stream cannot be split), decompressed by codec and emitted as
(file_id, line_no, line) rows in bounded chunks, so no file is ever held
whole in memory.  The lines then go through the same record parser as any
other export text.

Files on a Hadoop file system (``hdfs://``, ``s3a://``, ``abfss://``,
``gs://``, ``file://``...) that are plain, gzip or bzip2 with the matching
file suffix are read by Spark's own text reader instead: it splits plain
files across tasks and needs no Python.  Other files there (zstd, xz, zip,
suffixes that do not match the codec) come as bytes through Spark and are
unpacked by Python tasks, which also fetch ``http(s)://`` files.  A file that cannot be fetched or decoded
produces no lines and one row in the failure report.
"""

from __future__ import annotations

import bz2
import gzip
import io
import itertools
import lzma
import shutil
import sys
import tempfile
import urllib.request
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import materialize
from scrubline.sources.csv_text import parse_export_lines

# The fetch functions run in Python workers: ship this module's code with
# the task instead of requiring the package to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_CHUNK = 65_536
FETCH_TIMEOUT_SECONDS = 60

FETCHED_SCHEMA = "file_id bigint, line_no bigint, line string, error string"


def _open(uri: str | io.BytesIO):
    return urllib.request.urlopen(uri, timeout=FETCH_TIMEOUT_SECONDS) if isinstance(uri, str) else uri


def _decoded(raw, codec: str | None):
    if codec in (None, "", "none"):
        return raw
    if codec == "gzip":
        return gzip.GzipFile(fileobj=raw)
    if codec == "bzip2":
        return bz2.BZ2File(raw)
    if codec == "xz":
        return lzma.LZMAFile(raw)
    raise ValueError(f"unknown codec {codec!r}")


def _unpack_zstd(raw, target) -> None:
    """Decompress frame by frame: the library's stream reader takes a cut file for a whole one."""
    import zstandard

    frame = zstandard.ZstdDecompressor().decompressobj()
    while chunk := raw.read(1 << 16):
        while chunk:
            if frame.eof:
                frame = zstandard.ZstdDecompressor().decompressobj()
            target.write(frame.decompress(chunk))
            chunk = frame.unused_data
    if not frame.eof:
        raise EOFError("the compressed file is cut short")


def _unpack(raw, codec: str | None, target, one_member: bool = False) -> None:
    """Write the whole decompressed file to ``target``; an incomplete file raises an error.

    The members of a zip archive are parts of one file: a later member's
    header line must repeat the first one's, and is left out. With ``one_member``, an
    archive must hold exactly one file.
    """
    if codec == "zstd":
        _unpack_zstd(raw, target)
        return
    if codec != "zip":
        shutil.copyfileobj(_decoded(raw, codec), target)
        return
    with tempfile.TemporaryFile() as packed:
        shutil.copyfileobj(raw, packed)
        archive = zipfile.ZipFile(packed)
        names = [name for name in archive.namelist() if not name.endswith("/")]
        if one_member and len(names) != 1:
            raise ValueError(f"the archive holds {len(names)} files")
        header = None
        for name in names:
            with archive.open(name) as member:
                first = member.readline()
                if header is None:
                    header = first.rstrip(b"\r\n")
                    target.write(first)
                elif first.rstrip(b"\r\n") != header:
                    raise ValueError(f"member {name!r} has another header")
                last = first
                for last in member:
                    target.write(last)
                if not last.endswith(b"\n"):
                    target.write(b"\n")


def _file_lines(file_id: int, uri: str | io.BytesIO, codec: str | None, one_member: bool = False) -> Iterator[pd.DataFrame]:
    """Chunks of one file's lines (line feed removed; a CR before it is kept).

    The file is fetched, decompressed and decoded to its end before the first
    line is given out, so a file that fails gives a report and no lines.
    """
    with tempfile.TemporaryFile() as whole:
        try:
            with _open(uri) as raw:
                _unpack(raw, codec, whole, one_member)
            whole.seek(0)
            text = io.TextIOWrapper(whole, encoding="utf-8", newline="\n")
            while text.read(1 << 20):
                pass
        except Exception as exc:
            # Reported per file; one unreadable file never stops the others.
            yield pd.DataFrame(
                {"file_id": [file_id], "line_no": [None], "line": [None], "error": [f"{type(exc).__name__}: {exc}"]}
            )
            return
        text.seek(0)
        start = 0
        while chunk := [line.removesuffix("\n") for line in itertools.islice(text, LINES_PER_CHUNK)]:
            yield _frame(file_id, start, chunk)
            start += len(chunk)


def _frame(file_id: int, start: int, lines: list[str]) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame(
        {"file_id": [file_id] * n, "line_no": range(start, start + n), "line": lines, "error": [None] * n}
    )


def read_packed_lines(files: DataFrame, one_member: bool = False) -> DataFrame:
    """Lines, or the error, of whole files given as ``file_id``, ``codec`` and ``content`` (their bytes).

    With ``one_member``, a zip archive must hold exactly one file.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, codec, content in batch[["file_id", "codec", "content"]].itertuples(index=False):
                yield from _file_lines(int(file_id), io.BytesIO(content), codec, one_member)

    return files.select("file_id", "codec", "content").mapInPandas(unpack, FETCHED_SCHEMA)


def _fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, uri, codec in batch[["file_id", "file_uri", "codec"]].itertuples(index=False):
            yield from _file_lines(int(file_id), uri, codec)


# File systems Spark reads directly, and the codecs it decodes by file suffix
# without native libraries.
HADOOP_SCHEMES = ("file:", "hdfs:", "s3a:", "s3:", "abfs:", "abfss:", "gs:", "wasb:", "wasbs:")
SPARK_CODEC_SUFFIXES = {"gzip": ".gz", "bzip2": ".bz2"}
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".xz", ".zip", ".deflate", ".lz4", ".snappy")


def _on_hadoop(uri: F.Column) -> F.Column:
    return F.lower(uri).rlike("^(" + "|".join(HADOOP_SCHEMES) + ")")


def _read_by_spark(uri: F.Column, codec: F.Column) -> F.Column:
    plain = codec.isNull() & ~F.lower(uri).rlike("(" + "|".join(x.replace(".", r"\.") for x in COMPRESSED_SUFFIXES) + ")$")
    suffixed = F.lit(False)
    for name, suffix in SPARK_CODEC_SUFFIXES.items():
        suffixed = suffixed | ((codec == name) & F.lower(uri).endswith(suffix))
    return _on_hadoop(uri) & (plain | suffixed)


def _spark_path(uri: F.Column) -> F.Column:
    """The form Spark reports a file path in (``file:///x`` is ``file:/x``)."""
    return F.regexp_replace(uri, "^file://(?=/)", "file:")


def _existing(spark, paths: list[str]) -> list[str]:
    """The paths that exist, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        try:
            if hpath.getFileSystem(conf).exists(hpath):
                out.append(p)
        except Exception:
            # No file system for the scheme, or no access: reported as missing.
            continue
    return out


def _listed_paths(files: DataFrame) -> tuple[DataFrame, list[str]]:
    """The listing with the paths that Spark reports, and those of them that exist.

    Spark's readers take paths from the driver and fail if one is missing.
    """
    listing = files.withColumn("_path", _spark_path(F.col("file_uri")))
    return listing, _existing(files.sparkSession, [r["_path"] for r in listing.select("_path").distinct().collect()])


def _not_found(listing: DataFrame, found: DataFrame) -> DataFrame:
    return listing.join(found, "file_id", "left_anti").select("file_id", F.lit("missing or empty file").alias("reason"))


def read_listed_with_spark(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, failures) for listed files that Spark's text reader decodes.

    Lines are numbered straight from the scan and only then mapped to the
    listing's ``file_id`` by path.
    """
    from scrubline.sources.csv_files import number_text_lines

    spark = files.sparkSession
    listing, paths = _listed_paths(files)
    if paths:
        raw = spark.read.option("lineSep", "\n").text(paths)
        numbered = number_text_lines(raw, keep_path=True).drop("file_id")
        lines = numbered.join(listing, "_path", "inner").select("file_id", "line_no", "line")
    else:
        lines = spark.createDataFrame([], "file_id bigint, line_no bigint, line string")
    return lines, _not_found(listing, lines.select("file_id").distinct())


def read_listed_packed(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fetched, missing) for listed files on a Hadoop file system that Spark's text reader can't decode.

    Their bytes come through Spark, so any store that it reads will do.
    """
    listing, paths = _listed_paths(files)
    if not paths:
        return files.sparkSession.createDataFrame([], FETCHED_SCHEMA), _not_found(listing, listing.limit(0))
    content = files.sparkSession.read.format("binaryFile").load(paths).select(F.col("path").alias("_path"), "content")
    packed = content.join(listing, "_path")
    return read_packed_lines(packed), _not_found(listing, packed.select("file_id"))


def fetch_export_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, failures) for the files listed in ``files`` (file_id, file_uri, codec).

    Spark reads what lies on a Hadoop file system; other files are spread one
    per task, so downloads run in parallel across the cluster.  Each file is
    downloaded or unpacked once, and its lines are kept.
    """
    listed = files.select("file_id", "file_uri", "codec")
    by_spark = _read_by_spark(F.col("file_uri"), F.col("codec"))
    on_hadoop = _on_hadoop(F.col("file_uri"))
    lines, failures = read_listed_with_spark(listed.filter(by_spark))
    packed, missing = read_listed_packed(listed.filter(on_hadoop & ~by_spark))
    remote = listed.filter(~on_hadoop)
    spread = remote.repartition(max(1, remote.count()), "file_id")
    fetched = materialize(packed.union(spread.mapInPandas(_fetch_partition, FETCHED_SCHEMA)))
    failed = fetched.filter(F.col("error").isNotNull()).select("file_id", F.col("error").alias("reason"))
    return (
        fetched.filter(F.col("error").isNull()).select("file_id", "line_no", "line").unionByName(lines),
        failed.unionByName(failures).unionByName(missing),
    )


def ingest_listed_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, failed files) of the export files listed by URI, parsed as one data set."""
    lines, failures = fetch_export_lines(files)
    records, rejected = parse_export_lines(lines)
    failed = failures.unionByName(rejected.select("file_id", "reason"))
    return records, failed
