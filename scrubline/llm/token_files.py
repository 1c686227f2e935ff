"""Token ids of a corpus as compact binary files, in document order.

Every file holds the documents of one range of document ids as one or more
segments, each followed by a line feed:

====================  ================================================
header                magic, bytes of the segment, documents (3 x u8)
document ids          i8 each; a null id is stored as the lowest i8
ids per document      u8 each
token ids             coded as in :mod:`scrubline.llm.rans`
====================  ================================================

The ids of one document stay in one segment. Files are written by Spark's own
text writer, so a retried task leaves one copy, and are read on any file
system that Spark reads.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm import rans
from scrubline.llm.word_tokens import shared_tokenizer
from scrubline.session import materialize

MAGIC = 0x3153474553444954  # "TIDSEGS1"
NULL_ID = -(1 << 63)

# Token ids after which a segment ends.
SEGMENT_IDS = 4_000_000
# Segments in a file. Their ids take four bytes each at most, so a file stays below the
# 2 GB that Spark can read at once.
FILE_SEGMENTS = 100

DIGEST = "part long, place long, doc_id long, n_tokens long, ids_crc32 long"


def pack_segment(doc_ids: list[int | None], texts_ids: list[bytes]) -> bytes:
    """One segment from the documents' ids and their token ids (unsigned 32-bit each)."""
    names = np.array([NULL_ID if i is None else i for i in doc_ids], dtype="<i8")
    lengths = np.fromiter(map(len, texts_ids), dtype="<u8", count=len(texts_ids)) // 4
    coded = rans.encode(np.frombuffer(b"".join(texts_ids), dtype="<u4"))
    size = 24 + names.nbytes + lengths.astype("<u8").nbytes + len(coded)
    header = np.array([MAGIC, size, len(names)], dtype="<u8")
    return b"".join([header.tobytes(), names.tobytes(), lengths.astype("<u8").tobytes(), coded])


def unpack_segments(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each segment's document ids, ids per document, and token ids in a row."""
    at = 0
    while at < len(data):
        magic, size, docs = np.frombuffer(data, "<u8", 3, at).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        names = np.frombuffer(data, "<i8", docs, at + 24)
        lengths = np.frombuffer(data, "<u8", docs, at + 24 + 8 * docs).astype(np.int64)
        yield names, lengths, rans.decode(data[at + 24 + 16 * docs : at + size])
        at += size + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize ``text`` of every document, add ``end_id`` and write the ids by ``doc_id``.

    File names ascend with the document ids; documents of equal id lie together
    in no set order, those without one come first. A null text counts as empty.
    """
    worker_tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_json)

    def segments(batches: Iterator) -> Iterator:
        tokenizer = worker_tokenizer()
        end = end_id.to_bytes(4, "little")
        names, ids, held = [], [], 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for name, text in zip(batch.column("doc_id").to_pylist(), texts):
                names.append(name)
                ids.append(tokenizer.encode(text.as_py() or b"") + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield pa.record_batch([pa.array([pack_segment(names, ids)])], ["segment"])
                    names, ids, held = [], [], 0
        if names:
            yield pa.record_batch([pa.array([pack_segment(names, ids)])], ["segment"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    packed = ordered.mapInArrow(segments, "segment binary")
    packed.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files under ``path``, in no set order.

    Columns: ``doc_id``, ``start`` (token ids before the document in the whole
    corpus), ``n_tokens`` and ``ids_crc32`` (CRC-32 of the document's ids as
    little-endian unsigned 32-bit integers).
    """

    def digests(batches: Iterator) -> Iterator:
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                # Spark numbers the tasks that write files, and each task's files.
                task, number = re.match(r"part-(\d+)-.*-c(\d+)", name).groups()
                part = (int(task) << 32) + int(number)
                place = 0
                for names, lengths, ids in unpack_segments(content.as_py()):
                    ends = np.cumsum(lengths)
                    flat = memoryview(ids.astype("<u4")).cast("B")
                    sums = [zlib.crc32(flat[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(names), part)),
                            pa.array(place + ends - lengths),
                            pa.array(names, mask=names == NULL_ID),
                            pa.array(lengths),
                            pa.array(sums, pa.int64()),
                        ],
                        ["part", "place", "doc_id", "n_tokens", "ids_crc32"],
                    )
                    place += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    docs = materialize(named.mapInArrow(digests, DIGEST))
    sizes = docs.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return docs.join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
