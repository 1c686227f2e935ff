"""Phrases whose words occur together more than apart, from exact counts of word n-grams.

Texts are cut into *chunks* of one language. A phrase of ``n`` words is two
overlapping phrases of ``n - 1`` words, so with every frequent phrase numbered,
the next longer one is a pair of 32-bit numbers: 64 bits, whatever the
vocabulary. A phrase can only be frequent if both its parts are, which keeps
the longer ones few.

Pairs are counted in *counting quotient filters*. An invertible permutation
scatters the 64-bit keys; the sorted keys of a chunk are then stored as a
quotient, their leading bits, in two bits a key, and the full remainder.
Nothing is lost, so counts are exact and the pair can be recovered from its
place. Filters are dealt to shards by the first bits of the quotient. The
permutation spreads keys evenly, and a phrase that is everywhere is one entry
per chunk, so shards are alike in size. Each shard merges its sorted filters,
numbers the frequent keys and tells every chunk the numbers of its own entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.operators.numbering import number_in_order
from scrubline.session import materialize, scratch_path

# Bytes of text that a task gathers before it makes chunks of them.
CHUNK_BYTES = 16 << 20
# Keys that a shard should meet at most, and the least number of shards.
SHARD_KEYS = 1 << 21
LEAST_SHARDS = 256

# The cut of a phrase with the lowest score, the first of equal ones.
WEAKEST_CUT = """
array_min(transform(
  transform(sequence(1, size(words) - 1), k -> struct(k, heads[k - 1] AS l, tails[size(words) - k - 1] AS r)),
  c -> struct(cast(f AS decimal(20,0)) * 2000000 div (c.l + c.r) AS score, c.k, c.l, c.r)
))
"""

# Up to so many languages, their sizes are broadcast, so that phrases aren't shuffled by language.
BROADCAST_LANGUAGES = 100_000

WORD, SPACE, BREAK = 0, 1, 2
_KINDS = np.full(256, WORD, dtype=np.uint8)
_KINDS[[0x09, 0x20]] = SPACE
_KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# An odd factor and its inverse modulo 2^64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_HALF = np.uint64(32)


def scatter(keys: np.ndarray) -> np.ndarray:
    """Permute 64-bit keys so that every bit of a key sways the leading ones."""
    for _ in range(2):
        keys = (keys ^ (keys >> _HALF)) * np.uint64(_FACTOR)
    return keys ^ (keys >> _HALF)


def gather(scattered: np.ndarray) -> np.ndarray:
    """The keys that :func:`scatter` permuted."""
    keys = scattered ^ (scattered >> _HALF)
    for _ in range(2):
        keys = keys * np.uint64(_INVERSE)
        keys = keys ^ (keys >> _HALF)
    return keys


def _remainder_bytes(n: int, shard_bits: int) -> tuple[int, int]:
    """Quotient bits of a filter of ``n`` keys, and the bytes of each remainder."""
    bits = max(1, n.bit_length() - 1)
    return bits, -(-(64 - shard_bits - bits) // 8)


def pack_filter(keys: np.ndarray, shard_bits: int) -> tuple[bytes, bytes]:
    """Sorted distinct keys that share their first ``shard_bits`` bits as (quotients, remainders).

    Quotients are written in unary: a one for every key, and a zero before the
    keys of each next quotient.
    """
    bits, width = _remainder_bytes(len(keys), shard_bits)
    own = keys << np.uint64(shard_bits)
    quotients = (own >> np.uint64(64 - bits)).astype(np.int64)
    marks = np.zeros(len(keys) + (1 << bits), dtype=np.uint8)
    marks[quotients + np.arange(len(keys))] = 1
    remainders = (own << np.uint64(bits)) >> np.uint64(shard_bits + bits)
    return np.packbits(marks).tobytes(), remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_filter(quotients: bytes, remainders: bytes, n: int, shard: int, shard_bits: int) -> np.ndarray:
    """The sorted keys that :func:`pack_filter` packed."""
    bits, width = _remainder_bytes(n, shard_bits)
    marks = np.unpackbits(np.frombuffer(quotients, dtype=np.uint8))
    leading = (np.flatnonzero(marks)[:n] - np.arange(n)).astype(np.uint64)
    whole = np.zeros((n, 8), dtype=np.uint8)
    whole[:, :width] = np.frombuffer(remainders, dtype=np.uint8).reshape(n, width)
    rest = np.uint64(64 - shard_bits - bits)
    return (np.uint64(shard) << np.uint64(64 - shard_bits)) | (leading << rest) | whole.view("<u8").ravel()


def encode(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of texts, their counts, and all texts as places in that list.

    Places count from 1; a 0 stands between the pieces that punctuation and
    line ends part.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    kinds = _KINDS[joined]
    in_word = kinds == WORD
    edges = np.flatnonzero(np.diff(in_word.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.py_buffer(_LOWER[joined[in_word]])
    words = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
    places = words.indices.to_numpy(zero_copy_only=False).astype(np.uint32) + np.uint32(1)
    pieces = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
    counts = np.bincount(places, minlength=len(words.dictionary) + 1)[1:]
    return words.dictionary.cast(pa.string()), counts, np.insert(places, np.flatnonzero(np.diff(pieces)) + 1, 0)


def _encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, texts in waiting.items():
            words, counts, items = encode(texts)
            row = [pa.array([number]), pa.array([lang]), _one_list(words), _one_list(counts), pa.array([items.tobytes()])]
            yield pa.RecordBatch.from_arrays(row, ["chunk", "lang", "words", "counts", "items"])
            number += 1
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.large_binary())):
            if text.is_valid:
                waiting.setdefault(lang.as_py(), []).append(text.as_py())
                size += len(waiting[lang.as_py()][-1]) + 1
            if size > CHUNK_BYTES:
                yield from flush()
                size = 0
    yield from flush()


def _one_list(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _pairs(items: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places where two numbered phrases overlap, and the scattered key of each pair."""
    numbers = np.frombuffer(items, dtype=np.uint32)
    places = np.flatnonzero((numbers[:-1] != 0) & (numbers[1:] != 0))
    left, right = numbers[places].astype(np.uint64), numbers[places + 1].astype(np.uint64)
    return places, scatter((left << _HALF) | right)


def _write(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def _count_pairs(chunks: DataFrame, least: int, shard_bits: int) -> DataFrame:
    """Count all pairs of neighbouring items over all chunks.

    Returns two kinds of rows per shard: for each chunk ``ids``, the number of
    each of its entries in order (0: not frequent), and for the shard itself
    ``frequent``, its pairs with at least ``least`` occurrences.
    """
    shards = 1 << shard_bits

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, items in zip(batch.column("chunk").to_pylist(), batch.column("items")):
                keys, counts = np.unique(_pairs(items.as_py())[1], return_counts=True)
                counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
                cuts = np.searchsorted(keys >> np.uint64(64 - shard_bits), np.arange(shards + 1))
                own = [(s, a, b) for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
                packed = [pack_filter(keys[a:b], shard_bits) for _, a, b in own]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([s for s, _, _ in own], pa.int32()),
                        pa.array([chunk] * len(own), pa.int64()),
                        pa.array([b - a for _, a, b in own], pa.int32()),
                        pa.array([q for q, _ in packed], pa.binary()),
                        pa.array([r for _, r in packed], pa.binary()),
                        pa.array([counts[a:b].tobytes() for _, a, b in own], pa.binary()),
                    ],
                    ["shard", "chunk", "n", "quotients", "remainders", "counts"],
                )

    def merge(filters: pa.Table) -> pa.Table:
        rows = filters.to_pylist()
        shard = rows[0]["shard"]
        keys = [unpack_filter(r["quotients"], r["remainders"], r["n"], shard, shard_bits) for r in rows]
        counts = [np.frombuffer(r["counts"], dtype=f"u{len(r['counts']) // r['n']}").astype(np.int64) for r in rows]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(totals, place, np.concatenate(counts))
        frequent = totals >= least
        # Numbers of all shards interleave, so they are distinct and nearly dense.
        numbers = np.where(frequent, np.cumsum(frequent) * shards + shard, 0)
        if numbers.max() >= 1 << 32:
            raise ValueError("too many frequent phrases to number in 32 bits: raise the least count")
        ends = np.cumsum([r["n"] for r in rows])
        ids = [numbers[place[end - r["n"] : end]].astype(np.uint32).tobytes() for end, r in zip(ends, rows)]
        pairs = gather(distinct[frequent])
        found = pa.StructArray.from_arrays(
            [
                pa.array(numbers[frequent]),
                pa.array((pairs >> _HALF).astype(np.int64)),
                pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                pa.array(totals[frequent]),
            ],
            ["id", "left", "right", "f"],
        )
        offsets = pa.array([0] * (len(rows) + 1) + [len(found)], pa.int32())
        return pa.table(
            {
                "shard": pa.array([shard] * (len(rows) + 1), pa.int32()),
                "chunk": pa.array([*(r["chunk"] for r in rows), None], pa.int64()),
                "ids": pa.array([*ids, None], pa.binary()),
                "frequent": pa.ListArray.from_arrays(offsets, found),
            }
        )

    filters = chunks.select("chunk", "items").mapInArrow(
        fill, "shard int, chunk long, n int, quotients binary, remainders binary, counts binary"
    )
    entry = "struct<id: long, left: long, right: long, f: long>"
    merged = filters.groupBy("shard").applyInArrow(merge, f"shard int, chunk long, ids binary, frequent array<{entry}>")
    return _write(merged, "phrase-counts")


def _number_pairs(chunks: DataFrame, counted: DataFrame) -> DataFrame:
    """The chunks with every pair of items replaced by its number."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, items, own in zip(batch.column("chunk").to_pylist(), batch.column("items"), batch.column("own")):
                places, keys = _pairs(items.as_py())
                ids = np.frombuffer(b"".join(shard["ids"] for shard in own.as_py()), dtype=np.uint32)
                numbers = np.zeros(len(items.as_py()) // 4 - 1, dtype=np.uint32)
                numbers[places] = ids[np.unique(keys, return_inverse=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([numbers.tobytes()])], ["chunk", "items"])

    # A chunk has as many entries as distinct pairs, in order of their shards.
    own = counted.filter("chunk is not null").groupBy("chunk")
    own = own.agg(F.array_sort(F.collect_list(F.struct("shard", "ids"))).alias("own"))
    return _write(chunks.join(own, "chunk").mapInArrow(number, "chunk long, items binary"), "phrase-numbers")


def _number_words(chunks: DataFrame, frequent: DataFrame) -> DataFrame:
    """The chunks with every word replaced by its number."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, items, own in zip(batch.column("chunk").to_pylist(), batch.column("items"), batch.column("own")):
                places = np.frombuffer(items.as_py(), dtype=np.uint32)
                numbers = np.zeros(int(places.max(initial=0)) + 1, dtype=np.uint32)
                at, ids = own.values.flatten()
                numbers[at.to_numpy() + 1] = ids.to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([numbers[places].tobytes()])], ["chunk", "items"])

    words = chunks.select("chunk", "lang", F.posexplode("words").alias("at", "word"))
    own = words.join(frequent, ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("at", "id")).alias("own"))
    joined = chunks.select("chunk", "items").join(own, "chunk")
    return _write(joined.mapInArrow(number, "chunk long, items binary"), "word-numbers")


def find_phrases(docs: DataFrame, least: int = 30, longest: int = 4, cover: int = 80) -> DataFrame:
    """Find the phrases of 2 to ``longest`` words that occur at least ``least`` times in a language.

    ``docs`` has ``text`` and ``lang``; a null text counts as empty and a null
    language as ``und``. Letters A-Z count as a-z. Phrases don't reach over
    punctuation or line ends; overlapping occurrences all count. A phrase is
    left out if a longer one that holds it has ``cover`` percent of its
    occurrences or more.

    Returns ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of the two parts at its weakest cut), ``n`` (all words of the
    language) and ``score``, two million times ``a / (l + r)`` rounded down.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    schema = "chunk long, lang string, words array<string>, counts array<long>, items binary"
    chunks = _write(texts.mapInArrow(_encode_chunks, schema), "word-chunks")
    per_chunk = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    sizes = materialize(per_chunk.groupBy("lang").agg(F.sum("n").alias("n")))
    words = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    counts = words.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f"))
    frequent = materialize(number_in_order(counts.filter(F.col("f") >= least), [F.col("lang"), F.col("word")], "id", start=1))

    total, languages = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if languages <= BROADCAST_LANGUAGES:
        sizes = F.broadcast(sizes)
    shard_bits = max(LEAST_SHARDS, total // SHARD_KEYS).bit_length() - 1
    own = F.array("f")
    # Heads and tails: how often the first and the last one, two, ... words of a phrase occur.
    known = frequent.select("id", "lang", F.array("word").alias("words"), own.alias("heads"), own.alias("tails"), "f")
    numbered = _number_words(chunks, frequent.select("lang", "word", "id"))
    found = []
    for length in range(2, longest + 1):
        counted = _count_pairs(numbered, least, shard_bits)
        if length < longest:
            numbered = _number_pairs(numbered, counted)
        pairs = counted.filter("chunk is null").select(F.inline("frequent"))
        if found:
            held = pairs.select(F.col("left").alias("id"), "f").union(pairs.select(F.col("right").alias("id"), "f"))
            found[-1] = found[-1].join(held.groupBy("id").agg(F.max("f").alias("longer")), "id", "left")
        left = known.select(F.col("id").alias("left"), "lang", "words", "heads")
        right = known.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "tails")
        joined = pairs.join(left, "left").join(right, "right")
        known = materialize(
            joined.select(
                "id",
                "lang",
                F.concat("words", F.array("last")).alias("words"),
                F.concat("heads", own).alias("heads"),
                F.concat("tails", own).alias("tails"),
                "f",
            )
        )
        found.append(known)

    phrases = found[-1].withColumn("longer", F.lit(None).cast("long"))
    for shorter in found[:-1]:
        phrases = phrases.unionByName(shorter)
    kept = phrases.filter(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(f as decimal(20,0)) * {cover}")
    scored = kept.withColumn("cut", F.expr(WEAKEST_CUT)).join(sizes, "lang")
    return scored.select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def best_phrases(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """Each language's ``most`` highest scores, ranked from 1; ties go to the more frequent, then the first phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
