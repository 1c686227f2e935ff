"""A filter of fixed size that tells rows which may matter from those which can't.

It has one bit for each of ``FILTER_BITS`` hashes, set where a wanted id has
that hash. However many ids there are, tasks get the same few megabytes: a
fuller filter lets more rows pass and is never wrong about the others. An
exact join follows, which then moves little.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26  # 8 MB


def place(key: Column) -> Column:
    """The bit of an id, counted from 1 as Spark's bitmaps do."""
    return place_of_hash(F.xxhash64(key))


def place_of_hash(hashed: Column | np.ndarray) -> Column | np.ndarray:
    """The same for ids that are hashes already, as a column or in an array."""
    lowest = FILTER_BITS - 1
    return (hashed & lowest if isinstance(hashed, np.ndarray) else hashed.bitwiseAND(F.lit(lowest))) + 1


def _bitmaps(wanted: DataFrame, places: Callable[[Column], Column] = place) -> DataFrame:
    """The filter for the first column of ``wanted``, in chunks of equal size."""
    bit = places(F.col(wanted.columns[0]))
    return wanted.groupBy(F.bitmap_bucket_number(bit).alias("_chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")
    )


def may_match(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in the first column of ``wanted``, and few others."""
    bit = F.bitmap_bit_position(place(F.col(key)))
    held = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = df.join(F.broadcast(_bitmaps(wanted)), F.bitmap_bucket_number(place(F.col(key))) == F.col("_chunk"))
    return met.filter(F.getbit(held, (bit % 8).cast("int")) == 1).select(df.columns)


def marked(wanted: DataFrame, places: Callable[[Column], Column] = place) -> np.ndarray:
    """The whole filter as bytes, for :func:`passes` in Python tasks."""
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for chunk, held in _bitmaps(wanted, places).collect():
        own = np.frombuffer(held, dtype=np.uint8)
        bits[(chunk - 1) * len(own) : chunk * len(own)] = own
    return bits


def passes(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits at ``places``, as of :func:`place`, are set."""
    at = places - 1
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
