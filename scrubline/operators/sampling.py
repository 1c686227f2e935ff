"""Seeded sampling and shuffling of numbered rows.

Every decision depends only on the seed and the row number, through
``xxhash64(seed, row_id)``: the same seed and input give the same rows on
any partitioning or cluster size, and a different seed gives an
independent pseudo-random draw.

* ``exact_sample`` keeps exactly ``round(f * N)`` rows (round half to even):
  the rows with the smallest hashes.  A histogram of hash prefixes finds the
  bucket holding the cut; buckets below it are kept whole, and only the
  rows of that one bucket are ranked.  No global sort takes place.
* ``bernoulli_sample`` keeps each row independently with probability ``p``
  in one pass.
* ``disjoint_sample`` draws any of a series of samples that never share a
  row, each without knowing the others: a row's place in a keyed permutation
  is computed from its own number.
* ``shuffle_positions`` numbers all rows in hash order: a seeded uniform
  permutation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from scrubline.operators.numbering import block_bits, dense_number, hash_block
from scrubline.session import materialize

DEFAULT_FRACTION = 0.08
DEFAULT_SEED = 42


def sample_size(n_rows: int, fraction: float) -> int:
    """round(fraction * n_rows), half to even, on the decimal value of ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    return round(Fraction(str(fraction)) * n_rows)


def row_hash(seed: int, id_col: str = "row_id"):
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(id_col))


def exact_sample(
    numbered: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    id_col: str = "row_id",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exactly ``round(fraction * N)`` rows of ``numbered``, a seeded uniform choice.

    With ``group_cols`` each group gets its own quota, ``round(fraction *
    N_group)``, as if it were sampled alone.  ``numbered`` must carry ids in
    ``id_col`` that are distinct within a group.  Columns are returned
    unchanged.

    The cut is found on a histogram of hash prefixes per group (a table of
    at most groups x 2^bits rows); whole buckets below the cut are kept and
    only the rows of each group's cut bucket are ranked.
    """
    cols = numbered.columns
    groups = list(group_cols)
    n_rows = numbered.count()
    bits = block_bits(n_rows, target=1 << 12)
    hashed = numbered.withColumn("_h", row_hash(seed, id_col)).withColumn("_bucket", hash_block(F.col("_h"), bits))
    if not groups:
        hashed, groups = hashed.withColumn("_all", F.lit(0)), ["_all"]

    hist = hashed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_group = Window.partitionBy(*groups)
    quota = F.bround(F.sum("_cnt").over(whole_group).cast("decimal(38,0)") * F.lit(Decimal(str(fraction))), 0)
    hist = hist.select(
        *groups, "_bucket", "_cnt",
        (F.sum("_cnt").over(before) - F.col("_cnt")).alias("_below"),
        quota.cast("bigint").alias("_k"),
    )
    # Per group: the bucket in which its cut falls, and how many rows of it to keep.
    cuts = materialize(
        hist.filter((F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_cnt") >= F.col("_k"))).select(
            *groups, F.col("_bucket").alias("_cut"), (F.col("_k") - F.col("_below")).alias("_need")
        )
    )
    # One row per group; adaptive execution broadcasts it on its measured size.
    marked = hashed.join(cuts, groups, "inner")
    whole = marked.filter(F.col("_bucket") < F.col("_cut"))
    rank = Window.partitionBy(*groups, "_bucket").orderBy("_h", id_col)
    edge = (
        marked.filter(F.col("_bucket") == F.col("_cut"))
        .withColumn("_r", F.row_number().over(rank))
        .filter(F.col("_r") <= F.col("_need"))
    )
    return whole.select(*cols).unionByName(edge.select(*cols))


def bernoulli_sample(
    numbered: DataFrame, p: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED, id_col: str = "row_id"
) -> DataFrame:
    """Each row kept independently with probability ``p``, in one pass."""
    u = row_hash(seed, id_col).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return numbered.filter(u < F.lit(p))


def _hashed(numbers: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64`` of 64-bit integers behind what ``seed`` is the hash of."""
    turned = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))
    mixed = seed + np.uint64(0x27D4EB2F165667C5 + 8) ^ turned(numbers * np.uint64(0xC2B2AE3D27D4EB4F), 31) * np.uint64(0x9E3779B185EBCA87)
    mixed = turned(mixed, 27) * np.uint64(0x9E3779B185EBCA87) + np.uint64(0x85EBCA77C2B2AE63)
    mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    return mixed ^ mixed >> np.uint64(32)


def permuted(number: Column, size: int, seed: int = DEFAULT_SEED) -> Column:
    """The place of ``number`` in a seeded permutation of 0 to ``size - 1``.

    Every round pairs the places ``x`` and ``k - x`` (modulo ``size``) and swaps
    a pair if a bit that both share, hashed from the larger one, says so.  Each
    round is a permutation whatever the size, so all rounds together are.  A task
    takes many numbers through a round at once.
    """
    rounds = 5 * max(1, size.bit_length())
    # What is the same for all numbers: a round's key, and the hash of seed and round.
    seeded = F.xxhash64(F.lit(seed).cast("bigint"), F.col("id").cast("int")).alias("key")
    shared = F.xxhash64(F.lit(seed).cast("bigint"), (F.col("id") + 1).cast("int")).alias("behind")
    turns = [(row.key % size, row.behind) for row in SparkSession.active().range(rounds).select("id", seeded, shared).orderBy("id").collect()]

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            places = numbers.to_numpy(zero_copy_only=False).astype(np.int64)
            for key, behind in turns:
                others = key - places
                others += (others < 0) * size
                swap = _hashed(np.maximum(places, others).view(np.uint64), np.array([behind]).view(np.uint64)) & np.uint64(1)
                places = np.where(swap.astype(bool), others, places)
            yield pa.array(places)

    # Spark computes a function again for a filter on its result, unless it might then differ.
    return F.arrow_udf(place, LongType()).asNondeterministic()(number.cast("bigint"))


def disjoint_sample(
    numbered: DataFrame,
    n_rows: int,
    which: Sequence[int] = (0,),
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    id_col: str = "row_id",
) -> DataFrame:
    """The samples numbered ``which`` of a series without common rows, with ``sample_no``.

    ``numbered`` has the numbers 0 to ``n_rows - 1`` in ``id_col``.  Sample
    ``s`` takes the places from ``round(s * fraction * n_rows)`` to the start of
    the next in a seeded permutation, so it is the same whether drawn alone or
    with others.  One pass, without a sort or a shuffle.
    """
    starts = {s: (round(s * Fraction(str(fraction)) * n_rows), round((s + 1) * Fraction(str(fraction)) * n_rows)) for s in which}
    if any(s < 0 or (s + 1) * Fraction(str(fraction)) > 1 for s in which):
        raise ValueError("the samples asked for do not fit into the rows")
    place = permuted(F.col(id_col), max(1, n_rows), seed)
    sample_no = F.coalesce(*[F.when((F.col("_place") >= a) & (F.col("_place") < b), s) for s, (a, b) in starts.items()])
    placed = numbered.withColumn("_place", place).withColumn("sample_no", sample_no)
    return placed.filter("sample_no is not null").drop("_place")


def shuffle_positions(
    numbered: DataFrame, seed: int = DEFAULT_SEED, id_col: str = "row_id", position_col: str = "position"
) -> DataFrame:
    """Every row with a position 0..N-1 of a seeded uniformly random order."""
    n_rows = numbered.count()
    bits = block_bits(n_rows)
    hashed = numbered.withColumn("_h", row_hash(seed, id_col))
    # Ids are distinct, so there are no copies to collapse.
    out = dense_number(hashed, ["_h", id_col], [hash_block(F.col("_h"), bits)], position_col, unique=True)
    return out.drop("_h")
