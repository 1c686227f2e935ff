"""Gap-free numbering of rows in a given order, without a single-task sort.

A global ``row_number()`` sorts every row in one task.  Here the order is
split into *blocks*, a coarsening of the order given by ``block_cols``
(for example ``file_id`` and ``line_no div 65536``, or the top bits of a
hash): every row of a lower block sorts before every row of a higher one.

1. Rows equal in every column are collapsed into *runs* with a copy count.
   The aggregation combines map-side, so even a group of copies holding a
   large share of all rows costs one partial row per task.
2. Block totals (one row per block) are sorted by range over many tasks and
   get their offsets in two levels: from the totals of earlier ranges, and
   from the earlier blocks of their own range.
3. Inside a block, runs get their offset from a window partitioned by the
   block, whose size is bounded by the block width.
4. Runs are expanded back into rows; a huge run is first cut into chunks
   that are spread over tasks, so no task expands more than one chunk.

The runs table is checkpointed: numbering is deterministic (every window
orders by all columns), and later reads neither recompute it nor see it
change if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.session import materialize

# Largest number of copies one task expands at once.
EXPAND_CHUNK = 1 << 20

# Positions in one of Spark's bitmaps (4 KB), and the bitmaps' blocks that are sent to all tasks at most.
BITMAP = 1 << 15
SENT_BLOCKS = 1 << 14

# Positions in a slice of a bitmap, as rows look them up.
SLICE = 1 << 12


def number_runs(
    df: DataFrame,
    order_cols: Sequence[str],
    block_cols: Sequence[Column],
    start: int = 0,
    unique: bool = False,
) -> DataFrame:
    """Collapse identical rows into runs and give each run its first number.

    Returns the columns of ``df`` plus ``_start`` (first number of the run)
    and ``_n`` (its copy count), checkpointed.  ``block_cols`` must be
    expressions over ``df`` that never decrease along ``order_cols``.
    ``unique`` promises that no two rows share their ``order_cols`` values;
    the collapse is then skipped and every row is a run of one.
    """
    cols = df.columns
    blocks = [b.alias(f"_b{i}") for i, b in enumerate(block_cols)]
    bnames = [f"_b{i}" for i in range(len(blocks))]

    # Runs that tie on ``order_cols`` are ordered by a hash of the whole row:
    # one long to sort instead of every column.  The runs table is
    # checkpointed, so whatever order it fixes is the one every reader sees.
    if unique:
        runs = df.select(*cols, F.lit(1).cast("bigint").alias("_n"), *blocks)
        total_order = list(order_cols)
    else:
        runs = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).select(
            *cols, "_n", *blocks, F.xxhash64(*cols).alias("_tie")
        )
        total_order = [*order_cols, "_tie"]

    offsets = block_offsets(runs, bnames, start)
    inner = Window.partitionBy(*bnames).orderBy(*total_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = runs.withColumn("_local", F.sum("_n").over(inner) - F.col("_n"))
    numbered = local.join(offsets, bnames, "inner").select(
        *cols, (F.col("_boff") + F.col("_local")).alias("_start"), "_n"
    )
    return materialize(numbered)


def block_offsets(runs: DataFrame, bnames: list[str], start: int) -> DataFrame:
    """First number of every block: (block columns..., ``_boff``).

    The table of blocks is sorted by range over many tasks.  A block's offset
    is the total of the ranges before its own, a table of one row per range,
    plus a running sum inside the range.
    """
    totals = runs.groupBy(*bnames).agg(F.sum("_n").alias("_bn")).orderBy(*bnames)
    ranged = materialize(totals.withColumn("_range", F.spark_partition_id()))
    ranges = ranged.groupBy("_range").agg(F.sum("_bn").alias("_rn"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = ranges.select("_range", (F.coalesce(F.sum("_rn").over(earlier), F.lit(0)) + start).alias("_roff"))
    inside = Window.partitionBy("_range").orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_bl", F.coalesce(F.sum("_bn").over(inside), F.lit(0)))
    # One row per range; adaptive execution picks the join.
    return local.join(range_offsets, "_range").select(*bnames, (F.col("_roff") + F.col("_bl")).alias("_boff"))


def expand_runs(runs: DataFrame, id_col: str) -> DataFrame:
    """One row per copy of each run, numbered ``_start`` .. ``_start + _n - 1`` in ``id_col``."""
    cols = [c for c in runs.columns if c not in ("_start", "_n")]
    small = runs.filter(F.col("_n") <= EXPAND_CHUNK).select(
        *cols, "_start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias("_i")
    )
    chunk = F.lit(EXPAND_CHUNK).cast("bigint")
    big = (
        runs.filter(F.col("_n") > EXPAND_CHUNK)
        .select(*cols, "_start", "_n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))).alias("_c"))
        .repartition(F.col("_start"), F.col("_c"))
        .select(
            *cols,
            "_start",
            F.explode(
                F.sequence(F.col("_c") * chunk, F.least(F.col("_n"), (F.col("_c") + 1) * chunk) - 1)
            ).alias("_i"),
        )
    )
    both = small.unionByName(big)
    return both.select((F.col("_start") + F.col("_i")).alias(id_col), *cols)


def dense_number(
    df: DataFrame,
    order_cols: Sequence[str],
    block_cols: Sequence[Column],
    id_col: str,
    start: int = 0,
    unique: bool = False,
) -> DataFrame:
    """Number every row of ``df`` ``start .. start + N - 1`` in ``order_cols`` order.

    Rows equal in every column are interchangeable and get consecutive
    numbers.  ``unique`` promises distinct ``order_cols`` (no copies to
    collapse).  See the module notes for how the work is spread.
    """
    return expand_runs(number_runs(df, order_cols, block_cols, start, unique), id_col)


def number_in_place(df: DataFrame, key: str, position: str, id_col: str) -> DataFrame:
    """Number the rows of ``df`` 0..N-1 by ``key``, then ``position``, where they are read.

    For wide rows: only the two columns are shuffled. ``position`` is an integer, and
    rows equal in both columns are copies, which get consecutive numbers. Rows without
    a key or position are counted, but left out.

    The positions with one row are kept as bitmaps, and how many rows the others have
    as a bitmap for each binary digit of that number. A row's own number follows from
    the bits before its position. The bitmaps are cut into slices that know the number
    they start with, so that a row counts few bits. Only rows with copies are moved, to
    tell these apart.
    """
    block, bit = F.floor(F.col(position) / BITMAP), F.pmod(F.col(position), F.lit(BITMAP))
    counts = df.groupBy(key, position).agg(F.count(F.lit(1)).alias("_n")).select(key, block.alias("_block"), bit.alias("_bit"), "_n")
    # The digits of a number of copies; null stands for a single row.
    digits = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda digit: F.call_function("getbit", F.col("_n"), digit) == 1)
    counts = materialize(
        counts.withColumn("_digit", F.explode(F.when(F.col("_n") == 1, F.array(F.lit(None).cast("int"))).otherwise(digits)))
        .groupBy(key, "_block", "_digit")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"), F.sum(F.expr("shiftleft(1L, coalesce(_digit, 0))")).alias("_rows"))
    )
    offsets = block_offsets(counts.withColumnRenamed("_rows", "_n"), [key, "_block"], 0)
    bitmaps = counts.groupBy(key, "_block").agg(
        F.coalesce(F.max(F.when(F.col("_digit").isNull(), F.col("_bits"))), F.lit(bytes(BITMAP // 8))).alias("_once"),
        F.collect_list(F.when(F.col("_digit").isNotNull(), F.struct("_digit", "_bits"))).alias("_digits"),
    )
    blocks = materialize(bitmaps.join(offsets, [key, "_block"]))

    shifted = lambda n, by: F.call_function("shiftleft", n, by)
    add_up = lambda ones: F.aggregate("_digits", F.lit(0).cast("long"), lambda sum, d: sum + shifted(ones(d["_bits"]).cast("long"), d["_digit"]))
    first = F.col("_slice") * (SLICE // 8)
    earlier = lambda bits: F.bitmap_count(F.substring(bits, F.lit(1), first))
    cut = lambda bits: F.substring(bits, first + 1, F.lit(SLICE // 8))
    slices = blocks.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(BITMAP // SLICE - 1)))).select(
        key,
        (F.col("_block") * (BITMAP // SLICE) + F.col("_slice")).alias("_block"),
        (F.col("_boff") + earlier(F.col("_once")) + add_up(earlier)).alias("_boff"),
        cut(F.col("_once")).alias("_once"),
        F.transform("_digits", lambda d: d.withField("_bits", cut(d["_bits"]))).alias("_digits"),
    )
    n_blocks, with_copies = blocks.agg(F.count(F.lit(1)), F.count_if(F.size("_digits") > 0)).first()
    if n_blocks <= SENT_BLOCKS:
        slices = F.broadcast(slices)

    whole, rest = F.floor(F.col("_bit") / 8).cast("int"), (F.col("_bit") % 8).cast("int")
    byte = lambda bits: F.conv(F.hex(F.substring(bits, whole + 1, F.lit(1))), 16, 10).cast("int")
    here = lambda bits: F.call_function("getbit", byte(bits), rest)
    before = lambda bits: F.bitmap_count(F.substring(bits, F.lit(1), whole)) + F.bit_count(byte(bits).bitwiseAND(shifted(F.lit(1), rest) - 1))
    at = {"_block": F.floor(F.col(position) / SLICE), "_bit": F.pmod(F.col(position), F.lit(SLICE))}
    placed = df.withColumns(at).join(slices, [key, "_block"])
    number = F.col("_boff") + before(F.col("_once")) + add_up(before)
    single = placed.filter(here(F.col("_once")) == 1).select(number.alias(id_col), *df.columns)
    if not with_copies:
        return single
    copied = placed.filter(here(F.col("_once")) == 0).select(*df.columns, number.alias("_start"), add_up(here).alias("_n"))
    return single.unionByName(expand_runs(copied.dropDuplicates([key, position]), id_col))


def hash_block(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash, as a block key preserving the hash order."""
    return F.shiftright(h, 64 - bits) if bits > 0 else F.lit(0)


def block_bits(n_rows: int, target: int = 1 << 16) -> int:
    """Hash-prefix width giving blocks of about ``target`` rows (at most 2^20 blocks)."""
    bits = 0
    while bits < 20 and (n_rows >> bits) > target:
        bits += 1
    return bits


def running_scan(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = False,
    width: int = 1 << 16,
) -> DataFrame:
    """Running sum or max of ``value`` within each ``key``, in ``order`` order.

    ``order`` must be an integer position (a line number).  The scan is split
    into blocks of ``width`` positions: block totals are scanned on the small
    table of blocks and carried into a window over each block, so no task
    holds more than one block even when one key holds most rows.
    ``inclusive`` includes the current row; the exclusive sum of the first
    row is 0 and the exclusive max is null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = df.withColumn("_blk", F.floor(F.col(order) / width))
    totals = d.groupBy(key, "_blk").agg(agg(value).alias("_bv"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: adaptive execution broadcasts it on its measured size.
    carry = totals.select(key, "_blk", agg("_bv").over(earlier).alias("_carry"))
    upto = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    local = d.withColumn("_loc", agg(value).over(upto)).join(carry, [key, "_blk"], "inner")
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_loc"), F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), F.col("_loc"))
    return local.withColumn(out, combined).drop("_blk", "_carry", "_loc")


def number_in_order(df: DataFrame, order: Sequence[Column], id_col: str, start: int = 0) -> DataFrame:
    """Number the rows of ``df`` ``start ..`` in a total ``order``, with a distributed sort.

    For tables whose rows are distinct in ``order`` (such as aggregated
    keys).  The sort range-partitions the rows; ``monotonically_increasing_id``
    taken right after it holds each row's partition and its position inside
    the sorted partition.  The result is written once, then each partition's
    offset comes from a table of one row per partition.
    """
    mask = (1 << 33) - 1
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_c").over(before) - F.col("_c") + F.lit(start)).alias("_off"))
    # One row per partition of the sort; adaptive execution broadcasts it.
    out = tagged.join(offsets, "_pid").withColumn(id_col, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)))
    return out.drop("_pid", "_mid", "_off")
