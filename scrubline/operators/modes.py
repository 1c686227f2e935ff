"""Most-common-value statistics per group, and imputation from them.

All statistics start from one aggregation of (group, value) pair counts.
Spark combines that aggregation map-side, so a group holding a large share of
the rows never reaches a single task: each task ships only its local pair
counts.  The mode is then picked by a second aggregation over the pair
counts with ``min(struct(-count, value))``, which orders by count descending
and then by value ascending.  Spark compares strings by their UTF-8 bytes,
which is code-point order, so ties resolve to the lowest code point ('Z'
before 'a').

Group keys may be null (a missing animal type forms its own group); the
joins back onto the records use null-safe equality for that reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import materialize_sized


def _keys(group: str | Sequence[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def value_pair_counts(df: DataFrame, group: str | Sequence[str], target: str) -> DataFrame:
    """Rows per (group..., target) with ``count``; null targets form their own pair."""
    keys = _keys(group)
    return df.groupBy(*keys, target).agg(F.count(F.lit(1)).alias("count"))


def group_mode_table(
    df: DataFrame,
    group: str | Sequence[str],
    target: str,
    *,
    mode_col: str = "mode",
    count_col: str = "mode_count",
    rows_col: str | None = "group_rows",
    missing_col: str | None = None,
    keep_without_mode: bool = False,
) -> DataFrame:
    """One row per group: its most frequent non-null ``target`` and that count.

    ``rows_col`` (when given) counts all rows of the group, null targets
    included; ``missing_col`` (when given) counts the rows whose target is
    null.  Groups whose targets are all null are dropped unless
    ``keep_without_mode``, in which case their mode and count are null.
    """
    keys = _keys(group)
    pairs = value_pair_counts(df, keys, target)
    best = F.min(
        F.when(F.col(target).isNotNull(), F.struct((-F.col("count")).alias("neg"), F.col(target).alias("v")))
    )
    aggs = [best.alias("_best")]
    if rows_col:
        aggs.append(F.sum("count").alias(rows_col))
    if missing_col:
        aggs.append(F.sum(F.when(F.col(target).isNull(), F.col("count")).otherwise(0)).alias(missing_col))
    out = pairs.groupBy(*keys).agg(*aggs)
    if not keep_without_mode:
        out = out.filter(F.col("_best").isNotNull())
    cols = [*keys, F.col("_best.v").alias(mode_col), (-F.col("_best.neg")).alias(count_col)]
    cols += [F.col(c) for c in (rows_col, missing_col) if c]
    return out.select(*cols)


def group_modes_table(
    df: DataFrame, group: str | Sequence[str], target: str, *, count_col: str = "count"
) -> DataFrame:
    """Every most-frequent non-null ``target`` per group, ties all kept.

    The group maxima are a small table joined back onto the pair counts;
    it is broadcast when its size is proven small.
    """
    keys = _keys(group)
    pairs = value_pair_counts(df.filter(F.col(target).isNotNull()), keys, target)
    best = pairs.groupBy(*keys).agg(F.max("count").alias("_max"))
    joined = join_group_table(pairs, best, keys, how="inner")
    return joined.filter(F.col("count") == F.col("_max")).select(
        *keys, target, F.col("count").alias(count_col)
    )


def join_group_table(
    df: DataFrame, table: DataFrame, group: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Attach a one-row-per-group table to the records (null-safe on the keys).

    The table is materialized and broadcast when small; otherwise the join
    shuffles and adaptive execution splits the partitions of hot groups.
    """
    keys = _keys(group)
    small = materialize_sized(table)
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in small.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    out = df.join(renamed, cond, how)
    return out.drop(*[f"_k_{k}" for k in keys])


def impute_group_mode(
    df: DataFrame,
    group: str | Sequence[str],
    target: str,
    *,
    fill_columns: Sequence[str] | None = None,
    modes: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the group's most frequent non-null ``target``.

    By default only ``target`` is filled (fill scope "target").  Passing
    ``fill_columns`` fills every listed column from the same mode (fill
    scope "all"), as the cleaning job does.  Rows whose group has no mode,
    or whose group key is null, keep their nulls.  No row is added or lost.
    """
    keys = _keys(group)
    if modes is None:
        keyed = df
        for k in keys:
            keyed = keyed.filter(F.col(k).isNotNull())
        modes = group_mode_table(keyed, keys, target, mode_col="_mode", count_col="_mode_count", rows_col=None)
    else:
        modes = modes.select(*keys, F.col("mode").alias("_mode"))
    modes = modes.select(*keys, "_mode")
    cols = list(fill_columns) if fill_columns is not None else [target]
    joined = join_group_table(df, modes, keys)
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col("_mode")) for c in cols})
    return filled.select(*df.columns)
