"""Bounded-memory sketches over groups.

* ``distinct_estimate``: HyperLogLog++ (``approx_count_distinct``) per group;
  with a relative standard deviation of 1% the estimate stays well within 5%.
* ``frequent_items``: the frequent-items sketch behind ``approx_top_k``:
  each group keeps at most ``max_tracked`` counters, sketches merge across
  tasks, and every count is within about ``3.5 / max_tracked`` of the
  group's rows of its true value.

Both are aggregate functions: Spark builds partial sketches in every task
and merges them after the shuffle, so memory stays bounded however many
distinct values a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counters kept per group by the frequent-items sketch: count error at most
# about 3.5 / 4096 (0.09%) of the group's rows.
MAX_TRACKED = 4096


def distinct_estimate(c: str | Column, rsd: float = 0.01) -> Column:
    return F.approx_count_distinct(c, rsd=rsd).cast("double")


def frequent_items(value: str, k: int, max_tracked: int = MAX_TRACKED) -> Column:
    """Array of (item, count) for the ``k`` most frequent non-null values, by estimated count."""
    return F.expr(f"approx_top_k(`{value}`, {int(k)}, {int(max_tracked)})")


def top_items(
    df: DataFrame, group: Sequence[str], value: str, k: int, max_tracked: int = MAX_TRACKED
) -> DataFrame:
    """Per group: the sketch's top ``k`` items and the exact number of non-null values."""
    rows = df.filter(F.col(value).isNotNull())
    return rows.groupBy(*group).agg(
        frequent_items(value, k, max_tracked).alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
