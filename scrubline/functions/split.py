"""Splitting the month-year text into its two tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.nulls import _col, null_if_token


def split_token_count(c: str | Column) -> Column:
    """Number of tokens when splitting at every single space (empty tokens count)."""
    c = _col(c)
    return F.size(F.split(c, " ", -1))


def split_month_year(c: str | Column, strict: bool = True) -> tuple[Column, Column]:
    """(month, year): first and second token of the text split at each single space.

    Null tokens give two nulls and one token gives a null year.  With
    ``strict`` a value with more than two tokens fails the job, since it
    cannot be spread over two columns.
    """
    c = null_if_token(c)
    parts = F.split(c, " ", -1)
    month, year = F.get(parts, 0), F.get(parts, 1)
    if strict:
        bad = F.size(parts) > 2
        msg = F.concat(F.lit("month-year splits into more than two tokens: '"), c, F.lit("'"))
        month = F.when(bad, F.raise_error(msg)).otherwise(month)
    return month, year
