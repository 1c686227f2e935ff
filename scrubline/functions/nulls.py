"""Null-like field texts.

CSV exports write a missing value as one of a small set of conventional
texts.  A value equal to one of them (whole value, case-sensitive) is read as
a real null; everything else, such as ``na``, ``none`` or `` NA``, stays text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 texts a CSV reader treats as missing by default: the empty field,
# then the conventional spellings of NA, NaN and null, in code-point order.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null or exactly one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_if_token(c: str | Column) -> Column:
    """The value, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def nullify_tokens(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn null tokens into nulls in ``columns`` (default: every string column).

    One projection; column order and types are kept.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: null_if_token(c) for c in cols})
