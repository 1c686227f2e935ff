"""The type that a numeric- and boolean-inferring CSV reader gives a column of texts.

Dates are never inferred and stay text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_SHAPE = r"^[+-]?[0-9]+\z"
_DOUBLE_SHAPE = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\z"
_BOOLEAN_VALUES = ("True", "False", "TRUE", "FALSE", "true", "false")


def count_shapes(text: Column) -> dict[str, Column]:
    """Aggregates that count a column's values, and those that are not whole, not numbers and not booleans."""
    is_whole = text.rlike(_BIGINT_SHAPE) & text.try_cast("bigint").isNotNull()
    return {
        "values": F.count(text),
        "not_whole": F.count_if(text.isNotNull() & ~is_whole),
        "not_number": F.count_if(~text.rlike(_DOUBLE_SHAPE)),
        "not_boolean": F.count_if(~text.isin(*_BOOLEAN_VALUES)),
    }


def shape_type(count: Callable[[str], Column]) -> Column:
    """The type that the counts of :func:`count_shapes` leave; null for a column without values."""
    return (
        F.when(count("values") == 0, None)
        .when(count("not_whole") == 0, "bigint")
        .when(count("not_number") == 0, "double")
        .when(count("not_boolean") == 0, "boolean")
        .otherwise("string")
    )


def widest_type(types: Iterable[str]) -> str:
    """The type that holds the values of columns of the given types; ``double`` if there are none."""
    found = set(types)
    if len(found) == 1:
        return found.pop()
    return "double" if found <= {"bigint", "double"} else "string"
