"""Column expressions used by the cleaning jobs."""

from scrubline.functions.nulls import NULL_TOKENS, is_missing, null_if_token, nullify_tokens
from scrubline.functions.text import clean_name, strip_non_alnum, trim_whitespace
from scrubline.functions.dates import (
    DATE_PATTERN,
    DATETIME_PATTERN,
    parse_date,
    parse_timestamp,
    try_parse_date,
    try_parse_timestamp,
)
from scrubline.functions.split import split_month_year, split_token_count

__all__ = [
    "NULL_TOKENS",
    "is_missing",
    "null_if_token",
    "nullify_tokens",
    "clean_name",
    "strip_non_alnum",
    "trim_whitespace",
    "DATE_PATTERN",
    "DATETIME_PATTERN",
    "parse_date",
    "parse_timestamp",
    "try_parse_date",
    "try_parse_timestamp",
    "split_month_year",
    "split_token_count",
]
