"""Name cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.nulls import _col, null_if_token

# Characters that are not kept by name cleaning: anything outside ASCII
# letters and digits.
NON_ALNUM_PATTERN = "[^a-zA-Z0-9]"

# Unicode white space as Python's str.strip() removes it: tab, line feed,
# vertical tab, form feed, carriage return, U+001C to U+001F, space, U+0085,
# no-break space, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F
# and the ideographic space U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_non_alnum(c: str | Column) -> Column:
    """Delete every character other than ASCII letters and digits; null stays null."""
    return F.regexp_replace(_col(c), NON_ALNUM_PATTERN, "")


def trim_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_name(c: str | Column, missing: str = "Unknown") -> Column:
    """Clean an animal name: null tokens become ``missing``, then keep only [A-Za-z0-9].

    The strip runs before the fill, so a name of only punctuation cleans to
    the empty string, not to ``missing``.  No trim is needed afterwards: only
    ASCII letters and digits remain.
    """
    return F.coalesce(strip_non_alnum(null_if_token(c)), F.lit(missing))
