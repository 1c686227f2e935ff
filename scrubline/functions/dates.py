"""Strict, zone-free parsing of the export's date texts.

Outcome times are written ``M/d/yyyy h:mm:ss a`` (month, day and hour with
one or two digits, 12-hour clock with AM or PM) and birth dates ``M/d/yyyy``.
Both are read as local wall-clock times without a time zone, so no
daylight-saving shift can move them.  A shape check and one rewrite into
ISO order feed a cast to ``timestamp_ntz`` (null for dates that do not
exist, such as 02/30): JVM expressions, each evaluated
once per value, independent of the session time zone.

``try_parse_*`` return null for text that does not fit or names no real
date; ``parse_*`` fail the job on such text, as a strict reader would.
Null-token handling is the caller's business: these functions see the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.nulls import _col, null_if_token

DATETIME_PATTERN = "M/d/yyyy h:mm:ss a"
DATE_PATTERN = "M/d/yyyy"

# Whole-text shapes; the groups feed the rewrite into ISO form.  The hour of
# the 12-hour clock is 1 to 12, minutes and seconds 00 to 59.
_DATETIME_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)\z"
_DATE_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_ISO_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def try_parse_timestamp(c: str | Column, day_first: bool = False) -> Column:
    """``M/d/yyyy h:mm:ss a`` (or ``d/M/...`` when ``day_first``) as timestamp_ntz, else null."""
    c = _col(c)
    iso = F.regexp_replace(c, _DATETIME_SHAPE, "$3-$2-$1 $4:$5:$6" if day_first else "$3-$1-$2 $4:$5:$6")
    # The rewrite changes every text of the right shape and nothing else.
    clock = F.when(iso != c, iso.try_cast("timestamp_ntz"))
    # 12 AM is hour 0 and 1 PM to 11 PM are hours 13 to 23.
    hour = F.substring_index(F.substring_index(iso, " ", -1), ":", 1)
    shift = F.when(c.endswith(" PM"), 12).otherwise(0) - F.when(hour.isin("12"), 12).otherwise(0)
    return clock + F.make_dt_interval(hours=shift)


def try_parse_date(c: str | Column, day_first: bool = False) -> Column:
    """``M/d/yyyy`` (or ``d/M/yyyy``) as timestamp_ntz at midnight, else null."""
    c = _col(c)
    iso = F.regexp_replace(c, _DATE_SHAPE, "$3-$2-$1" if day_first else "$3-$1-$2")
    return F.when(iso != c, iso.try_cast("timestamp_ntz"))


def try_parse_iso_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz, else null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATETIME_SHAPE), c.try_cast("timestamp_ntz"))


def try_parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` as timestamp_ntz at midnight, else null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_SHAPE), c.try_cast("timestamp_ntz"))


def _strict(c: Column, parsed: Column, what: str) -> Column:
    # coalesce evaluates the parse once and reaches the error only for a
    # present value that did not parse.
    failure = F.raise_error(F.concat(F.lit(f"cannot parse {what} '"), c, F.lit("'")))
    return F.coalesce(parsed, F.when(c.isNotNull(), failure))


def parse_timestamp(c: str | Column) -> Column:
    """Outcome time text to timestamp_ntz; null tokens give null, bad text fails the job."""
    c = null_if_token(c)
    return _strict(c, try_parse_timestamp(c), "outcome time")


def parse_date(c: str | Column) -> Column:
    """Birth date text to timestamp_ntz at midnight; null tokens give null, bad text fails."""
    c = null_if_token(c)
    return _strict(c, try_parse_date(c), "date")
