"""The record cleaning job, stage by stage.

A raw outcome record becomes a clean one in three stages, each a
``DataFrame -> DataFrame`` function:

1. ``clean_names``: the name keeps only ASCII letters and digits; a missing
   name becomes 'Unknown'.
2. ``clean_dates``: the outcome time and birth date are parsed strictly into
   timestamps without zone; the month-year text is split into ``month`` and
   ``year`` (appended last) and dropped.
3. ``clean_categories``: a missing outcome type becomes 'Unknown' and those
   rows are dropped; nulls are then filled from the mode (most frequent
   subtype) of the row's type, and a subtype still null becomes 'Unknown'.

``clean_records`` chains the three.  The mode fill reaches every string
column by default (``fill_scope="all"``): a null breed or month takes the
type's most common subtype, just as the subtype does.  ``fill_scope="target"``
fills only the subtype.  Timestamp columns cannot hold text and stay null.

``group_keys`` computes modes within finer groups; ``("file_id",)`` cleans
every export file as if it had been cleaned on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions import (
    clean_name,
    nullify_tokens,
    parse_date,
    parse_timestamp,
    split_month_year,
    trim_whitespace,
)
from scrubline.operators.modes import group_mode_table, join_group_table
from scrubline.session import materialize_sized

UNKNOWN = "Unknown"
TYPE = "outcome_type"
SUBTYPE = "outcome_subtype"

# An animal's id written in place of its name.
ID_NAME_PATTERN = r"^A[0-9]+\z"


def clean_names(df: DataFrame, column: str = "name", missing: str = UNKNOWN) -> DataFrame:
    """Clean the name column in place (null tokens count as missing)."""
    return df.withColumn(column, clean_name(column, missing))


def clean_dates(df: DataFrame) -> DataFrame:
    """Parse ``datetime`` and ``date_of_birth``; split ``month_year`` into ``month`` and ``year``.

    Text that does not fit its pattern, or names no real date, fails the
    job; so does a month-year with more than two tokens.
    """
    month, year = split_month_year("month_year")
    out = df.withColumns(
        {
            "datetime": parse_timestamp("datetime"),
            "date_of_birth": parse_date("date_of_birth"),
            "month": month,
            "year": year,
        }
    )
    return out.drop("month_year")


def _string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def split_unknown_types(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): rows whose type, missing read as 'Unknown', is or is not 'Unknown'."""
    t = F.coalesce(F.col(TYPE), F.lit(UNKNOWN))
    return df.filter(t != UNKNOWN), df.filter(t == UNKNOWN)


def type_modes(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Mode of the subtype per (group_keys..., outcome_type) over non-null subtypes."""
    return group_mode_table(df, [*group_keys, TYPE], SUBTYPE, mode_col="_mode", rows_col=None).select(
        *group_keys, TYPE, "_mode"
    )


def fill_from_type_mode(
    df: DataFrame,
    group_keys: Sequence[str] = (),
    fill_scope: str = "all",
    missing_subtype: str = UNKNOWN,
    modes: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls from the type's subtype mode, then a null subtype with ``missing_subtype``.

    ``df`` must already hold nulls for missing values.  The modes are a
    small table (one row per type, or per file and type) joined back on the
    records: broadcast when its size is proven small, a shuffle join with
    adaptive skew splitting otherwise.  ``modes`` (keys and ``_mode``) may be
    given instead, for example modes learned from earlier data.
    """
    if fill_scope not in ("all", "target"):
        raise ValueError("fill_scope must be 'all' or 'target'")
    keys = [*group_keys, TYPE]
    if modes is None:
        modes = type_modes(df, group_keys)
    targets = _string_columns(df, exclude=keys) if fill_scope == "all" else [SUBTYPE]
    joined = join_group_table(df, modes, keys)
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col("_mode")) for c in targets})
    filled = filled.withColumn(SUBTYPE, F.coalesce(F.col(SUBTYPE), F.lit(missing_subtype)))
    return filled.select(*df.columns)


def clean_categories(
    df: DataFrame,
    group_keys: Sequence[str] = (),
    fill_scope: str = "all",
    nullify: bool = True,
) -> DataFrame:
    """Type cleaning: missing types read as 'Unknown' and are dropped; nulls filled from modes.

    The comparison with 'Unknown' is exact and case-sensitive.  No name or
    date cleaning happens here.
    """
    if nullify:
        df = nullify_tokens(df)
    kept, _ = split_unknown_types(df)
    return fill_from_type_mode(kept, group_keys, fill_scope)


def clean_records(
    df: DataFrame,
    fill_scope: str = "all",
    group_keys: Sequence[str] = (),
    modes: DataFrame | None = None,
) -> DataFrame:
    """The whole cleaning job: null tokens, names, dates, then types and mode fill.

    Output columns: the input columns with ``month_year`` replaced by
    ``month`` and ``year`` at the end.  ``modes`` may be given as for
    ``fill_from_type_mode``.
    """
    df = nullify_tokens(df)
    kept, _ = split_unknown_types(df)
    staged = clean_dates(clean_names(kept))
    return fill_from_type_mode(staged, group_keys, fill_scope, modes=modes)


def clean_records_as_described(
    df: DataFrame, blank_names: str = ID_NAME_PATTERN, keep_unknown: bool = True, modes: DataFrame | None = None
) -> DataFrame:
    """The milder cleaning: real names and unknown types stay, only missing subtypes are filled.

    Names are trimmed, and blanked where they match ``blank_names``. 'Unknown'
    is a type like any other here; ``keep_unknown=False`` drops its rows.
    """
    df = nullify_tokens(df)
    name = trim_whitespace("name")
    named = df.withColumns(
        {
            "name": F.coalesce(F.when(name.rlike(blank_names), "").otherwise(name), F.lit(UNKNOWN)),
            TYPE: F.coalesce(F.col(TYPE), F.lit(UNKNOWN)),
        }
    )
    if not keep_unknown:
        named = named.filter(F.col(TYPE) != UNKNOWN)
    return fill_from_type_mode(clean_dates(named), fill_scope="target", modes=modes)


def rule_changes(df: DataFrame, keys: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """The text cells that differ between ``clean_records`` and ``clean_records_as_described``.

    Columns: ``keys``, ``column_name``, and the cell by either rule, ``coded``
    and ``described``.  A record of unknown type, which only the second rule
    keeps, is one row with ``column_name`` 'record'.  Copies of a record count
    for the modes, but their changes are listed once.

    Both rules run on the same row, side by side, so no record is joined to
    itself, and only changed cells are shuffled.
    """
    nulled = nullify_tokens(df)
    kept, dropped = split_unknown_types(nulled)
    # Known types have the same modes under both rules.
    modes = materialize_sized(type_modes(kept))
    # Cleaning fills and changes text columns only, so a struct passes through it.
    raw = kept.withColumn("_raw", F.struct(*[c for c in kept.columns if c not in keys]))
    described = clean_records_as_described(raw, modes=modes)
    cells = [c for c in _string_columns(described) if c not in keys]
    both = clean_records(described.select(*keys, F.struct(*cells).alias("_described"), "_raw.*"), modes=modes)
    compared = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("coded"), F.col("_described")[c].alias("described"))
            for c in cells
        ]
    )
    changed = F.filter(compared, lambda cell: ~cell["coded"].eqNullSafe(cell["described"]))
    changes = both.select(*keys, F.inline(changed))
    gained = dropped.select(
        *keys, F.lit("record").alias("column_name"), F.lit(None).cast("string").alias("coded"), F.lit(UNKNOWN).alias("described")
    )
    return changes.union(gained).distinct()


def dropped_unknown_types(df: DataFrame) -> DataFrame:
    """The rows type cleaning drops, text unchanged, with a reason.

    ``reason`` is 'missing' for a null or null-token type and 'unknown' for
    the literal 'Unknown'.  Together with ``clean_records`` every input row
    is accounted for once.
    """
    from scrubline.functions import is_missing

    t = F.col(TYPE)
    reason = F.when(is_missing(t), F.lit("missing")).when(t == UNKNOWN, F.lit("unknown"))
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
