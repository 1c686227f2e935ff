"""SQL fragments shared by the SQL statements of the jobs' results (DuckDB dialect)."""

from scrubline.functions.nulls import NULL_TOKENS
from scrubline.sources.tables import EXPORT_COLUMNS

TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def nulled(col: str) -> str:
    """SQL for a column with null tokens turned into nulls."""
    return f"CASE WHEN {col} IN ({TOKEN_LIST}) THEN NULL ELSE {col} END"


# outcome_rows with every text column's null tokens turned into nulls.
NULLED_OUTCOMES = (
    "SELECT file_id, line_no, "
    + ", ".join(f"{nulled(c)} AS {c}" for c in EXPORT_COLUMNS)
    + " FROM outcome_rows"
)

# Strict parse of the outcome time and birth date texts.
DATETIME_SQL = "strptime({c}, '%m/%d/%Y %I:%M:%S %p')"
DATE_SQL = "strptime({c}, '%m/%d/%Y')"

# Subtype mode per type: most frequent non-null subtype, ties to the lowest.
TYPE_MODES = """
SELECT outcome_type, outcome_subtype AS m FROM n
WHERE outcome_type IS NOT NULL AND outcome_subtype IS NOT NULL
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY outcome_type ORDER BY count(*) DESC, outcome_subtype) = 1
"""
