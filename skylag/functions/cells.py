"""Splitting CSV lines into cells and parsing their values.

The conversions return SQL fragments rather than Column objects: they are applied to 29 cells at a
time, and having Spark parse one string is far cheaper than building the expression through Python calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.schema import MISSING_TOKEN

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Possessive quantifiers keep the regex engine from recursing on very long cells.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf',("{_QUOTED_TEXT_PATTERN}(?:"[^,]*+)?|[^,]*+)'
_QUOTED_CELL_PATTERN = rf'^"({_QUOTED_TEXT_PATTERN})"?\z'


def has_content(line: Column) -> Column:
    """Check whether a line contains any character other than a space. Tabs count as content."""
    return F.ltrim(line) != ""


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed cells.

    Unlike ``from_csv``, this preserves the cell count, so a line with too few cells can be distinguished
    from one with empty cells. An unterminated quoted cell extends to the end of the line.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_invalid_integer(cell: Column) -> Column:
    """Check whether a cell is not empty, not the missing-value token and not a valid 32-bit integer."""
    return (
        ~cell.isin("", MISSING_TOKEN)
        & F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("int")).isNull()
    )


def parse_integer_sql(cell: str) -> str:
    """Build SQL that parses the cell as an optionally signed 32-bit integer, or returns null.

    A cast alone would trim whitespace, and it throws internally on failure, which is slow, so the cell
    is validated first. Words such as NA and single digits, which make up half of all cells, skip the regex.
    """
    is_number = f"{cell} < ':' AND (octet_length({cell}) = 1 OR {cell} RLIKE r'{_INTEGER_PATTERN}')"
    return f"CASE WHEN {is_number} THEN try_cast({cell} AS int) END"


def nullify_missing_sql(cell: str) -> str:
    """Build SQL that replaces an empty cell or the missing-value token with null."""
    return f"CASE WHEN {cell} NOT IN ('', '{MISSING_TOKEN}') THEN {cell} END"


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"') & cell.rlike(_QUOTED_CELL_PATTERN), unquoted
    ).otherwise(cell)
