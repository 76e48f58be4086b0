"""Classification and parsing of the day cells in result sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, trim, when

from boothplan.functions import ColumnOrName, as_column
from boothplan.functions.numbers import NUMBER_PATTERN
from boothplan.functions.text import full_match, trim_unicode

# The event day exists but has no result: not entered (two spellings), cancelled, under review.
STATUS_KEYWORDS = ("＠", "@", "中止", "確認中")
# The event took place but produced no contracts.
ZERO_KEYWORD = "なし"

# Cell types that produce a result row.
ACCEPTED_CELL_TYPES = ("status", "zero_word", "number")


def _clean_numeric_text(cell: ColumnOrName) -> Column:
    return replace(trim(cell), lit(","))


def classify_cell(cell: ColumnOrName) -> Column:
    """Classify a non-null cell as ``empty``, ``status``, ``zero_word``, ``number`` or ``unreadable``."""
    text = trim(cell)
    return (
        when(text == "", "empty")
        .when(text.isin(*STATUS_KEYWORDS), "status")
        .when(text == ZERO_KEYWORD, "zero_word")
        .when(full_match(_clean_numeric_text(cell), NUMBER_PATTERN), "number")
        .otherwise("unreadable")
    )


def is_valid_cell(cell: ColumnOrName) -> Column:
    """Return whether a cell produces a result row. Status keywords produce a row with a null value."""
    return classify_cell(cell).isin(*ACCEPTED_CELL_TYPES)


def parse_cell_value(cell: ColumnOrName) -> Column:
    """Parse the contract count. Numbers are rounded to four decimals and then to an integer, so 2.49996 gives 3."""
    numeric_text = _clean_numeric_text(cell)
    number = F.round(numeric_text.cast("decimal(23,4)")).cast("bigint")
    return when(full_match(numeric_text, NUMBER_PATTERN), number).when(
        trim(cell) == ZERO_KEYWORD, 0
    )


def parse_cell_value_strict(cell: ColumnOrName, is_numeric_cell: Column) -> Column:
    """Parse a cell without rounding, accepting numbers only if the sheet stored them with a numeric type."""
    is_number = is_numeric_cell & full_match(cell, NUMBER_PATTERN)
    return when(is_number, as_column(cell).cast("double")).when(
        trim_unicode(cell) == ZERO_KEYWORD, 0.0
    )


def is_valid_cell_strict(cell: ColumnOrName, is_numeric_cell: Column) -> Column:
    """Return whether a cell produces a result row under strict parsing."""
    return parse_cell_value_strict(cell, is_numeric_cell).isNotNull() | trim_unicode(
        cell
    ).isin(*STATUS_KEYWORDS)
