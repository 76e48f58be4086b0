"""Parsing and formatting of the dates, months and periods used in sheets and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    lit,
    lpad,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring,
    trunc,
    weekday,
    when,
)

from boothplan.functions import ColumnOrName
from boothplan.functions.numbers import integer_divide
from boothplan.functions.text import concat_ws_strict, trim_unicode

# Matches 2026-04-01, 2026/4/1 and 2026年4月1日. Year 0000 is rejected because the calendar has no year 0.
DATE_PATTERN = "(?!0000)([0-9]{4})[-/年]([0-9]{1,2})[-/月]([0-9]{1,2})日?"

# Sheet names that are loaded as a month: 202605, 2026.05（修正版）, 2026年05月.
MONTH_SHEET_PATTERN = r"\A([0-9]{4})[^0-9]?([0-9]{2})"

# Sheet names from which a month can still be inferred: 2026.7, 2026 - 07.
LOOSE_MONTH_PATTERN = r"\A([0-9]{4})[^0-9]*([0-9]{1,2})"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in any supported format. Return null for other text and for invalid dates."""
    padded_date_pattern = rf"\A\p{{IsWhite_Space}}*{DATE_PATTERN}\p{{IsWhite_Space}}*\z"
    iso_text = when(
        regexp_like(text, lit(padded_date_pattern)),
        regexp_replace(text, padded_date_pattern, "$1-$2-$3"),
    )
    return iso_text.try_cast("date")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_col, "yyyy-MM")


def week_of_month(date_col: ColumnOrName) -> Column:
    """Return the week of the month. Weeks start on Monday, and week 1 runs from the 1st through the first Sunday."""
    return integer_divide(
        dayofmonth(date_col) + weekday(trunc(date_col, "month")) + 6, lit(7)
    )


def is_month_sheet(sheet_name: ColumnOrName) -> Column:
    """Return whether a sheet name identifies a month unambiguously. ``2025.1`` could be January or October."""
    return regexp_like(sheet_name, lit(MONTH_SHEET_PATTERN))


def month_key(sheet_name: ColumnOrName) -> Column:
    """Extract the ``YYYYMM`` key from the name of a month sheet."""
    return concat(
        *(regexp_extract(sheet_name, MONTH_SHEET_PATTERN, group) for group in (1, 2))
    )


def infer_month_key(sheet_name: ColumnOrName) -> Column:
    """Infer the ``YYYYMM`` key from any sheet name, falling back to its first six digits."""
    name = trim_unicode(sheet_name)
    year, month = (regexp_extract(name, LOOSE_MONTH_PATTERN, group) for group in (1, 2))
    first_digits = substring(regexp_replace(name, "[^0-9]", ""), 1, 6)
    return when(year != "", concat(year, lpad(month, 2, "0"))).otherwise(first_digits)


def period_key(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The key of a benchmark period, such as ``2025_10_2026_02``."""
    return concat_ws_strict(
        "_", date_format(start, "yyyy_MM"), date_format(end, "yyyy_MM")
    )


def format_period_name(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The display name of a benchmark period, such as ``2025年10月〜2026年2月``."""
    return concat_ws_strict(
        "〜", date_format(start, "yyyy年M月"), date_format(end, "yyyy年M月")
    )


def count_months_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, inclusive."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) + 1
