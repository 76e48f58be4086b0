"""Parsing of free-text weekday patterns in schedule constraints, such as ``土日祝``, ``水～土`` and ``平日のみ``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    instr,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from boothplan.functions import ColumnOrName, as_column
from boothplan.functions.text import UNICODE_WHITE_SPACE, full_match, trim_unicode

# Single-character day codes for Monday through Sunday, public holidays and working days.
DAYS_OF_WEEK = "月火水木金土日"
HOLIDAY = "祝"
WORKING_DAY = "平"

# Tokens stripped before parsing: the "-day" suffix, "only" and list separators.
_FILLER_PATTERN = (
    f"曜日?|(?<=[{HOLIDAY}{WORKING_DAY}])日|のみ|[・･、,，/／{UNICODE_WHITE_SPACE}]"
)
_DAY_RANGE_PATTERN = f"[{DAYS_OF_WEEK}][～〜~-][{DAYS_OF_WEEK}]"


def _expand_day_range(day_range: Column) -> Column:
    start, end = (
        instr(lit(DAYS_OF_WEEK), substring(day_range, position, 1))
        for position in (1, 3)
    )
    return substring(lit(DAYS_OF_WEEK * 2), start, pmod(end - start, lit(7)) + 1)


def _expand_day_codes(text: Column, is_recognized: Column) -> Column:
    expanded_ranges = array_join(
        transform(
            regexp_extract_all(text, lit(_DAY_RANGE_PATTERN), 0), _expand_day_range
        ),
        "",
    )
    return when(
        is_recognized,
        concat(regexp_replace(text, _DAY_RANGE_PATTERN, ""), expanded_ranges),
    ).otherwise(DAYS_OF_WEEK)


def parse_open_days(pattern: ColumnOrName) -> Column:
    """Parse a weekday pattern in any common format into the allowed day codes. Unrecognized text allows every day."""
    text = regexp_replace(pattern, _FILLER_PATTERN, "")
    return _expand_day_codes(
        text,
        full_match(
            text, f"(?:{_DAY_RANGE_PATTERN}|[{DAYS_OF_WEEK}{HOLIDAY}{WORKING_DAY}])++"
        ),
    )


def parse_open_days_strict(pattern: ColumnOrName) -> Column:
    """Like :func:`parse_open_days`, but recognize only the formats offered by the planning form."""
    text = trim_unicode(pattern)
    is_recognized = full_match(
        text, f"(?:[{DAYS_OF_WEEK}]～[{DAYS_OF_WEEK}]|[{DAYS_OF_WEEK}{HOLIDAY}])++"
    )
    return when(text == "平日のみ", WORKING_DAY).otherwise(
        _expand_day_codes(text, is_recognized)
    )


def is_open_on(
    day_codes: ColumnOrName,
    date_col: ColumnOrName,
    is_holiday: ColumnOrName,
    is_offday: ColumnOrName | None = None,
) -> Column:
    """Return whether the day codes allow a date. ``is_offday`` defaults to true on weekends and holidays."""
    day_codes = as_column(day_codes)
    is_holiday = as_column(is_holiday)
    weekday = F.weekday(date_col)
    is_offday = (
        (weekday >= 5) | is_holiday if is_offday is None else as_column(is_offday)
    )
    return (
        day_codes.contains(substring(lit(DAYS_OF_WEEK), weekday + 1, 1))
        | (day_codes.contains(HOLIDAY) & is_holiday)
        | (day_codes.contains(WORKING_DAY) & ~is_offday)
    )
