"""Cleaning and matching of manually entered spreadsheet text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    md5,
    regexp_like,
    regexp_replace,
    replace,
    substring,
    when,
)

from boothplan.functions import ColumnOrName, as_column

# The characters with Unicode's White_Space property, in code point order.
UNICODE_WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Error values produced by failed spreadsheet formulas.
SPREADSHEET_ERRORS = (
    "#N/A",
    "#NAME?",
    "#REF!",
    "#VALUE!",
    "#DIV/0!",
    "#NUM!",
    "#NULL!",
)


def trim_unicode(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` misses characters such as the full-width space."""
    return btrim(text, lit(UNICODE_WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return coalesce(trim_unicode(text), lit("")) == ""


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Avoids ``$``, which allows a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def nullify_spreadsheet_errors(text: ColumnOrName) -> Column:
    """Replace text that exactly matches a spreadsheet error value with null."""
    text = as_column(text)
    return when(~text.isin(*SPREADSHEET_ERRORS), text)


def normalize_middle_dots(text: ColumnOrName) -> Column:
    """Replace the full-width middle dot (U+30FB) with the half-width form (U+FF65) preferred in the master data."""
    return replace(text, lit("・"), lit("･"))


def concat_ws_strict(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate the parts with a separator. Unlike ``concat_ws``, return null if any part is null."""
    separator_col = lit(separator)
    return concat(
        parts[0], *(col for part in parts[1:] for col in (separator_col, part))
    )


def to_safe_folder_name(text: ColumnOrName, ascii_only: bool = False) -> Column:
    """Build a safe directory name from an alphanumeric prefix and a hash of the text, even if empty or very long."""
    disallowed_pattern = r"\P{Alnum}" if ascii_only else r"[^\p{L}\p{N}]"
    prefix = substring(regexp_replace(text, disallowed_pattern, ""), 1, 30)
    return concat(prefix, lit("-"), substring(md5(text), 1, 16))
