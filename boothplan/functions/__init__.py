"""Scalar column expressions for text, numbers, dates and spreadsheet cells."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if array functions reference it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[str | int | None], element_type: str) -> Column:
    """Build a large array literal from one JSON string, avoiding a query plan node per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
