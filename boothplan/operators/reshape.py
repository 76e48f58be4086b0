"""Reshaping between wide format, with one column per day or label, and long format."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from boothplan.functions import constant_array, quoted

# Day columns are named 2026-04-01 or d_2026_04_01. If a sheet repeats a date, the second column is 2026-04-01#2.
DUPLICATE_SEPARATOR = "#"
_DAY_COLUMN_PATTERN = re.compile(
    rf"(?:d_)?(\d{{4}})[-_](\d{{2}})[-_](\d{{2}})(?:{DUPLICATE_SEPARATOR}\d+)?",
    re.ASCII,
)


def _parse_column_date(column_name: str) -> date | None:
    match = _DAY_COLUMN_PATTERN.fullmatch(column_name)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def day_column_names(dates: Column) -> Column:
    """Convert an array of header dates into unique day column names. Null entries stay null."""

    def to_column_name(day: Column, position: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(dates, 1, position + 1), lambda other: other == day)
        )
        suffix = when(
            occurrence > 1, concat(lit(DUPLICATE_SEPARATOR), occurrence)
        ).otherwise("")
        return concat(day.cast("string"), suffix)

    return transform(dates, to_column_name)


@dataclass(frozen=True)
class DayColumns:
    """The date-named columns of a wide table, in date order.

    A row's cells are handled as one array. That keeps a year of cells in one shuffled row, and needs one
    small loop where ``DataFrame.unpivot`` would generate a projection per day.
    """

    dates: Mapping[str, date]
    cell_type: str

    @classmethod
    def of(cls, df: DataFrame, cell_type: str) -> "DayColumns":
        """Detect all day columns of ``df`` by name."""
        day_columns = sorted(
            (day, name) for name in df.columns if (day := _parse_column_date(name))
        )
        return cls({name: day for day, name in day_columns}, cell_type)

    def cells(self) -> Column:
        """Return all day cells of a row as one array."""
        return expr(
            f"CAST(array({', '.join(map(quoted, self.dates))}) AS ARRAY<{self.cell_type}>)"
        )

    def date_array(self) -> Column:
        """Return the dates of :meth:`cells` as a constant array."""
        return constant_array(map(str, self.dates.values()), "date")

    def date_at(self, position: Column) -> Column:
        """Return the date for a zero-based position in :meth:`cells`."""
        return get(self.date_array(), position)

    def explode(
        self,
        df: DataFrame,
        cells_col: str,
        date_name: str,
        value_name: str,
        **daily_arrays: Column,
    ) -> DataFrame:
        """Explode the array column ``cells_col`` into one row per non-null cell.

        Each keyword argument is an array with one element per day, and adds a column with the element for that day.
        """
        position = col("_position")
        daily_values = {
            name: get(array, position) for name, array in daily_arrays.items()
        }
        return (
            df.select("*", posexplode_outer(cells_col).alias("_position", value_name))
            .filter(isnotnull(value_name))
            .withColumns({date_name: self.date_at(position), **daily_values})
            .drop(cells_col, "_position")
        )

    def unpivot(
        self, df: DataFrame, id_cols: Sequence[str], date_name: str, value_name: str
    ) -> DataFrame:
        """Unpivot to one row per non-null day cell, keeping ``id_cols``."""
        packed_df = df.select(*id_cols, self.cells().alias("_cells"))
        return self.explode(packed_df, "_cells", date_name, value_name)


def unpivot_labels(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Mapping[str, str],
    label_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per non-null cell of ``columns``, which maps each label to its source column."""
    values = [
        expr(f"{quoted(column)} AS {quoted(label)}")
        for label, column in columns.items()
    ]
    return df.unpivot(list(id_cols), values, label_name, value_name).filter(
        isnotnull(value_name)
    )


def pivot_labels(
    df: DataFrame,
    keys: Sequence[str],
    label_name: str,
    columns: Mapping[str, Mapping[object, str]],
) -> DataFrame:
    """Pivot to one row per key. The input rows must be unique per key and label.

    ``columns`` maps each value column to its output column names by label. Other labels get no
    column. This takes one aggregation, whereas ``pivot`` needs two.
    """
    entries = collect_list(struct(label_name, struct(*columns)))
    by_label = col("_by_label")
    pivoted_cols = [
        by_label[lit(label)][value_col].alias(name)
        for value_col, output_names in columns.items()
        for label, name in output_names.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(entries).alias("_by_label"))
        .select(*keys, *pivoted_cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def collapse_consecutive_rows(df: DataFrame, collect_cols: Sequence[str]) -> DataFrame:
    """Merge consecutive rows that differ only in ``collect_cols`` into one row, collecting those columns into arrays.

    There is no shuffle or sort, so rows with the same key may still end up in several output rows.
    """
    key_cols = df.drop(*collect_cols).columns

    def collapse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_boundary = np.zeros(len(batch) - 1, bool)
        for name in key_cols:
            previous = batch[name][:-1]
            current = batch[name][1:]
            differs = pc.coalesce(
                pc.not_equal(previous, current),
                pc.xor(previous.is_null(), current.is_null()),
            )
            is_boundary |= differs.to_numpy(zero_copy_only=False)
        offsets = np.r_[0, np.flatnonzero(is_boundary) + 1, len(batch)].astype(np.int32)
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, batch[name])
            for name in collect_cols
        }
        return pa.record_batch(
            {name: batch[name].take(offsets[:-1]) for name in key_cols} | list_arrays
        )

    schema = df.select(
        *key_cols, *(F.array(name).alias(name) for name in collect_cols)
    ).schema.toNullable()
    return df.mapInArrow(
        lambda batches: map(collapse_batch, filter(len, batches)), schema
    )
