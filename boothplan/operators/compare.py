"""Distributed table comparison: as multisets of rows, by fingerprint, or by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    md5,
    struct,
    when,
    zeroifnull,
)

from boothplan.functions import quoted
from boothplan.functions.numbers import WIDE_INTEGER
from boothplan.operators.logical_types import in_common_form, without_noise

HASH_COLUMNS = ("_hash_1", "_hash_2")


def normalize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize columns for comparison: convert error strings and NaN to null, and round fractional values."""
    column_types = {name: df.schema[name].dataType for name in columns}
    return df.withColumns(
        {
            name: without_noise(col(quoted(name)), data_type)
            for name, data_type in column_types.items()
        }
    )


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two tables with the same columns, recording each row's source in ``_is_left``."""
    return left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )


def count_rows_by_side(
    df: DataFrame, columns: Sequence[str], is_left: Column, is_right: Column
) -> DataFrame:
    """Count occurrences of each distinct row per side, as ``left_count`` and ``right_count``. Nulls compare equal.

    A single aggregation yields the intersection and both differences, and combines duplicates before the shuffle.
    """
    return df.groupBy(*map(quoted, columns)).agg(
        count_if(is_left).alias("left_count"), count_if(is_right).alias("right_count")
    )


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Run :func:`count_rows_by_side` on the shared columns, using the left table's logical types. Shuffles all rows."""
    left, right = in_common_form(left, right)
    return count_rows_by_side(
        union_sides(left, right), left.columns, col("_is_left"), ~col("_is_left")
    )


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct added or removed rows, unnormalized, with the net change in ``copies`` (negative if removed)."""
    net_change = F.sum(when(col("_is_left"), -1).otherwise(1)).alias("copies")
    return (
        union_sides(old, new)
        .groupBy(*map(quoted, old.columns))
        .agg(net_change)
        .filter("copies != 0")
    )


def summarize_matches(
    row_counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-side counts into matched and unmatched totals. For example, [1, 1, 2] and [1, 3] match once."""
    return (
        row_counts.groupBy(*group_columns)
        .agg(
            expr("coalesce(sum(left_count), 0) AS left_rows"),
            expr("coalesce(sum(right_count), 0) AS right_rows"),
            expr("coalesce(sum(least(left_count, right_count)), 0) AS matched"),
        )
        .selectExpr(
            "*",
            "left_rows - matched AS left_only",
            "right_rows - matched AS right_only",
            "left_rows = matched AND right_rows = matched AS is_equal",
        )
    )


def unmatched_rows(row_counts: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with the ``side`` that has more and the difference as ``surplus``."""
    return row_counts.filter("left_count != right_count").selectExpr(
        "if(left_count > right_count, 'left', 'right') AS side",
        "* EXCEPT (left_count, right_count)",
        "abs(left_count - right_count) AS surplus",
    )


def preview_unmatched_rows(
    unmatched_df: DataFrame, rows_per_side: int = 5
) -> DataFrame:
    """Return the top rows per side from :func:`unmatched_rows`, ordered by ``surplus`` descending."""
    sort_columns = [desc("surplus"), *map(quoted, unmatched_df.columns)]
    left, right = (
        unmatched_df.filter(col("side") == side)
        .orderBy(*sort_columns)
        .limit(rows_per_side)
        for side in ("left", "right")
    )
    return left.unionByName(right)


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit row hashes. Spark's hash skips nulls, so each value is paired with a null flag."""
    hash_args = "".join(f", {name} IS NULL, {name}" for name in map(quoted, columns))
    return [expr(f"xxhash64({seed}{hash_args})") for seed in (1, 2)]


def fingerprint_from_sums(*sums: Column) -> Column:
    """Compute a 128-bit fingerprint from a row count and the sums of the :func:`row_hashes`.

    The hashes are summed without overflow, so order and partitioning do not matter and duplicates do not cancel out.
    """
    return md5(concat_ws("/", *map(zeroifnull, sums)))


def hash_rows(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Normalize and hash each row, keeping only the group columns and :data:`HASH_COLUMNS` needed to fingerprint it."""
    hashes = (
        hash_col.alias(name)
        for name, hash_col in zip(HASH_COLUMNS, row_hashes(columns))
    )
    return normalize(df, columns).select(*group_columns, *hashes)


def aggregate_fingerprints(
    hashed_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`hash_rows` into a ``row_count`` and ``fingerprint`` per group."""
    sums = (F.sum(col(name).cast(WIDE_INTEGER)) for name in HASH_COLUMNS)
    fingerprint = fingerprint_from_sums(count("*"), *sums).alias("fingerprint")
    return hashed_df.groupBy(*group_columns).agg(
        count("*").alias("row_count"), fingerprint
    )


def fingerprints(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``fingerprint`` of each group's normalized rows."""
    return aggregate_fingerprints(hash_rows(df, columns, group_columns), group_columns)


def join_sides_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two tables on ``keys``, nesting each side's non-key columns in a ``left`` or ``right`` struct.

    ``presence`` is ``both``, or in an outer join ``left_only`` or ``right_only``. Keys should be unique.
    """

    def nest_value_columns(df: DataFrame, side: str) -> DataFrame:
        value_columns = [quoted(name) for name in df.columns if name not in keys]
        return df.select(*keys, struct(*value_columns).alias(side))

    presence = (
        when(isnull("right"), "left_only")
        .when(isnull("left"), "right_only")
        .otherwise("both")
    )
    return (
        nest_value_columns(left, "left")
        .join(nest_value_columns(right, "right"), list(keys), how)
        .withColumn("presence", presence)
    )


def column_differences(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute mismatch counts and absolute differences for numeric fields of the ``left`` and ``right`` structs.

    Comparison is null-safe. The maximum and mean differences only cover non-null pairs that differ.
    """

    def build_metrics_sql(name: str) -> str:
        left, right = (f"`{side}`.{quoted(name)}" for side in ("left", "right"))
        abs_diff = f"nullif(abs({left} - {right}), 0)"
        return f"""struct(
            count(*) AS compared_rows,
            count_if(NOT {left} <=> {right}) AS differing_rows,
            count_if(({left} IS NULL) != ({right} IS NULL)) AS one_sided_nulls,
            try_divide(count_if(NOT {left} <=> {right}), count(*)) AS diff_rate,
            coalesce(max({abs_diff}), 0) AS max_abs_diff,
            coalesce(avg({abs_diff}), 0) AS mean_abs_diff)"""

    metrics_by_column = map_from_arrays(
        lit(list(columns)), expr(f"array({', '.join(map(build_metrics_sql, columns))})")
    )
    return (
        joined_df.agg(metrics_by_column.alias("per_column"))
        .select(explode("per_column").alias("column_name", "figures"))
        .select("column_name", "figures.*")
    )
