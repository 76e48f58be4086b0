"""Exact percentiles computed from value counts, so that no task has to hold all rows of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from boothplan.functions import quoted
from boothplan.operators.ranking import value_positions


def _interpolation_weight_sql(percent: int) -> str:
    """Return SQL for the weight, in hundredths, of one distinct value in an interpolated percentile.

    The value covers the sorted positions from ``rows_before`` to ``rows_before + rows_equal``. The
    percentile is the mean over an interval of width 1, starting at ``(group_rows - 1) * percent / 100``.
    The weight is the overlap of the two intervals.
    """
    start = f"(group_rows - 1) * {percent}"
    overlap = f"least({start} + 100, (rows_before + rows_equal) * 100) - greatest({start}, rows_before * 100)"
    return f"greatest({overlap}, 0)"


def integer_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group with ``value_count`` and a column ``pNN`` for each percent.

    Percentiles are interpolated linearly in exact arithmetic and rounded half away from zero. They have at most
    two decimals before rounding, so rounding to two decimals first would change nothing. Null values are
    ignored; an all-null group has null percentiles.

    Intended for low-cardinality counts, such as contracts per day: each group is sorted in a single task, but only
    after it has been aggregated to one row per distinct value.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    positions = (
        df.groupBy(*group_cols, value_col)
        .agg(count(value_col).alias("rows_equal"))
        .withColumns(
            {
                "rows_before": coalesce(
                    F.sum("rows_equal").over(preceding_window), lit(0)
                ),
                "group_rows": F.sum("rows_equal").over(group_window),
            }
        )
    )
    percentiles = [
        expr(
            f"CAST(round(sum({quoted(value_col)} * 0.01 * {_interpolation_weight_sql(percent)})) AS BIGINT) AS p{percent}"
        )
        for percent in percents
    ]
    return positions.groupBy(*group_cols).agg(
        F.sum("rows_equal").alias("value_count"), *percentiles
    )


def describe_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's count, mean, min, max and exact median for a double column of any cardinality."""
    column = col(value_col)
    return (
        value_positions(df, group_cols, [value_col])
        .groupBy(*group_cols)
        .agg(
            F.sum("rows_equal").alias("value_count"),
            (F.sum(column * col("rows_equal")) / F.sum("rows_equal")).alias(
                "mean_value"
            ),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
            F.sum(column * (expr(_interpolation_weight_sql(50)) / 100)).alias(
                "median_value"
            ),
        )
    )
