"""Exact ranks and row numbers within groups that are too large for one task.

A window sorts each group in a single task, and there are only nine date flags and a dozen offices.
Here rows are first aggregated to value counts, which are split into narrow value buckets and sorted in
parallel. The per-group running sum then only covers one total per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    element_at,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    signum,
    spark_partition_id,
    zeroifnull,
)

from boothplan.functions import quoted
from boothplan.operators.joins import join_group_aggregates, hint_shuffle_hash
from boothplan.scratch import materialize

# The values in one bucket are within 0.3 % of each other.
_BUCKETS_PER_DOUBLING = 256
# Added to the binary logarithm, so that it is positive for the smallest double.
_LOGARITHM_OFFSET = 1075


def _band(value_col: str) -> Column:
    """Return a log-scale bucket ID, non-decreasing in the value. It uses no sampling, so retries are deterministic."""
    magnitude_bucket = floor(
        (log2(F.abs(value_col)) + _LOGARITHM_OFFSET) * _BUCKETS_PER_DOUBLING
    )
    return coalesce(signum(value_col).cast("bigint") * magnitude_bucket, lit(0))


def value_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return each distinct value's position in its sorted group: ``rows_before``, ``rows_equal``, ``group_rows``.

    The first ``order_by`` column must be numeric, and rows where it is null are not counted. The remaining columns
    are tie-breakers.
    """
    direction = desc if descending else asc
    value_counts = (
        df.filter(isnotnull(order_by[0]))
        .groupBy(*group_cols, *order_by)
        .agg(count("*").alias("rows_equal"))
        .withColumn("_band", _band(order_by[0]))
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_buckets = group_window.orderBy(direction("_band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("rows_equal").alias("_band_rows"))
        .select(
            *group_cols,
            "_band",
            F.sum("_band_rows").over(preceding_buckets).alias("_before_band"),
            F.sum("_band_rows").over(group_window).alias("group_rows"),
        )
    )
    preceding_in_bucket = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_offsets = value_counts.withColumn(
        "_before_in_band", F.sum("rows_equal").over(preceding_in_bucket)
    )
    rows_before = zeroifnull("_before_band") + zeroifnull("_before_in_band")
    return join_group_aggregates(
        local_offsets, hint_shuffle_hash(bucket_offsets), [*group_cols, "_band"]
    ).select(
        *group_cols,
        *order_by,
        rows_before.alias("rows_before"),
        "rows_equal",
        "group_rows",
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rank_name: str,
    *,
    descending: bool = False,
    size_name: str | None = None,
) -> DataFrame:
    """Add each row's rank in its group, with gaps after ties, so that 10, 10, 7 rank 1, 1, 3 when descending.

    A null value gets a null rank and does not affect other ranks. ``size_name`` adds the number of ranked rows.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    new_cols = [(col("rows_before") + 1).alias(rank_name)]
    if size_name:
        new_cols.append(col("group_rows").alias(size_name))
    ranks = value_positions(df, group_cols, order_by, descending).select(
        *group_cols, *order_by, *new_cols
    )
    return join_group_aggregates(df, hint_shuffle_hash(ranks), [*group_cols, *order_by])


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    size_name: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, which must have no ties. ``size_name`` adds the group's size.

    The rows are range-partitioned evenly, so repeated leading values cause no skew. The partition bounds come from
    a sample, so the sorted rows are materialized before anything is counted. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols), "sorted-rows")
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets = (
        indexed_df.groupBy(*group_cols, "_range")
        .agg(count("*").alias("_rows"), F.min("_position").alias("_first"))
        .withColumn("_shift", rows_before + 1 - col("_first"))
        .withColumn("_size", F.sum("_rows").over(group_window))
    )
    new_cols = [
        expr("_position + _shift").alias(name),
        *([col("_size").alias(size_name)] if size_name else []),
    ]
    return join_group_aggregates(
        indexed_df, hint_shuffle_hash(offsets), [*group_cols, "_range"]
    ).select(*map(quoted, df.columns), *new_cols)


def nth_smallest(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: Column
) -> DataFrame:
    """Return the ``n``-th smallest of each group's distinct non-negative integers. Groups with fewer are omitted.

    The values are first packed into bitmaps, so a group shrinks up to 64-fold before a single task processes it.
    """
    bitmaps = df.groupBy(
        *group_cols, n.alias("_n"), shiftright(value_col, 6).alias("_block")
    ).agg(expr(f"bit_or(shiftleft(1L, int({value_col} % 64))) AS _bits"))
    running_count = F.sum(bit_count("_bits")).over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    set_bits = expr("filter(sequence(0, 63), bit -> bit_get(_bits, bit) = 1)")
    return (
        bitmaps.withColumn("_wanted", col("_n") - running_count + bit_count("_bits"))
        .filter(col("_wanted").between(1, bit_count("_bits")))
        .select(
            *group_cols,
            (
                col("_block") * 64 + element_at(set_bits, col("_wanted").cast("int"))
            ).alias(value_col),
        )
    )
