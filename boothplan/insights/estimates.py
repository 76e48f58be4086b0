"""Approximate aggregations using mergeable sketches: a single pass, with a fixed shuffle size per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from boothplan.operators.joins import join_date_ranges
from boothplan.operators.small import broadcast_if_small

RESULT_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of the quantile sketch is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_result_percentiles(
    actuals: DataFrame, calendar: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute approximate percentiles of the raw result values per period and date flag."""
    period_days = join_date_ranges(
        calendar, "calendar_date", periods, "period_start_date", "period_end_date"
    )
    date_lookup = period_days.selectExpr(
        "calendar_date AS event_date", "benchmark_period_key", "date_flag"
    )
    quantiles = percentile_approx(
        "actual_value",
        [percent / 100 for percent in RESULT_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return (
        actuals.filter(isnotnull("actual_value"))
        .join(broadcast_if_small(date_lookup), "event_date")
        .groupBy("benchmark_period_key", "date_flag")
        .agg(
            count("*").alias("value_count"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(RESULT_PERCENTILES)
            ),
        )
    )


def estimate_traffic_deciles(averages: DataFrame) -> DataFrame:
    """Assign deciles from nine approximate cut points per date flag instead of ranking. Ties share a decile."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    cut_points = averages.groupBy("date_flag").agg(
        percentile_approx(
            -col("foot_traffic_avg"), probabilities, PERCENTILE_ACCURACY
        ).alias("negated_cuts")
    )
    return averages.join(broadcast_if_small(cut_points), "date_flag").selectExpr(
        "facility_code",
        "date_flag",
        "foot_traffic_avg",
        "1 + size(filter(negated_cuts, cut -> -cut > foot_traffic_avg)) AS decile_rank",
    )


def estimate_event_coverage(actuals: DataFrame) -> DataFrame:
    """Roll up row counts and approximate distinct counts of facilities and facility days by office and month.

    HyperLogLog sketches are built once per office and month, then merged for the office and grand totals.
    """
    group_cols = ("regional_office_name", "source_sheet_name")
    distinct_keys = {
        "facility_count": xxhash64("facility_name"),
        "facility_days": when(
            isnotnull("event_date"), xxhash64("facility_name", "event_date")
        ),
    }
    sketches = actuals.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    grouping_level = expr(
        "CASE grouping_id() WHEN 0 THEN 'office_month' WHEN 1 THEN 'office' ELSE 'total' END"
    )
    return (
        sketches.rollup(*group_cols)
        .agg(
            grouping_level.alias("grouping_level"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .select("grouping_level", *group_cols, "row_count", *distinct_keys)
    )
