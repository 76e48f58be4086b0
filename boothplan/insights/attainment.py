"""Backtesting of targets against historical results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    isnotnull,
    map_from_entries,
    struct,
    try_divide,
)

from boothplan.functions.dates import year_month
from boothplan.functions.numbers import scale_by_index
from boothplan.models.seasonal import (
    index_candidates,
    index_fallback_chain,
    with_seasonal_indices,
)
from boothplan.models.targets import TARGET_COLUMNS
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import broadcast_if_small


def attainment(
    daily_results_df: DataFrame,
    flag_targets_df: DataFrame,
    seasonal_lookup_df: DataFrame,
    calendar_df: DataFrame,
) -> DataFrame:
    """Compare actuals with seasonally adjusted daily targets, aggregated by period, office and month.

    Only a small share of slots have an event, so targets are computed for the days with a result
    instead of being joined from the full fact table.
    """
    dates_df = broadcast_if_small(calendar_df).select(
        "calendar_date",
        "month_no",
        "week_number_monthly",
        year_month("calendar_date").alias("result_month"),
    )
    period_target_struct = struct(
        "benchmark_period_key", "regional_office", *TARGET_COLUMNS
    )
    facility_targets_df = (
        flag_targets_df.filter(isnotnull("standard_target"))
        .groupBy("facility_code", "date_flag")
        .agg(collect_list(period_target_struct).alias("periods"))
        .groupBy("facility_code")
        .agg(
            map_from_entries(collect_list(struct("date_flag", "periods"))).alias(
                "targets"
            )
        )
    )
    actuals_with_targets_df = (
        with_seasonal_indices(
            daily_results_df.filter(isnotnull("actual")), seasonal_lookup_df
        )
        .join(hint_shuffle_hash(facility_targets_df), "facility_code")
        .join(dates_df, "calendar_date")
        .withColumn("indices", index_candidates())
        .withColumn("z_score", coalesce(*index_fallback_chain("indices").values()))
        .select("result_month", "actual", "z_score", expr("inline(targets[date_flag])"))
        .filter(isnotnull("z_score"))
        .withColumns({name: scale_by_index(name, "z_score") for name in TARGET_COLUMNS})
    )
    return actuals_with_targets_df.groupBy(
        "benchmark_period_key", "regional_office", "result_month"
    ).agg(
        count("*").alias("result_days"),
        F.sum("actual").alias("actual_total"),
        F.sum("standard_target").alias("target_total"),
        expr("count_if(actual >= standard_target)").alias("standard_met"),
        expr("count_if(actual >= challenge_target)").alias("challenge_met"),
        try_divide(F.sum("actual"), F.sum("standard_target")).alias("attainment"),
    )
