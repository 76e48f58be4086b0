"""Audits for data issues that cause duplicate, ambiguous or null targets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    struct,
    when,
)

from boothplan.functions.numbers import scale_by_index
from boothplan.models.seasonal import MONTH_SOURCES
from boothplan.models.slots import (
    ADJUSTED_COLUMNS,
    explode_blocks_to_days,
    month_blocks,
)
from boothplan.operators.compare import column_differences
from boothplan.operators.reshape import union_all

# Maps each lookup table to its (key, value) SQL expressions.
LOOKUP_TABLES = {
    "name_mappings": ("original_name", "mapped_name"),
    "facility_master": ("trim(facility_name)", "facility_code"),
    "excluded_facilities": ("trim(facility_name)", "facility_name"),
    "traffic_daily": ("facility_code", "facility_name"),
    "traffic_totals": ("facility_code", "foot_traffic_total"),
    "office_limits": ("regional_office", "daily_event_limit"),
}


def find_duplicate_keys(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return the duplicate keys in each lookup table, with their row counts and distinct value counts."""
    column_names = ("table_name", "key_text", "value")
    entries = union_all(
        read_raw(table)
        .selectExpr(f"'{table}'", f"string({key})", f"string({value})")
        .toDF(*column_names)
        for table, (key, value) in LOOKUP_TABLES.items()
    )
    return (
        entries.filter(isnotnull("key_text"))
        .groupBy(*column_names)
        .count()
        .groupBy("table_name", "key_text")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_values"))
        .filter("row_count > 1")
    )


def find_conflicting_results(daily_results: DataFrame) -> DataFrame:
    """Return the facility days with more than one distinct result. Null counts as a distinct value."""
    return (
        daily_results.filter(isnotnull("calendar_date"))
        .groupBy("facility_code", "calendar_date")
        .agg(
            count("*").alias("value_count"),
            F.min("actual").alias("min_actual"),
            F.max("actual").alias("max_actual"),
            bool_or(isnull("actual")).alias("has_null"),
        )
        .filter("value_count > 1")
    )


def summarize_target_coverage(blocks: DataFrame) -> DataFrame:
    """Count the slots per period and office by ``status``: ``ok``, or the first missing input.

    A week has an index only if its month has one, so all days in a month block have the same status.
    """
    has_index = coalesce(*(f"indices.{source}" for source in MONTH_SOURCES)).isNotNull()
    status = (
        when(isnotnull("standard_target") & has_index, "ok")
        .when(isnull("decile_rank"), "no_decile")
        .when(isnull("standard_target"), "no_benchmark")
        .otherwise("no_index")
    )
    group_keys = ("benchmark_period_key", "regional_office", "status")
    return (
        blocks.withColumn("status", status)
        .groupBy(*group_keys, "facility_code", isnotnull("cpa").alias("has_target_cpa"))
        .agg(F.sum("day_count").alias("slots"))
        .groupBy(*group_keys)
        .agg(
            F.sum("slots").alias("slot_rows"),
            count("*").alias("facility_count"),
            expr("sum(if(has_target_cpa, 0, slots))").alias("slots_without_cpa"),
        )
    )


def summarize_exclusions(exclusions: DataFrame, slots_per_facility: int) -> DataFrame:
    """Count slots and facilities by exclusion flag. The flag is constant per facility, so no slot rows are generated."""
    return (
        exclusions.groupBy(
            expr("coalesce(string(is_excluded), 'unknown') AS flag_value")
        )
        .agg(
            (count("*") * slots_per_facility).alias("slot_rows"),
            count("*").alias("facility_count"),
            count_if("is_listed").alias("listed_facilities"),
        )
        .filter("slot_rows > 0")
    )


def compare_period_targets(
    flag_targets: DataFrame,
    index_lookups: DataFrame,
    calendar: DataFrame,
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Compare the daily targets of two benchmark periods, column by column.

    The periods are paired per facility and flag before being exploded to days, which avoids shuffling slot rows.
    """
    target_struct = struct(*ADJUSTED_COLUMNS)
    period_keys = {"left": left_key, "right": right_key}
    side_aggs = (
        first(
            when(col("benchmark_period_key") == key, target_struct), ignorenulls=True
        ).alias(side)
        for side, key in period_keys.items()
    )
    pairs = flag_targets.groupBy("facility_code", "date_flag").agg(*side_aggs)
    adjusted_structs = {
        side: struct(
            f"{side}.*",
            *(
                scale_by_index(f"{side}.{name}", "z_score").alias(adjusted_name)
                for name, adjusted_name in ADJUSTED_COLUMNS.items()
            ),
        )
        for side in period_keys
    }
    daily_pairs = explode_blocks_to_days(
        month_blocks(pairs, index_lookups, calendar), calendar
    ).withColumns(adjusted_structs)
    return column_differences(
        daily_pairs, [*ADJUSTED_COLUMNS, *ADJUSTED_COLUMNS.values()]
    )
