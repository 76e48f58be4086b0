"""Target calculation: each facility's target is the next peer benchmark above its current performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    map_from_entries,
    struct,
    when,
)

from boothplan.models.benchmarks import BENCHMARK_COLUMNS, BENCHMARK_FIELDS, PEER_KEYS
from boothplan.operators.joins import hint_shuffle_hash, cross_join_small
from boothplan.operators.small import broadcast_if_small
from boothplan.session import get_shuffle_partitions
from boothplan.sources.schemas import (
    FACILITY_COLUMNS,
    FACILITY_SCHEMA,
    PERIOD_COLUMNS,
    PERIOD_SCHEMA,
)

STANDARD_PERCENTILES = ("p50", "p60", "p70", "p75", "p90")
CHALLENGE_PERCENTILES = ("p60", "p70", "p75", "p90")
MIN_STANDARD_TARGET = 1
TARGET_COLUMNS = ("standard_target", "challenge_target")
SNAPSHOT_SCHEMA = f"""{PERIOD_SCHEMA}, {FACILITY_SCHEMA}, date_flag string, decile_rank int, avg_actual bigint,
    {BENCHMARK_FIELDS}, standard_target bigint, challenge_target bigint"""


def _next_percentile_above(baseline_column: str, percentiles: Sequence[str]) -> Column:
    """Return the first percentile strictly above the baseline, falling back to the peer group's maximum."""
    when_clauses = " ".join(
        f"WHEN {percentile} > {baseline_column} THEN {percentile}"
        for percentile in percentiles
    )
    return expr(f"CASE {when_clauses} ELSE max_performance END")


def standard_target() -> Column:
    """Return the next percentile above ``avg_actual``, the median if there is no history, or null if no benchmark."""
    target = when(isnull("avg_actual"), col("p50")).otherwise(
        _next_percentile_above("avg_actual", STANDARD_PERCENTILES)
    )
    return when(target < MIN_STANDARD_TARGET, MIN_STANDARD_TARGET).otherwise(target)


def challenge_target() -> Column:
    """Return the next percentile above ``standard_target``. With no floor, it is the lower target if all peers are 0."""
    return _next_percentile_above("standard_target", CHALLENGE_PERCENTILES)


def _collect_per_facility(
    df: DataFrame, key: Column, value_column: str, output_column: str
) -> DataFrame:
    map_col = map_from_entries(collect_list(struct(key, value_column)))
    return hint_shuffle_hash(
        df.groupBy("facility_code").agg(map_col.alias(output_column))
    )


def standings(
    facilities: DataFrame,
    periods: DataFrame,
    calendar: DataFrame,
    deciles: DataFrame,
    averages: DataFrame,
) -> DataFrame:
    """Return ``decile_rank`` and ``avg_actual`` for every facility, period and date flag.

    A facility without a decile has no peer group, so its average is also set to null.

    Each facility's deciles and averages are collected into maps of at most periods * flags entries and
    joined before the cross joins, so the expanded result is never shuffled.
    """
    period_and_flag = struct("benchmark_period_key", "date_flag")
    facility_maps_df = (
        facilities.select(*FACILITY_COLUMNS)
        .repartition(get_shuffle_partitions(facilities.sparkSession), "facility_code")
        .join(
            _collect_per_facility(deciles, col("date_flag"), "decile_rank", "deciles"),
            "facility_code",
            "left",
        )
        .join(
            _collect_per_facility(averages, period_and_flag, "avg_actual", "averages"),
            "facility_code",
            "left",
        )
    )
    facility_flags_df = cross_join_small(
        facility_maps_df, calendar.select("date_flag").distinct()
    )
    decile = expr("deciles[date_flag]")
    return cross_join_small(facility_flags_df, periods.select(*PERIOD_COLUMNS)).select(
        *PERIOD_COLUMNS,
        *FACILITY_COLUMNS,
        "date_flag",
        decile.alias("decile_rank"),
        when(decile.isNotNull(), col("averages")[period_and_flag]).alias("avg_actual"),
    )


def planning_snapshot(
    facility_standings: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Join peer group benchmarks to the output of :func:`standings` and add the standard and challenge targets."""
    peer_benchmarks = broadcast_if_small(
        benchmarks.select(*PEER_KEYS, *BENCHMARK_COLUMNS)
    )
    return (
        facility_standings.join(peer_benchmarks, list(PEER_KEYS), "left")
        .select(
            *facility_standings.columns,
            *BENCHMARK_COLUMNS,
            standard_target().alias("standard_target"),
        )
        .withColumn("challenge_target", challenge_target())
    )
