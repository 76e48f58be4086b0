"""Benchmarks: historical performance of facilities with similar traffic, by period and date flag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, last_day, lit, nullif, trunc

from boothplan.functions.dates import period_key
from boothplan.functions.numbers import divide_half_away
from boothplan.operators.joins import (
    join_date_ranges,
    join_group_aggregates,
    hint_shuffle_hash,
)
from boothplan.operators.percentiles import integer_percentiles
from boothplan.operators.small import broadcast_if_small
from boothplan.sources.schemas import (
    FACILITY_COLUMNS,
    FACILITY_SCHEMA,
    PERIOD_COLUMNS,
    PERIOD_SCHEMA,
)

PERCENTS = (10, 20, 25, 30, 40, 50, 60, 70, 75, 90)
BENCHMARK_COLUMNS = (*(f"p{percent}" for percent in PERCENTS), "max_performance")
PEER_PERCENTS = (25, 50, 75, 90, 100)
ROLLING_MONTH_COUNTS = (3, 6, 12)

AVERAGE_KEYS = ("benchmark_period_key", "facility_code", "date_flag")
PEER_KEYS = ("benchmark_period_key", "date_flag", "decile_rank")
PARTIAL_AGG_COLUMNS = ("actual_days", "valued_days", "total_actual")

BENCHMARK_FIELDS = ", ".join(f"{name} bigint" for name in BENCHMARK_COLUMNS)
BENCHMARK_SCHEMA = (
    f"{PERIOD_SCHEMA}, date_flag string, decile_rank int, {BENCHMARK_FIELDS}"
)
AVERAGE_SCHEMA = f"""{PERIOD_SCHEMA}, {FACILITY_SCHEMA}, date_flag string, decile_rank int,
    actual_days bigint, total_actual bigint, avg_actual bigint"""


def _to_partial_aggregates(results: DataFrame) -> DataFrame:
    """Convert daily results to additive partial aggregates. A null ``actual`` still counts towards ``actual_days``."""
    return results.selectExpr(
        "facility_code",
        "calendar_date",
        "date_flag",
        "1L AS actual_days",
        "if(actual IS NULL, 0L, 1L) AS valued_days",
        "actual AS total_actual",
    )


def merge_partial_aggregates(
    partial_aggs: DataFrame, keys: Sequence[str | Column] = AVERAGE_KEYS
) -> DataFrame:
    """Sum partial aggregates by key. Merging the aggregates of disjoint inputs equals aggregating their union."""
    return partial_aggs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS)
    )


def _aggregate_by_period(partial_aggs: DataFrame, periods: DataFrame) -> DataFrame:
    date_ranges = periods.select(
        "benchmark_period_key", "period_start_date", "period_end_date"
    )
    return merge_partial_aggregates(
        join_date_ranges(
            partial_aggs,
            "calendar_date",
            date_ranges,
            "period_start_date",
            "period_end_date",
        )
    )


def period_tallies(results: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum days and contracts per period, facility and flag. A result counts in every period containing its date."""
    return _aggregate_by_period(_to_partial_aggregates(results), periods)


def mean_actual() -> Column:
    """Return the mean result from the partial aggregates, rounded half away from zero; null if all values are null."""
    return divide_half_away("total_actual", nullif("valued_days", lit(0)))


def period_averages(period_totals: DataFrame, deciles: DataFrame) -> DataFrame:
    """Add the rounded ``avg_actual`` and the traffic ``decile_rank``, null if the facility has none."""
    ranks = hint_shuffle_hash(
        deciles.select("facility_code", "date_flag", "decile_rank")
    )
    return period_totals.join(ranks, ["facility_code", "date_flag"], "left").withColumn(
        "avg_actual", mean_actual()
    )


def _with_period_columns(df: DataFrame, periods: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(periods).select(*PERIOD_COLUMNS), "benchmark_period_key"
    )


def enrich_averages(
    averages: DataFrame, periods: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Join the period and facility attributes, which are kept out of the aggregation."""
    metric_columns = (
        "date_flag",
        "decile_rank",
        "actual_days",
        "total_actual",
        "avg_actual",
    )
    enriched = _with_period_columns(
        averages.join(hint_shuffle_hash(facilities), "facility_code", "left"), periods
    )
    return enriched.select(*PERIOD_COLUMNS, *FACILITY_COLUMNS, *metric_columns)


def peer_benchmarks(
    averages: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute percentiles and the maximum of facility averages per period, flag and decile, null decile included."""
    percentiles = integer_percentiles(
        averages, PEER_KEYS, "avg_actual", (*percents, 100)
    )
    return percentiles.withColumnsRenamed(
        {"p100": "max_performance", "value_count": "facility_count"}
    )


def enrich_benchmarks(benchmarks: DataFrame, periods: DataFrame) -> DataFrame:
    """Join the period attributes to the output of :func:`peer_benchmarks`."""
    enriched = _with_period_columns(benchmarks, periods)
    return enriched.select(
        *PERIOD_COLUMNS, "date_flag", "decile_rank", *BENCHMARK_COLUMNS
    )


def join_peer_percentiles(averages: DataFrame) -> DataFrame:
    """Add peer group percentiles to each facility's average, using a join instead of a window function."""
    renames = {
        "value_count": "peer_count",
        **{f"p{percent}": f"peer_p{percent}" for percent in PEER_PERCENTS},
    }
    peer_stats = integer_percentiles(
        averages, PEER_KEYS, "avg_actual", PEER_PERCENTS
    ).withColumnsRenamed(renames)
    facility_averages = averages.select(*AVERAGE_KEYS, "decile_rank", "avg_actual")
    return join_group_aggregates(
        facility_averages, broadcast_if_small(peer_stats), PEER_KEYS
    )


def rolling_periods(
    calendar: DataFrame, month_counts: Sequence[int] = ROLLING_MONTH_COUNTS
) -> DataFrame:
    """Generate all rolling periods of the given lengths in which every month has a date in the calendar."""
    months = calendar.select(trunc("calendar_date", "month").alias("month")).distinct()
    return (
        months.withColumn("period_month_count", explode(lit(list(month_counts))))
        .withColumn("place", expr("explode(sequence(0, period_month_count - 1))"))
        .groupBy(
            "period_month_count", expr("add_months(month, -place) AS period_start_date")
        )
        .agg(
            count("*").alias("months_found"),
            last_day(F.max("month")).alias("period_end_date"),
        )
        .filter("months_found = period_month_count")
        .withColumn(
            "benchmark_period_key", period_key("period_start_date", "period_end_date")
        )
    )


def rolling_benchmarks(
    results: DataFrame, deciles: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the p50, p75, p90 and maximum benchmarks for :func:`rolling_periods`.

    Each day falls in about twenty periods, so results are pre-aggregated by month before the range join fans them out.
    """
    month = trunc("calendar_date", "month").alias("calendar_date")
    monthly_totals = merge_partial_aggregates(
        _to_partial_aggregates(results), ["facility_code", "date_flag", month]
    )
    benchmarks = peer_benchmarks(
        period_averages(_aggregate_by_period(monthly_totals, periods), deciles),
        (50, 75, 90),
    )
    period_lengths = broadcast_if_small(
        periods.select("benchmark_period_key", "period_month_count")
    )
    return period_lengths.join(benchmarks, "benchmark_period_key")
