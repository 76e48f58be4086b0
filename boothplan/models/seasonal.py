"""Seasonal index: a facility's daily traffic relative to its other days with the same date flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    map_from_entries,
    month,
    struct,
    when,
)

from boothplan.date_flags import (
    BRIDGE_HOLIDAY,
    REGULAR_WEEKEND,
    THREE_DAY_HOLIDAY,
    WEEKDAY,
)
from boothplan.functions import ColumnOrName, as_column
from boothplan.functions.dates import week_of_month
from boothplan.functions.numbers import WIDE_INTEGER, mean_of_tenths, to_tenths
from boothplan.models.traffic import SensorCounts
from boothplan.operators.joins import hint_shuffle_hash, cross_join_small
from boothplan.operators.small import broadcast_if_small
from boothplan.scratch import materialize
from boothplan.session import get_shuffle_partitions

# Date flags that recur throughout the year. The others are already season-specific, so they get the neutral index.
SEASONAL_FLAGS = (WEEKDAY, REGULAR_WEEKEND, THREE_DAY_HOLIDAY, BRIDGE_HOLIDAY)
NEUTRAL_INDEX = 1.0

# Flags to fall back to, in priority order, when a month has no index for a date's own flag.
FALLBACK_FLAGS = {
    "three_day_holiday": THREE_DAY_HOLIDAY,
    "regular_weekend": REGULAR_WEEKEND,
}
MONTH_SOURCES = ("month", *FALLBACK_FLAGS)

MAX_WEEKS_IN_MONTH = 6
WEEK_KEYS = ("facility_code", "month_no", "week_number_monthly", "date_flag")
MONTH_KEYS = ("facility_code", "month_no", "date_flag")

# Relative tolerance, well above floating-point error. Values this close to a rounding boundary use exact arithmetic.
_ROUNDING_EPSILON = 1e-9


def _index_in_tenths(count: Column, group_stats: Column) -> Column:
    """Return the index in tenths: 10 + 2z rounded half up, where z is the z-score of the count within its group.

    Rounding boundaries occur where 4z is an odd integer k. For n readings with sum s, a count x is at or above
    a boundary if 16 (n - 1) (nx - s) |nx - s| >= k |k| n * ``cell_spread``, evaluated in exact integer arithmetic.
    """
    n = group_stats.cell_count
    scaled_deviation = count * n - group_stats.cell_sum
    scaled_z = scaled_deviation / n / group_stats.std_count * 4
    floor_tenths = floor(scaled_z / 2)
    boundary = 2 * floor_tenths + 1
    round_up_exact = scaled_deviation.cast(WIDE_INTEGER) * F.abs(scaled_deviation) * (
        16 * (n - 1)
    ) >= (group_stats.cell_spread * n * (boundary * F.abs(boundary)))
    round_up = when(
        F.abs(scaled_z - boundary) < _ROUNDING_EPSILON * F.abs(boundary), round_up_exact
    ).otherwise(scaled_z > boundary)
    return 10 + floor_tenths + round_up.cast("int")


def daily_index(sensors: SensorCounts, statistics: DataFrame) -> DataFrame:
    """Compute ``z_score`` per sensor reading: its T-score (mean 50, stddev 10) divided by 50, to one decimal.

    Readings without a usable standard deviation, or whose index would not be positive, get the neutral index.
    """
    stats_entry = struct(
        "date_flag", struct("cell_count", "cell_sum", "cell_spread", "std_count")
    )
    stats_by_facility = (
        statistics.filter("facility_code IS NOT NULL AND std_count > 0")
        .filter(col("date_flag").isin(*SEASONAL_FLAGS))
        .groupBy("facility_code")
        .agg(map_from_entries(collect_list(stats_entry)).alias("spreads"))
    )
    return (
        sensors.cells(stats_by_facility)
        .withColumn("group", expr("spreads[date_flag]"))
        .withColumn("tenths", _index_in_tenths(col("sensor_count"), col("group")))
        .select(
            "traffic_date",
            "facility_code",
            "facility_name",
            when(col("tenths") > 0, col("tenths") / 10)
            .otherwise(NEUTRAL_INDEX)
            .alias("z_score"),
            month("traffic_date").cast("bigint").alias("month_no"),
            week_of_month("traffic_date").alias("week_number_monthly"),
            "date_flag",
        )
    )


def week_totals(daily: DataFrame) -> DataFrame:
    """Aggregate daily indices per facility code, month, week and flag into a ``tenths`` sum and a ``day_count``."""
    return daily.groupBy(*WEEK_KEYS).agg(
        F.sum(to_tenths("z_score")).alias("tenths"), F.count("*").alias("day_count")
    )


def pool_unknown_codes(totals: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join facility names to :func:`week_totals`, grouping codes missing from the master under a null code.

    Only unmatched totals are shuffled again. Matched totals are multiplied by their row's duplicate count in the master.
    """
    master_counts = facilities.groupBy("facility_code", "facility_name").agg(
        F.count("*").alias("copies")
    )
    joined = materialize(
        totals.join(hint_shuffle_hash(master_counts), "facility_code", "left"),
        "week-totals",
    )
    sum_columns = "tenths", "day_count"
    matched = joined.filter("copies IS NOT NULL").selectExpr(
        "facility_code",
        "facility_name",
        *WEEK_KEYS[1:],
        *(f"{name} * copies AS {name}" for name in sum_columns),
    )
    unmatched = (
        joined.filter("copies IS NULL")
        .groupBy(*WEEK_KEYS[1:])
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def compute_weekly_means(totals: DataFrame) -> DataFrame:
    """Compute ``avg_z_score`` from the weekly totals, rounded to one decimal."""
    return totals.withColumn("avg_z_score", mean_of_tenths("tenths", "day_count")).drop(
        "tenths", "day_count"
    )


def week_index(daily: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the mean daily index per facility, month, week of the month and flag."""
    return compute_weekly_means(pool_unknown_codes(week_totals(daily), facilities))


def _mean_weekly_index() -> Column:
    return mean_of_tenths(F.sum(to_tenths("avg_z_score")), F.count("*"))


def month_index(weeks: DataFrame) -> DataFrame:
    """Average the rounded weekly indices per month. Weeks are weighted equally, regardless of their day count."""
    by_month = weeks.groupBy("facility_code", "facility_name", *MONTH_KEYS[1:])
    return by_month.agg(_mean_weekly_index().alias("avg_z_score"))


def index_books(weeks: DataFrame) -> DataFrame:
    """Build one ``index_book`` per facility code: a map from (month, flag) to the monthly and weekly indices.

    Each map has at most twelve entries per flag. A single join on the facility code then covers all four
    fallback levels, before the rows are expanded by date.
    """
    weekly_aggs = (
        expr(f"max(avg_z_score) FILTER (WHERE week_number_monthly = {week + 1})")
        for week in range(MAX_WEEKS_IN_MONTH)
    )
    return (
        weeks.filter("facility_code IS NOT NULL AND date_flag IS NOT NULL")
        .repartition(get_shuffle_partitions(weeks.sparkSession), "facility_code")
        .groupBy(*MONTH_KEYS)
        .agg(
            struct(
                array(*weekly_aggs).alias("weeks"), _mean_weekly_index().alias("month")
            ).alias("page")
        )
        .groupBy("facility_code")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(struct(month_no, date_flag), page))) AS index_book"
            )
        )
    )


def with_seasonal_indices(df: DataFrame, index_maps: DataFrame) -> DataFrame:
    """Join each facility's ``index_book``, repartitioning first so the later fan-out is spread across all tasks."""
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), "facility_code"
    )
    return repartitioned.join(hint_shuffle_hash(index_maps), "facility_code", "left")


def index_candidates() -> Column:
    """Return a struct of candidate indices, looked up in ``index_book`` by ``month_no`` and ``date_flag``."""
    entry_expr = "index_book[struct(month_no, date_flag)]"
    fallback_exprs = (
        f"if({entry_expr} IS NULL, index_book[struct(month_no, '{flag}' AS date_flag)].month, NULL) AS {name}"
        for name, flag in FALLBACK_FLAGS.items()
    )
    return expr(
        f"struct({entry_expr}.weeks AS weeks, {entry_expr}.month AS month, {', '.join(fallback_exprs)})"
    )


def index_fallback_chain(
    candidates_col: str, week: ColumnOrName = "week_number_monthly"
) -> dict[str, Column]:
    """Return the four fallback levels for a week of the month, keyed by name. The first non-null value applies."""
    monthly_indices = {name: col(f"{candidates_col}.{name}") for name in MONTH_SOURCES}
    return {
        "week": get(f"{candidates_col}.weeks", (as_column(week) - 1).try_cast("int")),
        **monthly_indices,
    }


def build_index_lookup(
    facilities: DataFrame, calendar: DataFrame, index_maps: DataFrame
) -> DataFrame:
    """Resolve the index for every facility and date, recording the fallback level used in ``index_source``."""
    fallbacks = index_fallback_chain("indices")
    source = coalesce(
        *(when(index.isNotNull(), name) for name, index in fallbacks.items()),
        lit("none"),
    )
    days = broadcast_if_small(calendar).select(
        "month_no", "date_flag", "calendar_date", "week_number_monthly"
    )
    month_flags = calendar.select("month_no", "date_flag").distinct()
    return (
        cross_join_small(
            with_seasonal_indices(facilities.select("facility_code"), index_maps),
            month_flags,
        )
        .withColumn("indices", index_candidates())
        .join(days, ["month_no", "date_flag"])
        .select(
            "facility_code",
            "calendar_date",
            "date_flag",
            coalesce(*fallbacks.values()).alias("z_score"),
            source.alias("index_source"),
        )
    )
