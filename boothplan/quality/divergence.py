"""Analysis of numeric differences between two engines: floating-point error, intermediate precision and rounding modes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

from boothplan.functions.floats import is_finite, round_binary_exact, ulp_distance
from boothplan.functions.numbers import divide_half_away, divide_half_even
from boothplan.models.chain import ModelChain
from boothplan.models.seasonal import MONTH_KEYS, WEEK_KEYS
from boothplan.operators.compare import join_sides_by_key
from boothplan.operators.percentiles import describe_values
from boothplan.operators.reshape import DayColumns
from boothplan.operators.small import create_small_dataframe

# Metrics computed for each pair of values. The last three are null unless the values differ.
MEASURES = {
    "left": "`left`",
    "right": "`right`",
    "signed_diff": "`left` - `right`",
    "abs_diff": "if(ulp_distance > 0, abs(`left` - `right`), NULL)",
    "rel_diff": "if(ulp_distance > 0, abs(`left` - `right`) / greatest(abs(`left`), abs(`right`)), NULL)",
    "ulp_distance": "if(ulp_distance > 0, double(ulp_distance), NULL)",
}

# Absolute tolerance within which two means are considered equal.
TOLERANCE = "0.000000001"
# Number of decimal places to which a fixed-point warehouse rounds every mean.
FIXED_POINT_DECIMALS = 6


def _divide_to_nearest_double(total: Column, count: Column) -> Column:
    """Return the double nearest to the quotient of two integers. Totals beyond 2**53 use decimal division."""
    decimal_quotient = (total.cast("decimal(19,0)") / count.cast("bigint")).cast(
        "double"
    )
    return when(F.abs(total) > 2**53, decimal_quotient).otherwise(
        try_divide(total, count)
    )


def build_sensor_mean_pairs(traffic_daily: DataFrame) -> DataFrame:
    """Pair each sensor row's spreadsheet average (``left``) with the exactly recomputed mean (``right``)."""
    daily_counts = array_compact(DayColumns.of(traffic_daily, "bigint").cells())
    sensor_rows = traffic_daily.filter(is_finite("annual_avg")).select(
        "facility_code",
        "facility_name",
        col("annual_avg").alias("left"),
        daily_counts.alias("counts"),
    )
    mean = aggregate(
        "counts",
        lit(0).cast("bigint"),
        lambda total, count: total + count,
        lambda total: _divide_to_nearest_double(total, size("counts")),
    )
    # Exploding an array of zero or one elements drops nulls and evaluates the mean once. A filter would re-evaluate it.
    pairs = sensor_rows.withColumn("right", explode(array_compact(array(mean)))).drop(
        "counts"
    )
    return pairs.withColumn("ulp_distance", ulp_distance("left", "right"))


def pair_values_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Join one column of two engines' results by key, for the reports below. Keeps only pairs of finite values."""
    side_values = {
        side: col(side)[value_column].cast("double") for side in ("left", "right")
    }
    pairs = join_sides_by_key(
        left.select(*keys, value_column), right.select(*keys, value_column), keys
    ).withColumns(side_values)
    finite_pairs = pairs.filter(is_finite("left") & is_finite("right"))
    return finite_pairs.select(
        *keys, *side_values, ulp_distance("left", "right").alias("ulp_distance")
    )


def summarize_divergence(pairs: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and median of each of the :data:`MEASURES`. ``pairs`` is scanned twice."""
    stack_args = ", ".join(
        f"'{name}', {expression}" for name, expression in MEASURES.items()
    )
    values = pairs.selectExpr(
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)"
    )
    measure_names = create_small_dataframe(
        pairs.sparkSession, zip(MEASURES), "measure string"
    )
    stats = describe_values(values, ["measure"], "value").withColumnRenamed(
        "value_count", "pair_count"
    )
    return measure_names.join(stats, "measure", "left").fillna({"pair_count": 0})


def build_ulp_histogram(pairs: DataFrame, max_bins: int = 8) -> DataFrame:
    """Count the differing pairs at each of the ``max_bins`` smallest ``ulp_distance`` values."""
    counts = (
        pairs.filter("ulp_distance > 0")
        .groupBy("ulp_distance")
        .agg(F.count("*").alias("pair_count"))
    )
    return counts.orderBy("ulp_distance").limit(max_bins)


def get_most_divergent_pairs(pairs: DataFrame, limit: int = 3) -> DataFrame:
    """Return the pairs with the largest ULP distance, ranked in ``place``. Ties are broken by the columns, left to right."""
    sort_order = [desc("ulp_distance"), *map(asc_nulls_last, pairs.columns)]
    top_pairs = pairs.filter("ulp_distance > 0").orderBy(*sort_order).limit(limit)
    return top_pairs.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def _mean(total: str, count: str) -> Column:
    """Divide two integers to 19 decimal places, which these checks can treat as exact."""
    return expr(f"CAST({total} AS DECIMAL(19, 0)) / CAST({count} AS DECIMAL(20, 0))")


def _add_exact_and_rounded_means(
    df: DataFrame, total: str, count: str, decimals: int
) -> DataFrame:
    rounded = col("left").cast(f"decimal({19 + decimals},{decimals})")
    return df.withColumn("left", _mean(total, count)).withColumn("right", rounded)


def _build_daily_index_pairs(chain: ModelChain, decimals: int) -> DataFrame:
    return chain.seasonal_index.withColumns(
        {"left": col("z_score"), "right": F.round("z_score", decimals)}
    )


def _build_week_mean_pairs(chain: ModelChain, decimals: int) -> DataFrame:
    return _add_exact_and_rounded_means(
        chain.week_totals, "tenths", "day_count * 10", decimals
    )


def _build_month_mean_pairs(chain: ModelChain, decimals: int) -> DataFrame:
    left_mean, right_mean = (
        avg(col(side).cast("decimal(24,18)")) for side in ("left", "right")
    )
    by_month = _build_week_mean_pairs(chain, decimals).groupBy(*MONTH_KEYS)
    return by_month.agg(
        left_mean.alias("left"), F.round(right_mean, decimals).alias("right")
    )


def _build_actual_mean_pairs(chain: ModelChain, decimals: int) -> DataFrame:
    return _add_exact_and_rounded_means(
        chain.period_tallies.filter("valued_days > 0"),
        "total_actual",
        "valued_days",
        decimals,
    )


# One check per model chain stage. Each returns its keys, the exact value as ``left`` and the fixed-point value as ``right``.
MEAN_CHECKS: dict[str, Callable[[ModelChain, int], DataFrame]] = {
    "daily_index": _build_daily_index_pairs,
    "week_mean": _build_week_mean_pairs,
    "month_mean": _build_month_mean_pairs,
    "actual_mean": _build_actual_mean_pairs,
}


def run_mean_check(
    chain: ModelChain, check_name: str, decimals: int = FIXED_POINT_DECIMALS
) -> DataFrame:
    """Compare one stage's exact means with those of an engine that rounds each mean to ``decimals`` places."""
    abs_diffs = MEAN_CHECKS[check_name](chain, decimals).selectExpr(
        "abs(`left` - `right`) AS distance"
    )
    diff_above_tolerance = expr(f"if(distance > {TOLERANCE}, double(distance), NULL)")
    return abs_diffs.agg(
        lit(check_name).alias("check_name"),
        F.count("*").alias("compared_rows"),
        F.count(diff_above_tolerance).alias("differing_rows"),
        coalesce(F.max(diff_above_tolerance), lit(0.0)).alias("max_abs_diff"),
    )


def compare_rounding_modes(week_totals: DataFrame) -> DataFrame:
    """Round the weekly mean index to one decimal place with four rounding modes, and flag whether they agree."""
    tenths = col("tenths")
    day_count = col("day_count")
    ten = lit(10)
    means = week_totals.withColumn("mean_index", tenths / (day_count * 10))
    rounded = means.select(
        *WEEK_KEYS,
        "mean_index",
        (divide_half_away(tenths, day_count) / 10).alias("half_away"),
        (divide_half_even(tenths, day_count) / 10).alias("half_even"),
        (divide_half_away(divide_half_away(tenths * 10, day_count), ten) / 10).alias(
            "nested"
        ),
        round_binary_exact("mean_index", 1).alias("binary_exact"),
    )
    all_agree = expr(
        "half_away = half_even AND half_away = nested AND half_away = binary_exact"
    )
    return rounded.withColumn("all_agree", all_agree)
