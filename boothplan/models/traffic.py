"""Foot traffic models: derive each facility's decile per date flag from daily sensor counts and yearly totals."""

from collections.abc import Container, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from boothplan.functions import constant_array
from boothplan.functions.numbers import (
    WIDE_INTEGER,
    divide_half_away,
    divide_or_zero,
    integer_divide,
    long_divide,
    to_tenths,
)
from boothplan.operators.joins import join_salted, hint_shuffle_hash
from boothplan.operators.ranking import with_rank
from boothplan.operators.reshape import DayColumns, pivot_labels, unpivot_labels
from boothplan.operators.small import broadcast_if_small, collect_small
from boothplan.sources.schemas import AVERAGE_COLUMNS, DECILE_COLUMNS

ALL_MONTHS = range(1, 13)
_EXACT_AVERAGE = ("average_whole", "average_digits")


@dataclass(frozen=True)
class SensorCounts:
    """The wide sensor table with its day columns packed into a single array column, ``counts``.

    Facility attributes are joined before the array is exploded, so the exploded rows are never shuffled.
    """

    rows: DataFrame
    days: DayColumns
    day_flags: tuple[str | None, ...]

    @classmethod
    def of(
        cls,
        traffic_daily: DataFrame,
        calendar: DataFrame,
        months: Container[int] = ALL_MONTHS,
    ) -> "SensorCounts":
        """Pack the day columns for the given calendar months into an array. All other day columns are pruned."""
        days = DayColumns.of(traffic_daily, "bigint")
        days = replace(
            days,
            dates={
                name: day for name, day in days.dates.items() if day.month in months
            },
        )
        packed_df = traffic_daily.select(
            "facility_code", "facility_name", days.cells().alias("counts")
        )
        sensor_calendar = calendar.filter(
            array_contains(days.date_array(), col("calendar_date"))
        )
        flags_by_date = dict(
            collect_small(
                sensor_calendar.select("calendar_date", "date_flag"),
                "days with sensor counts",
            )
        )
        return cls(packed_df, days, tuple(map(flags_by_date.get, days.dates.values())))

    def cells(
        self, facility_lookup: DataFrame | None = None, how: str = "left"
    ) -> DataFrame:
        """Explode to one row per non-null reading, with ``traffic_date``, ``date_flag`` and ``sensor_count``.

        If given, ``facility_lookup`` is joined on facility code. The flag is null for dates outside the calendar.
        """
        df = self.rows
        if facility_lookup is not None:
            df = join_salted(
                df,
                facility_lookup,
                "facility_code",
                how,
                spread_by=["facility_name", "counts"],
            )
        flags = constant_array(self.day_flags, "string")
        return self.days.explode(
            df, "counts", "traffic_date", "sensor_count", date_flag=flags
        )


def flag_statistics(sensors: SensorCounts) -> DataFrame:
    """Compute the count, sum, mean and sample standard deviation of readings per facility code and flag.

    Null codes and flags form their own groups. ``cell_spread`` is ``n * sum(x^2) - sum(x)^2``, an exact integer, so
    the standard deviation does not depend on row order. Sums over 38 digits fail instead of losing precision.
    """
    return (
        sensors.cells()
        .groupBy("facility_code", "date_flag")
        .agg(
            count("*").alias("cell_count"),
            F.sum("sensor_count").alias("cell_sum"),
            F.sum(
                col("sensor_count").cast("decimal(19,0)") * col("sensor_count")
            ).alias("squares"),
        )
        .withColumn(
            "cell_spread",
            expr(f"squares * cell_count - CAST(cell_sum AS {WIDE_INTEGER}) * cell_sum"),
        )
        .selectExpr(
            "* EXCEPT (squares)",
            "cell_sum / cell_count AS mean_count",
            "sqrt(try_divide(double(cell_spread) / cell_count, cell_count - 1)) AS std_count",
        )
    )


def _yearly_totals(traffic_totals: DataFrame) -> DataFrame:
    """Return the mean reported yearly total per facility code, as the exact fraction ``total_sum / total_count``."""
    return (
        traffic_totals.filter(
            "facility_code IS NOT NULL AND foot_traffic_total IS NOT NULL"
        )
        .groupBy("facility_code")
        .agg(
            F.sum(col("foot_traffic_total").cast(WIDE_INTEGER)).alias("total_sum"),
            count("*").alias("total_count"),
        )
    )


def daily_estimates(sensors: SensorCounts, traffic_totals: DataFrame) -> DataFrame:
    """Allocate each facility's yearly total across its days in proportion to the sensor counts."""
    readings = sensors.rows.select(
        "facility_code", explode_outer("counts").alias("count")
    )
    facility_totals = (
        readings.groupBy("facility_code")
        .agg(F.sum("count").alias("code_sum"))
        .join(hint_shuffle_hash(_yearly_totals(traffic_totals)), "facility_code")
        .selectExpr(
            "facility_code",
            "code_sum",
            "double(total_sum) / total_count AS yearly_total",
        )
    )
    daily_ratio = divide_or_zero("sensor_count", "code_sum")
    return sensors.cells(facility_totals, "inner").select(
        "facility_code",
        "traffic_date",
        "date_flag",
        "sensor_count",
        daily_ratio.alias("daily_ratio"),
        (daily_ratio * col("yearly_total")).alias("foot_traffic"),
    )


def flag_averages(statistics: DataFrame, traffic_totals: DataFrame) -> DataFrame:
    """Compute the mean of :func:`daily_estimates` per facility code and flag from aggregates instead of daily rows.

    The mean is yearly total * (flag sum / facility sum) / flag reading count. It is returned both as
    ``foot_traffic_avg`` and as the exact fraction ``numerator / denominator``.
    """
    code_sum = F.sum("cell_sum").over(Window.partitionBy("facility_code"))
    return (
        statistics.withColumn("code_sum", code_sum.cast(WIDE_INTEGER))
        .filter(isnotnull("date_flag"))
        .join(hint_shuffle_hash(_yearly_totals(traffic_totals)), "facility_code")
        .selectExpr(
            "facility_code",
            "date_flag",
            "if(code_sum = 0, 0, total_sum * cell_sum) AS numerator",
            "if(code_sum = 0, 1, code_sum * total_count * cell_count) AS denominator",
        )
        .selectExpr("*", "double(numerator) / double(denominator) AS foot_traffic_avg")
    )


def rank_by_flag(averages: DataFrame) -> DataFrame:
    """Rank facilities within each flag by exact average traffic, descending, and assign deciles."""
    quotient_parts = integer_divide("numerator", "denominator"), long_divide(
        "numerator", "denominator"
    )
    exact_averages = averages.withColumns(
        dict(zip(_EXACT_AVERAGE, quotient_parts, strict=True))
    )
    ranked_df = with_rank(
        exact_averages,
        ["date_flag"],
        _EXACT_AVERAGE,
        "traffic_rank",
        descending=True,
        size_name="facility_count",
    )
    decile = expr("int((10 * traffic_rank + facility_count - 1) div facility_count)")
    return ranked_df.drop(*_EXACT_AVERAGE).withColumn("decile_rank", decile)


def build_decile_table(ranks: DataFrame, traffic_daily: DataFrame) -> DataFrame:
    """Pivot to one row per ranked facility, with its rounded average and decile for each of the nine flags."""
    rounded_df = ranks.withColumn(
        "rounded_avg", divide_half_away("numerator", "denominator")
    )
    pivoted_df = pivot_labels(
        rounded_df,
        ["facility_code"],
        "date_flag",
        {"rounded_avg": AVERAGE_COLUMNS, "decile_rank": DECILE_COLUMNS},
    )
    facility_names = traffic_daily.groupBy("facility_code").agg(
        F.min("facility_name").alias("facility_name")
    )
    return pivoted_df.join(hint_shuffle_hash(facility_names), "facility_code").select(
        "facility_code",
        "facility_name",
        *AVERAGE_COLUMNS.values(),
        *DECILE_COLUMNS.values(),
    )


def flag_overview(
    seasonal_index: DataFrame, wide_deciles: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the row count, out-of-calendar count, index sum, average traffic and decile per facility and flag."""
    calendar_dates = broadcast_if_small(calendar).selectExpr(
        "calendar_date AS traffic_date", "true AS in_calendar"
    )
    grouped = seasonal_index.join(calendar_dates, "traffic_date", "left").groupBy(
        "facility_code", "date_flag"
    )
    totals = grouped.agg(
        count("*").alias("day_cells"),
        count_if(isnull("in_calendar")).alias("cells_outside_calendar"),
        F.sum(to_tenths("z_score")).alias("index_tenths"),
    )

    def get_value_for_flag(columns_by_flag: Mapping[str, str]) -> Column:
        return map_from_arrays(
            lit(list(columns_by_flag)), array(*columns_by_flag.values())
        )[col("date_flag")]

    return totals.join(hint_shuffle_hash(wide_deciles), "facility_code", "left").select(
        *totals.columns,
        get_value_for_flag(AVERAGE_COLUMNS).alias("foot_traffic_avg"),
        get_value_for_flag(DECILE_COLUMNS).alias("decile_rank"),
    )


def decile_mapping(wide_deciles: DataFrame) -> DataFrame:
    """Unpivot the deciles from :func:`build_decile_table` to one row per facility code and flag."""
    id_columns = ["facility_code", "facility_name"]
    return unpivot_labels(
        wide_deciles, id_columns, DECILE_COLUMNS, "date_flag", "decile_rank"
    )
