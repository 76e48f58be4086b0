"""Slot fact table: one row per facility, date and benchmark period, with seasonally adjusted targets.

This is by far the largest table, so it is expanded in two shuffle-free steps. All facility-level joins happen at
the snapshot grain. Those rows are expanded to month blocks (one per period, facility, flag and month), and each
block is then expanded to daily rows. When writing slots, :mod:`boothplan.models.slot_files` applies the same steps
in columnar form.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    struct,
    transform,
    when,
)

from boothplan.date_flags import GOLDEN_WEEK, OBON
from boothplan.functions.dates import year_month
from boothplan.functions.numbers import divide_half_away, scale_by_index
from boothplan.functions.text import concat_ws_strict
from boothplan.models.seasonal import (
    index_candidates,
    index_fallback_chain,
    with_seasonal_indices,
)
from boothplan.models.targets import TARGET_COLUMNS
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import broadcast_if_small
from boothplan.session import get_shuffle_partitions
from boothplan.sources.schemas import FACILITY_COLUMNS, PERIOD_COLUMNS

ANNUAL_PERIOD_SETTING = "spark.boothplan.annualPeriodKey"

PEER_COLUMNS = ("p25", "p50", "p60", "p70", "p75", "p90", "max_performance")
DAY_COLUMNS = ("calendar_date", "month_no", "week_number_monthly", "date_flag")
ADJUSTED_COLUMNS = {name: f"{name}_seasonal" for name in (*TARGET_COLUMNS, "p50")}
# Columns that vary between slots of the same period, facility and flag.
DAILY_COLUMNS = (
    *DAY_COLUMNS[:-1],
    "normal_period_search_key",
    "z_score",
    *ADJUSTED_COLUMNS.values(),
    "plan_month",
)

# Consumers read one period and month at a time. Within each partition, rows are sorted by office.
PARTITION_COLUMNS = ("benchmark_period_key", "plan_month")
_MONTH_GROUPS = 2
_MIN_FACILITIES_PER_FILE = 400
_MAX_FACILITIES_PER_FILE = 5_000

SLOT_SCHEMA = """normal_period_search_key string, special_period_search_key string,
    benchmark_period_key string, benchmark_period_name string, period_start_date date, period_end_date date,
    facility_code bigint, facility_name string, po_level string, regional_office string, branch_office string,
    decile_rank int, avg_actual bigint,
    p25 bigint, p50 bigint, p60 bigint, p70 bigint, p75 bigint, p90 bigint, max_performance bigint,
    calendar_date date, month_no bigint, week_number_monthly bigint, date_flag string,
    cpa double, has_target_cpa boolean, standard_target bigint, challenge_target bigint,
    z_score double, standard_target_seasonal bigint, challenge_target_seasonal bigint"""
STORED_SLOT_SCHEMA = f"{SLOT_SCHEMA}, plan_month string"
SLOT_COLUMNS = tuple(field.split()[0] for field in SLOT_SCHEMA.split(","))

# The legacy schema has the exclusion flag and the adjusted median instead of the metrics used to derive the targets.
EXCLUSION_SLOT_COLUMNS = (
    *PERIOD_COLUMNS,
    *FACILITY_COLUMNS,
    *DAY_COLUMNS,
    "cpa",
    "has_target_cpa",
    "is_excluded",
    *ADJUSTED_COLUMNS,
    *ADJUSTED_COLUMNS.values(),
)


@dataclass(frozen=True)
class AnnualHolidays:
    """Date flags that always use a full-year benchmark period, since shorter periods can miss annual holidays."""

    period_key: str = "2025_04_2026_03"
    flags: tuple[str, ...] = (GOLDEN_WEEK, OBON)

    @classmethod
    def of(cls, spark: SparkSession) -> "AnnualHolidays":
        """Return the default rule, overriding its period with :data:`ANNUAL_PERIOD_SETTING` if that is set."""
        return cls(spark.conf.get(ANNUAL_PERIOD_SETTING, cls.period_key))


def flag_targets(
    snapshot: DataFrame, facility_costs: DataFrame, annual_holidays: AnnualHolidays
) -> DataFrame:
    """Apply the annual holiday overrides to the snapshot and left join ``facility_costs``.

    Annual holiday rows take their benchmarks and targets from the annual period, or null if that period is missing.
    They keep the decile and average of their own period.
    """
    override_columns = (*PEER_COLUMNS, *TARGET_COLUMNS)
    row_metrics = struct(*override_columns)
    metrics_if_annual = when(
        col("benchmark_period_key") == annual_holidays.period_key, row_metrics
    )
    annual_metrics = first(metrics_if_annual, ignorenulls=True).over(
        Window.partitionBy("facility_code", "date_flag")
    )
    return (
        snapshot.repartition(
            get_shuffle_partitions(snapshot.sparkSession), "facility_code"
        )
        .withColumn(
            "figures",
            when(
                col("date_flag").isin(*annual_holidays.flags), annual_metrics
            ).otherwise(row_metrics),
        )
        .drop(*override_columns)
        .selectExpr("* EXCEPT (figures)", "figures.*")
        .join(
            hint_shuffle_hash(facility_costs.drop("facility_name")),
            "facility_code",
            "left",
        )
    )


def _plan_days(calendar: DataFrame) -> DataFrame:
    return broadcast_if_small(calendar).select(
        year_month("calendar_date").alias("plan_month"), *DAY_COLUMNS
    )


def month_blocks(
    targets: DataFrame, index_lookup: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Expand each facility and flag row to one row per ``plan_month`` in which the flag occurs.

    Each block includes its ``day_count``, per-week day counts in ``weeks``, and candidate seasonal ``indices``.
    """
    weeks_sql = "transform(array_distinct(numbers), n -> struct(n AS number, size(filter(numbers, m -> m <=> n)) AS days))"
    months = (
        _plan_days(calendar)
        .groupBy("date_flag", "plan_month", "month_no")
        .agg(
            collect_list(struct("week_number_monthly"))["week_number_monthly"].alias(
                "numbers"
            )
        )
        .selectExpr(
            "* EXCEPT (numbers)",
            "bigint(size(numbers)) AS day_count",
            f"{weeks_sql} AS weeks",
        )
    )
    return (
        with_seasonal_indices(targets, index_lookup)
        .join(months, "date_flag")
        .withColumn("indices", index_candidates())
        .drop("index_book")
    )


def explode_blocks_to_days(blocks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each month block to one row per date, adding the date's seasonal index as ``z_score``."""
    daily_df = blocks.join(
        _plan_days(calendar), ["plan_month", "month_no", "date_flag"]
    )
    return daily_df.withColumn(
        "z_score", coalesce(*index_fallback_chain("indices").values())
    ).drop("indices")


def with_mean_target(blocks: DataFrame) -> DataFrame:
    """Add the rounded mean of each block's seasonal standard targets, computed per week without expanding to days."""

    def compute_week_totals(week: Column) -> Column:
        target = scale_by_index(
            "standard_target",
            coalesce(*index_fallback_chain("indices", week.number).values()),
        )
        return struct((target * week.days).alias("total"), week.days.alias("days"))

    def merge_totals(acc: Column, week: Column) -> Column:
        sums = struct(
            (acc.total + week.total).alias("total"),
            (acc.days + week.days).alias("days"),
        )
        return when(week.total.isNull(), acc).otherwise(sums)

    def compute_mean(sums: Column) -> Column:
        return when(sums.days > 0, divide_half_away(sums.total, sums.days))

    initial_value = expr("struct(0L AS total, 0L AS days)")
    return blocks.withColumn(
        "mean_target",
        aggregate(
            transform("weeks", compute_week_totals),
            initial_value,
            merge_totals,
            compute_mean,
        ),
    )


def flag_columns() -> dict[str, Column]:
    """Return the derived columns that are constant within a period, facility and flag."""
    return {
        "special_period_search_key": concat_ws_strict(
            "_", "benchmark_period_name", "facility_name", "date_flag"
        ),
        "has_target_cpa": isnotnull("cpa"),
    }


def slots(blocks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build daily slots from month blocks, with the columns of both the current and legacy schemas."""
    special_key, has_cpa = flag_columns().values()
    return explode_blocks_to_days(blocks, calendar).withColumns(
        {
            "special_period_search_key": special_key,
            "normal_period_search_key": concat_ws_strict(
                "_", special_key, "month_no", "week_number_monthly"
            ),
            "has_target_cpa": has_cpa,
            **{
                adjusted_name: scale_by_index(name, "z_score")
                for name, adjusted_name in ADJUSTED_COLUMNS.items()
            },
        }
    )


def files_per_partition(
    spark: SparkSession, facilities: int, month_groups: int = 1
) -> int:
    """Return a file count that lets tasks sort in memory and fills whole task waves, unless files would be tiny."""
    files_per_wave = math.ceil(spark.sparkContext.defaultParallelism / month_groups)
    num_waves = math.ceil(facilities / _MAX_FACILITIES_PER_FILE / files_per_wave)
    return max(
        1, min(num_waves * files_per_wave, facilities // _MIN_FACILITIES_PER_FILE)
    )


def prepare_slots_for_write(
    blocks: DataFrame,
    calendar: DataFrame,
    columns: tuple[str, ...],
    facilities: DataFrame | None = None,
) -> DataFrame:
    """Return slots with ``columns`` and ``plan_month``, ready for a write partitioned by :data:`PARTITION_COLUMNS`.

    The shuffle and sort run on blocks rather than on slots, which are nine times as numerous and inherit the order.
    Each task writes half of the months for a subset of facilities, so a facility's near-identical blocks are shuffled
    together and compress well. The task count scales with the number of facilities, which is cheaper to count from
    the ``facilities`` master table than from the blocks.
    """
    facilities_df = (
        blocks.select("facility_code").distinct() if facilities is None else facilities
    )
    num_files = files_per_partition(
        blocks.sparkSession, facilities_df.count(), _MONTH_GROUPS
    )
    partition_id = expr(
        f"int(pmod(zeroifnull(month_no), {_MONTH_GROUPS}) * {num_files} + pmod(hash(facility_code), {num_files}))"
    )
    sorted_blocks = blocks.repartitionById(
        _MONTH_GROUPS * num_files, partition_id
    ).sortWithinPartitions(*PARTITION_COLUMNS, "regional_office", "facility_code")
    # observe() is an optimizer barrier: a sort directly below a join is dropped, forcing the writer to sort all slots.
    observed_blocks = sorted_blocks.observe("month_blocks", count("*"))
    return slots(observed_blocks, calendar).select(*columns, "plan_month")
