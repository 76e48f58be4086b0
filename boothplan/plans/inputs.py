"""Planning input tables for each office, derived from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
)

from boothplan.date_flags import get_flag_columns
from boothplan.functions.numbers import divide_half_away, divide_half_even
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.reshape import pivot_labels
from boothplan.plans.settings import PlanMonth, PlanSettings
from boothplan.sources.schemas import FACILITY_COLUMNS

LIMIT_COLUMNS = ("monthly_event_limit", "operating_days")
PROFILE_COLUMNS = ("plan_month", *FACILITY_COLUMNS, "cpa", *LIMIT_COLUMNS)
MEAN_TARGET_COLUMNS = get_flag_columns("avg_{}_target")
PLAN_SLOT_COLUMNS = (
    "plan_month",
    *FACILITY_COLUMNS,
    "cpa",
    "calendar_date",
    "date_flag",
    "standard_target_seasonal",
)
DATE_COLUMNS = ("calendar_date", "weekday_name_and_week_number_monthly", "date_flag")


def matches_office(office: str | None) -> Column:
    """Return a predicate matching ``office``, or any non-null office if None. An empty string counts as an office."""
    return (
        isnotnull("regional_office")
        if office is None
        else col("regional_office") == office
    )


def filter_plannable(df: DataFrame, office: str | None = None) -> DataFrame:
    """Keep slots or month blocks that have a matching office and a ``cpa``, truncating ``cpa`` to whole yen."""
    return df.filter(isnotnull("cpa") & matches_office(office)).withColumn(
        "cpa", col("cpa").cast("bigint")
    )


def filter_by_month(df: DataFrame, month: PlanMonth) -> DataFrame:
    """Filter to one ``plan_month``. On the stored fact table, this reads only that month's partition."""
    return df.filter(col("plan_month") == str(month))


def daily_targets(slots: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each facility's ``target_value`` per date, the lookup key for plan sheets, and any ``extra_columns``."""
    return slots.selectExpr(
        *FACILITY_COLUMNS,
        "calendar_date",
        "date_flag",
        "cpa",
        "standard_target_seasonal AS target_value",
        "concat(facility_name, calendar_date) AS search_key",
        *extra_columns,
    )


def mean_targets(slots: DataFrame) -> DataFrame:
    """Compute the ``mean_target`` per month, facility and date flag."""
    target_column = "standard_target_seasonal"
    return slots.groupBy("plan_month", *FACILITY_COLUMNS, "cpa", "date_flag").agg(
        divide_half_away(
            F.sum(target_column), nullif(count(target_column), lit(0))
        ).alias("mean_target")
    )


def build_facility_profile(
    mean_targets_df: DataFrame, facility_limits: DataFrame
) -> DataFrame:
    """Return cost, limits and ``mean_target`` by flag per month and facility. Conflicting limits yield one row each."""
    group_columns = ("plan_month", *FACILITY_COLUMNS, "cpa")
    limits = facility_limits.select("facility_code", *LIMIT_COLUMNS).distinct()
    return (
        pivot_labels(
            mean_targets_df,
            group_columns,
            "date_flag",
            {"mean_target": MEAN_TARGET_COLUMNS},
        )
        .join(hint_shuffle_hash(limits), "facility_code", "left")
        .select(*PROFILE_COLUMNS, *MEAN_TARGET_COLUMNS.values())
    )


def deduplicate_office_limits(office_limits: DataFrame) -> DataFrame:
    """Return each office's ``daily_event_limit`` and ``operating_days`` from its first row in the sheet."""
    first_row = min_by(
        struct("daily_event_limit", "operating_days"), "sheet_row"
    ).alias("topmost")
    return (
        office_limits.groupBy("regional_office")
        .agg(first_row)
        .select("regional_office", "topmost.*")
    )


def build_office_constraints(
    profile: DataFrame,
    targets: DataFrame,
    office_terms: DataFrame,
    settings: PlanSettings,
) -> DataFrame:
    """Return each office's limits, contract goal, budget and costs for the month of ``profile`` and ``targets``.

    ``office_terms`` provides each office's limits and, optionally, a goal and a budget that override ``settings``.
    """
    office_costs = profile.groupBy("regional_office").agg(
        count("*").alias("facility_rows"),
        divide_half_even(F.sum("cpa"), count("*")).alias("mean_cpa"),
    )
    target_totals = targets.groupBy("regional_office").agg(
        F.sum("target_value").alias("all_targets")
    )
    return (
        office_costs.join(target_totals, "regional_office", "left")
        .join(office_terms, "regional_office", "left")
        .select(
            "regional_office",
            lit(settings.month.span_label).alias("proposal_period"),
            "daily_event_limit",
            "operating_days",
            "facility_rows",
            "mean_cpa",
            coalesce("target_pi", lit(settings.contract_goal), "all_targets").alias(
                "target_pi"
            ),
            coalesce("condition_cost", lit(settings.condition_cost)).alias(
                "condition_cost"
            ),
        )
        .withColumn("target_cpa", divide_half_even("condition_cost", "target_pi"))
    )


def month_dates(calendar: DataFrame, month: PlanMonth) -> DataFrame:
    """Return the month's dates in ascending order, with their weekday-and-week label and date flag."""
    month_df = calendar.filter(
        (col("year_no") == month.year) & (col("month_no") == month.month)
    )
    return month_df.select(*DATE_COLUMNS).orderBy("calendar_date")


def _grid_columns(month: PlanMonth) -> dict:
    return {day: f"d_{day:%Y_%m_%d}" for day in month.dates}


def pivot_daily_targets(targets: DataFrame, month: PlanMonth) -> DataFrame:
    """Pivot the daily targets to one row per facility and one column per day of the month."""
    return pivot_labels(
        targets,
        (*FACILITY_COLUMNS, "cpa"),
        "calendar_date",
        {"target_value": _grid_columns(month)},
    )


def build_grid_header(calendar: DataFrame, month: PlanMonth) -> DataFrame:
    """Build the three header rows for :func:`pivot_daily_targets`: date, weekday and week, and date flag."""
    header_values = array(*(col(name).cast("string") for name in DATE_COLUMNS))
    cells = month_dates(calendar, month).select(
        "calendar_date", posexplode(header_values).alias("position", "text")
    )
    numbered_cells = cells.withColumn("header_row", col("position") + 1)
    return pivot_labels(
        numbered_cells, ["header_row"], "calendar_date", {"text": _grid_columns(month)}
    )
