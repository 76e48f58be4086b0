"""Validation of the conditions planners enter per office and month, and open dates derived from weekday patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    forall,
    isnull,
    lit,
    replace,
    struct,
    translate,
    when,
)

from boothplan.functions.dates import year_month
from boothplan.functions.numbers import divide_half_even
from boothplan.functions.text import full_match, trim_unicode
from boothplan.functions.weekdays import is_open_on, parse_open_days_strict
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import broadcast_if_small
from boothplan.plans.inputs import deduplicate_office_limits

OFFICE_MONTH_KEYS = ("plan_month", "regional_office")
_INPUT_TEXT_COLUMNS = (
    "daily_limit_text",
    "operating_days_text",
    "target_pi_text",
    "condition_cost_text",
)


def _clean_number_text(text_col: str) -> Column:
    return trim_unicode(replace(text_col, lit(",")))


def _parse_integer(text_col: str) -> Column:
    """Parse an integer with optional commas, in ASCII or full-width digits. Return null for any other text."""
    digits = translate(
        _clean_number_text(text_col), "０１２３４５６７８９", "0123456789"
    )
    return when(full_match(digits, "[+-]?[0-9]{1,18}"), digits).cast("bigint")


def _is_invalid_number(text_col: str) -> Column:
    return (_clean_number_text(text_col) != "") & _parse_integer(text_col).isNull()


def validate_conditions(entries: DataFrame, office_limits: DataFrame) -> DataFrame:
    """Return the latest entry for each office and month, with parsed numbers and its validation ``errors``.

    A null (unedited) field falls back to the office's default limit or weekdays. An empty (cleared) field does not.
    """
    latest = (
        entries.dropna(subset=list(OFFICE_MONTH_KEYS))
        .groupBy(*OFFICE_MONTH_KEYS)
        .agg(F.max(struct("entry_id", *_INPUT_TEXT_COLUMNS)).alias("entry"))
        .select(*OFFICE_MONTH_KEYS, "entry.*")
    )
    default_limit = when(isnull("daily_limit_text"), col("daily_event_limit"))
    limit = coalesce(default_limit, _parse_integer("daily_limit_text"))
    target_pi = _parse_integer("target_pi_text")
    budget = _parse_integer("condition_cost_text")
    error_checks = {
        "limit": limit.isNull(),
        "goal": _is_invalid_number("target_pi_text"),
        "cost": _is_invalid_number("condition_cost_text"),
        "zero_goal": col("target_pi") == 0,
    }
    return (
        latest.join(
            broadcast_if_small(deduplicate_office_limits(office_limits)),
            "regional_office",
            "left",
        )
        .withColumns({"target_pi": target_pi, "condition_cost": budget})
        .select(
            *OFFICE_MONTH_KEYS,
            "entry_id",
            limit.alias("daily_event_limit"),
            coalesce("operating_days_text", "operating_days").alias("operating_days"),
            "target_pi",
            "condition_cost",
            divide_half_even("condition_cost", "target_pi").alias("target_cpa"),
            concat_ws(
                ",",
                *(when(has_error, name) for name, has_error in error_checks.items()),
            ).alias("errors"),
        )
    )


def parse_facility_rules(facility_limits: DataFrame) -> DataFrame:
    """Return each facility code's smallest digits-only ``monthly_limit`` and its distinct weekday ``patterns``."""
    valid_limit = when(
        full_match("monthly_event_limit", "[0-9]{1,9}"), col("monthly_event_limit")
    )
    return facility_limits.groupBy("facility_code").agg(
        F.min(valid_limit.cast("bigint")).alias("monthly_limit"),
        collect_set(parse_open_days_strict("operating_days")).alias("patterns"),
    )


def open_days(
    facilities: DataFrame,
    facility_limits: DataFrame,
    conditions: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Return a row per facility and date in its office's ``conditions`` months, with office and facility open flags.

    The facility rules are joined first, before the join with the dates fans each facility out to many rows.
    """

    def is_open(pattern: Column) -> Column:
        return is_open_on(pattern, "calendar_date", "is_holiday", "is_offday")

    days = broadcast_if_small(calendar).withColumn(
        "plan_month", year_month("calendar_date")
    )
    office_days = conditions.join(days, "plan_month").select(
        *OFFICE_MONTH_KEYS,
        "calendar_date",
        "is_holiday",
        "is_offday",
        is_open(parse_open_days_strict("operating_days")).alias("office_open"),
    )
    return (
        facilities.select("facility_code", "regional_office")
        .join(
            hint_shuffle_hash(parse_facility_rules(facility_limits)),
            "facility_code",
            "left",
        )
        .join(broadcast_if_small(office_days), "regional_office")
        .select(
            *OFFICE_MONTH_KEYS,
            "facility_code",
            "calendar_date",
            "office_open",
            coalesce(forall("patterns", is_open), lit(True)).alias("facility_open"),
            "monthly_limit",
        )
    )
