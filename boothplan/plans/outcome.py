"""Expected results, cost and staffing of a schedule, and its constraint violations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_substr,
    when,
)

from boothplan.functions.dates import year_month
from boothplan.functions.numbers import divide_half_even, integer_divide
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.reshape import union_all
from boothplan.plans.conditions import OFFICE_MONTH_KEYS

EVENT_KEYS = ("facility_code", "calendar_date")
# Grouping keys of each summary level within an office and month, ordered by grouping ID.
SUMMARY_LEVELS = {
    "event": EVENT_KEYS,
    "facility": ("facility_code",),
    "date": ("calendar_date",),
    "office": (),
}


def median_staff_by_facility(results: DataFrame) -> DataFrame:
    """Return the median staff count per ``facility_name``, rounded up. ``3名`` and ``3～4`` parse as 3.

    The median is robust to data entry errors, such as a phone number in that column. It is computed from a histogram
    of staff counts, so the rows of a skewed key are never shuffled to a single task.
    """
    digits = regexp_substr("staff_count_raw", lit("[0-9]+"))
    staff_counts = results.select(
        "facility_name", when(length(digits) <= 9, digits).cast("bigint").alias("crew")
    )
    facility_window = Window.partitionBy("facility_name")
    count_columns = {
        "so_far": F.sum("count").over(facility_window.orderBy("crew")),
        "total": F.sum("count").over(facility_window),
    }
    middle_values_sum = expr(
        "min(crew) FILTER (WHERE 2 * so_far >= total) + min(crew) FILTER (WHERE 2 * so_far > total)"
    )
    histogram = (
        staff_counts.dropna()
        .groupBy("facility_name", "crew")
        .count()
        .withColumns(count_columns)
    )
    return histogram.groupBy("facility_name").agg(
        integer_divide(middle_values_sum + 1, lit(2)).alias("staff")
    )


def _filter_booked_days(days: DataFrame, events: DataFrame) -> DataFrame:
    """Filter a facility-by-date grid to the rows that have an event.

    Event dates are joined as one array per facility, so a grid partitioned by facility is filtered before any shuffle.
    """
    booked_dates = events.groupBy("facility_code").agg(
        collect_set("calendar_date").alias("_dates")
    )
    joined = days.join(hint_shuffle_hash(booked_dates), "facility_code")
    return joined.filter(array_contains("_dates", col("calendar_date"))).drop("_dates")


def enrich_scheduled_events(
    schedule: DataFrame, facilities: DataFrame, slots: DataFrame, staff: DataFrame
) -> DataFrame:
    """Deduplicate a schedule by facility and date, and add office, target, cost and staff where available.

    ``slots`` must cover a single benchmark period.
    """
    booked_slots = _filter_booked_days(slots, schedule)
    slot_metrics = booked_slots.selectExpr(
        *EVENT_KEYS,
        "standard_target_seasonal AS target",
        "target * bigint(cpa) AS cost",
    )
    facilities_with_staff = facilities.join(
        hint_shuffle_hash(staff), "facility_name", "left"
    )
    return (
        schedule.select(*EVENT_KEYS)
        .distinct()
        .join(slot_metrics.hint("merge"), list(EVENT_KEYS), "left")
        .join(
            hint_shuffle_hash(
                facilities_with_staff.select(
                    "facility_code", "regional_office", "staff"
                )
            ),
            "facility_code",
            "left",
        )
        .withColumn("plan_month", year_month("calendar_date"))
    )


def summarize_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate events, contracts, cost, cost per contract and staff days per office and month.

    ``events`` is the output of :func:`enrich_scheduled_events`. ``summary_level`` identifies the grouping set: each
    ``event``, and subtotals per ``facility``, ``date`` and ``office``. Missing values are counted, never imputed.
    """
    grouping_sets = [
        [*map(col, OFFICE_MONTH_KEYS + keys)] for keys in SUMMARY_LEVELS.values()
    ]
    null_counts = [
        count_if(isnull(name)).alias(f"events_without_{name}")
        for name in ("target", "cost", "staff")
    ]
    target_sum_with_cost = F.sum(when(isnotnull("cost"), col("target")))
    summary = events.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        get(lit(list(SUMMARY_LEVELS)), grouping_id().cast("int")).alias(
            "summary_level"
        ),
        count("*").alias("events"),
        *null_counts,
        F.sum("target").alias("expected_results"),
        F.sum("cost").alias("expected_cost"),
        divide_half_even(F.sum("cost"), target_sum_with_cost).alias("expected_cpa"),
        F.sum("staff").alias("staff_days"),
    )
    return summary.selectExpr("summary_level", "* EXCEPT (summary_level)")


def _violation_when(
    rule_name: str, condition: str, actual: str = "NULL", bound: str = "NULL"
) -> Column:
    violation_sql = f"struct('{rule_name}' AS rule_name, bigint({actual}) AS found, bigint({bound}) AS bound)"
    return when(expr(condition), expr(violation_sql))


def _bound_violation(rule_name: str, actual: str, operator: str, bound: str) -> Column:
    return _violation_when(rule_name, f"{actual} {operator} {bound}", actual, bound)


def find_constraint_violations(
    summary: DataFrame, open_days: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return one row per rule violated by a :func:`summarize_outcomes` row, with the value ``found`` and its ``bound``.

    A null bound is never violated. ``summary`` is scanned five times.
    """

    def filter_level(level: str) -> DataFrame:
        return summary.filter(col("summary_level") == level)

    def apply_rules(df: DataFrame, *rules: Column) -> DataFrame:
        violations = df.select(
            *OFFICE_MONTH_KEYS, *EVENT_KEYS, inline(array_compact(array(*rules)))
        )
        return violations.selectExpr("rule_name", "* EXCEPT (rule_name)")

    facility_month_keys = ["plan_month", "facility_code"]
    monthly_limits = open_days.select(*facility_month_keys, "monthly_limit").distinct()
    booked_days = _filter_booked_days(
        open_days.drop(*OFFICE_MONTH_KEYS), filter_level("event")
    )
    return union_all(
        [
            apply_rules(
                filter_level("event").join(
                    booked_days.hint("merge"), list(EVENT_KEYS), "left"
                ),
                _violation_when("unplanned", "office_open IS NULL"),
                _violation_when("office_closed", "NOT office_open"),
                _violation_when("facility_closed", "NOT facility_open"),
                _violation_when("no_cost", "expected_cost IS NULL"),
            ),
            apply_rules(
                filter_level("facility").join(
                    hint_shuffle_hash(monthly_limits), facility_month_keys
                ),
                _bound_violation("monthly_limit", "events", ">", "monthly_limit"),
            ),
            apply_rules(
                filter_level("date").join(conditions, list(OFFICE_MONTH_KEYS)),
                _bound_violation("daily_limit", "events", ">", "daily_event_limit"),
            ),
            apply_rules(
                conditions.join(
                    filter_level("office"), list(OFFICE_MONTH_KEYS), "left"
                ),
                _bound_violation(
                    "budget", "zeroifnull(expected_cost)", ">", "condition_cost"
                ),
                _bound_violation(
                    "goal", "zeroifnull(expected_results)", "<", "target_pi"
                ),
            ),
        ]
    )
