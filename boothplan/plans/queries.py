"""Queries that build the planning tables for all offices in one run from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from boothplan.concurrency import run_concurrently
from boothplan.models.actuals import canonical_actuals
from boothplan.models.chain import ModelChain
from boothplan.models.slots import with_mean_target
from boothplan.plans import inputs
from boothplan.plans.conditions import open_days
from boothplan.plans.entered_plans import EnteredPlans
from boothplan.plans.export import export_workbooks, report
from boothplan.plans.month_plan import (
    MonthPlan,
    read_conditions,
    read_facility_limits,
    get_model_for_period,
)
from boothplan.plans.optimizer import optimize_schedules
from boothplan.plans.outcome import (
    enrich_scheduled_events,
    summarize_outcomes,
    find_constraint_violations,
    median_staff_by_facility,
)
from boothplan.plans.priority import rank_facilities
from boothplan.plans.schedule import build_greedy_schedule, get_open_candidates
from boothplan.plans.settings import DEFAULT_SETTINGS, PlanMonth, PlanSettings
from boothplan.scratch import materialize
from boothplan.sources.loading import load_raw_table
from boothplan.sources.store import Store


def plan_daily_targets(
    spark: SparkSession, source: str, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the plan month's daily targets for facilities with a known cost per contract."""
    return MonthPlan(spark, source, settings).daily_targets


def plan_facility_profile(
    spark: SparkSession, source: str, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each facility's cost, schedule limits and mean target per date flag, for every month in the calendar."""
    chain = ModelChain(spark, source)
    blocks = inputs.filter_plannable(
        get_model_for_period(chain, "month_blocks", settings.period_key),
        settings.office,
    )
    return inputs.build_facility_profile(
        with_mean_target(blocks), read_facility_limits(chain.source)
    )


def plan_facility_priority(
    spark: SparkSession, source: str, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each office's facilities by low cost and high target, for every month in the calendar."""
    return rank_facilities(
        materialize(plan_facility_profile(spark, source, settings), "profile")
    )


def plan_office_constraints(
    spark: SparkSession, source: str, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each office's constraints for the plan month: limits, contract goal, budget and costs per contract."""
    return MonthPlan(spark, source, settings).materialized().constraints


def plan_grid(
    spark: SparkSession,
    source: str,
    settings: PlanSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Write the plan month as a facility-by-date grid plus a three-row header table, and return the grid."""
    plan = MonthPlan(spark, source, settings)
    store = Store.for_output(spark, target, "plan-grid")
    table_name = f"plan_grid_{settings.month.key}"
    store.replace(
        f"{table_name}_header",
        inputs.build_grid_header(plan.chain.calendar, settings.month),
    )
    return store.replace(
        table_name, inputs.pivot_daily_targets(plan.daily_targets, settings.month)
    )


def plan_export(
    spark: SparkSession,
    source: str,
    settings: PlanSettings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Write each office's two planning workbooks as sets of tables, and return a manifest of the output."""
    plan = MonthPlan(spark, source, settings).materialized()
    return export_workbooks(plan, Store.for_output(spark, target, "plan-export"))


def plan_schedule_greedy(
    spark: SparkSession, source: str, settings: PlanSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a greedy draft schedule for each office: highest targets first, within facility and office limits."""
    return build_greedy_schedule(MonthPlan(spark, source, settings).candidates)


def plan_schedule_optimal(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period_key: str | None = None,
    month: PlanMonth | None = None,
    office: str | None = None,
) -> DataFrame:
    """Flag the events selected to approach each office's entered goal, subject to its budget, weekdays and limits.

    Plans every valid entry, optionally filtered by ``month`` or ``office``. Writes three tables to ``target``:
    ``chosen_schedule`` (selected events), ``schedule_outcomes`` (totals per plan) and ``unplanned_entries``
    (entries with errors).
    """
    chain = ModelChain(spark, source)
    store = Store.for_output(spark, target, "schedules")
    entries = read_conditions(chain.source).filter(inputs.matches_office(office))
    entries = inputs.filter_by_month(entries, month) if month else entries
    valid_entries = entries.filter("errors = ''")
    days = open_days(
        chain.facilities,
        read_facility_limits(chain.source),
        valid_entries,
        chain.calendar,
    )
    schedules = optimize_schedules(
        get_open_candidates(days, get_model_for_period(chain, "slots", period_key)),
        valid_entries,
    )
    chosen_events = schedules.candidates.filter("is_chosen").select(
        "facility_code", "calendar_date"
    )
    run_concurrently(
        spark,
        lambda: load_raw_table(store, "chosen_schedule", chosen_events),
        lambda: store.replace("schedule_outcomes", schedules.outcomes),
        lambda: report(
            entries.filter("errors != ''"),
            "%d entries have errors",
            store,
            "unplanned_entries",
        ),
    )
    return schedules.candidates


def plan_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Return the goal, budget, daily limit and weekdays entered per office and month, with any validation errors."""
    return read_conditions(Store(spark, source))


def plan_open_days(spark: SparkSession, source: str) -> DataFrame:
    """Return facility and office availability for each date in the months that have conditions."""
    chain = ModelChain(spark, source)
    return open_days(
        chain.facilities,
        read_facility_limits(chain.source),
        read_conditions(chain.source),
        chain.calendar,
    )


def plan_outcome_summary(
    spark: SparkSession,
    source: str,
    schedule: DataFrame | None = None,
    period_key: str | None = None,
) -> DataFrame:
    """Summarize expected contracts, cost and staff for a schedule of facility codes and dates (default: ``chosen_schedule``)."""
    chain = ModelChain(spark, source)
    schedule = chain.source.read("chosen_schedule") if schedule is None else schedule
    staff = median_staff_by_facility(
        canonical_actuals(chain.actuals, chain.name_mappings)
    )
    return summarize_outcomes(
        enrich_scheduled_events(
            schedule,
            chain.facilities,
            get_model_for_period(chain, "slots", period_key),
            staff,
        )
    )


def plan_schedule_check(
    spark: SparkSession,
    source: str,
    schedule: DataFrame | None = None,
    period_key: str | None = None,
) -> DataFrame:
    """Return all weekday, limit, budget and goal violations in a schedule (default: ``chosen_schedule``)."""
    summary = materialize(
        plan_outcome_summary(spark, source, schedule, period_key), "outcome"
    )
    return find_constraint_violations(
        summary, plan_open_days(spark, source), plan_conditions(spark, source)
    )
