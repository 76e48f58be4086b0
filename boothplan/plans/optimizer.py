"""Find schedules that reach each plan's goal at low cost, or otherwise maximize contracts within its budget.

A *plan* is one office and month. All plans are optimized in parallel.

1. Spark assigns the initial bookings using shadow prices (``pricing``).
2. The prices also give bounds (Lagrangian duality): no feasible schedule beats the relaxation in which every facility
   books whatever is profitable at those prices. A plan that is provably near-optimal is finished.
3. Prices alone cannot handle the indivisibility of events, which matters most in small plans. For unfinished plans,
   Spark scores every move of every facility: adding an event, dropping one, or shifting one to another day. The
   facilities with the best moves of each type form a working set of bounded size, which is repaired with all other
   bookings fixed and yields new prices. If any improving sequence of moves exists, so does one among the best moves,
   so no candidate is ever ruled out.

Selecting indivisible events under a budget is a knapsack problem, so an optimality gap may remain. It is reported.
"""

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    when,
    xxhash64,
)

from boothplan.operators.joins import hint_shuffle_hash, materialize_lookup
from boothplan.operators.reshape import union_all
from boothplan.operators.small import broadcast_if_small
from boothplan.plans.conditions import OFFICE_MONTH_KEYS
from boothplan.plans.exchanges import WorkingSet
from boothplan.plans.pricing import CONSTRAINT_COLUMNS, assign_bookings_by_price
from boothplan.plans.schedule import EVENT_COLUMNS, MAX_DAYS
from boothplan.scratch import materialize
from boothplan.session import add_package_to_worker_path, get_shuffle_partitions

log = logging.getLogger(__name__)

# Facilities selected per day for add or drop moves, and per shift move. These limits bound a repair task's size.
ENTRANTS_PER_DAY = 128
CANDIDATES_PER_SHIFT = 2
# A repair with no improvement still updates the prices, so a plan stops only after this many in a row.
_MAX_IDLE_PASSES = 2
_UNBOUNDED = 1 << 62
# Without a budget, event costs are capped at this value so that their sums cannot overflow.
_PROHIBITIVE_COST = 10**14

_CONSTRAINT_COLUMNS = ("daily_event_limit", "target_pi", "condition_cost")
_FACILITY_KEYS = ["plan", "facility_code"]
_REBOOKED_SCHEMA = "plan long, facility_code long, booked long, yen_price double, day_prices array<double>"
# Sentinel days in a move. The first means no day; the others mark moves ranked by a metric other than gain.
_NO_DAY = -1
_BY_RATE = -2
_BY_COST = -3
_BY_SIZE = -4
_IS_BOOKED_SQL = "bit_get(booked, event.day) = 1"
_GAIN_SQL = "(event.worth - yen_price * event.cost)"


class Schedules(NamedTuple):
    """The result of :func:`optimize_schedules`.

    Attributes:
        candidates: Every event, with an ``is_chosen`` flag.
        outcomes: One row per plan with its ``events``, ``contracts``, ``cost``, whether the goal is reached, and the
            relative ``optimality_gap``. If the goal is reached, the gap is measured against ``cost_bound``, a lower
            bound on the cost of reaching it. Otherwise it uses ``contract_bound``, an upper bound capped at the goal.
    """

    candidates: DataFrame
    outcomes: DataFrame


def _summarize_plans(facilities: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each plan's totals and daily ``loads``, and tighten its bounds using the current prices."""
    surpluses_sql = (
        f"transform(events, event -> greatest({_GAIN_SQL} - day_prices[event.day], 0))"
    )
    totals = (
        facilities.join(plans.select("plan", "yen_price", "day_prices"), "plan")
        .withColumn("held", expr(f"filter(events, event -> {_IS_BOOKED_SQL})"))
        .groupBy("plan")
        .agg(
            count("*").alias("facility_count"),
            _sum_array_elements("held.worth", "0L").alias("held_worth"),
            _sum_array_elements("held.cost", "0L").alias("held_cost"),
            F.min(array_min("held.worth")).alias("least_worth"),
            _sum_array_elements(
                f"slice(sort_array({surpluses_sql}, false), 1, facility_limit)", "0D"
            ).alias("surplus"),
            array(
                *(expr(f"sum(bit_get(booked, {day}))") for day in range(MAX_DAYS))
            ).alias("day_loads"),
        )
    )
    # Upper bound on contracts - yen_price * cost for any schedule within the limits, padded for rounding error.
    upper_bound_sql = "(surplus + daily_limit * aggregate(day_prices, 0D, (a, b) -> a + b)) * (1 + 1e-12) + 1e-6"
    return (
        totals.join(plans, "plan")
        .withColumn("ceiling", expr(upper_bound_sql))
        .selectExpr(
            "plan",
            *CONSTRAINT_COLUMNS,
            "yen_price",
            "day_prices",
            "entrants = facility_count AS was_whole",
            "if(held_worth = contracts AND held_cost = cost, idle_passes + 1, 0) AS idle_passes",
            "held_worth AS contracts",
            "held_cost AS cost",
            "coalesce(held_worth - least_worth >= contract_goal, false) AS has_spare_event",
            "day_loads AS loads",
            "least(contract_bound, contract_goal, floor(ceiling + yen_price * budget)) AS contract_bound",
            "greatest(cost_bound, ceil(try_divide(contract_goal - ceiling, yen_price))) AS cost_bound",
        )
    )


def _sum_array_elements(array_sql: str, zero_sql: str) -> Column:
    return expr(f"sum(aggregate({array_sql}, {zero_sql}, (a, b) -> a + b))")


def _optimality_gap() -> Column:
    """Return the relative gap to the cost bound if the goal is reached, otherwise to the contract bound."""
    cost_gap = expr("(cost - cost_bound) / greatest(cost, 1)")
    contract_gap = expr("(contract_bound - contracts) / greatest(contract_bound, 1)")
    return when(expr("contracts >= contract_goal"), cost_gap).otherwise(contract_gap)


def _needs_repair(tolerance: float) -> Column:
    may_reach_goal = expr(
        "contracts < contract_goal AND contract_bound >= contract_goal"
    )
    may_improve = (
        (_optimality_gap() > tolerance) | may_reach_goal | col("has_spare_event")
    )
    return may_improve & ~col("was_whole") & (col("idle_passes") < _MAX_IDLE_PASSES)


def _select_working_sets(priced_facilities: DataFrame) -> DataFrame:
    """Keep the facilities with the top-ranked moves of each type in their plan."""

    def build_day_gains_sql(condition: str) -> str:
        return f"transform(filter(events, event -> {condition}), event -> struct(event.day, {_GAIN_SQL} AS gain))"

    def explode_events(condition: str) -> DataFrame:
        return priced_facilities.selectExpr(
            *_FACILITY_KEYS, f"inline(filter(events, event -> {condition}))"
        )

    no_day_sql = f"array(struct({_NO_DAY} AS day, 0D AS gain))"
    moves = (
        priced_facilities.selectExpr(
            "*",
            f"inline({build_day_gains_sql(_IS_BOOKED_SQL)} || {no_day_sql}) AS (freed, lost)",
        )
        .selectExpr(
            "*",
            f"inline({build_day_gains_sql(f'NOT {_IS_BOOKED_SQL}')} || {no_day_sql}) AS (taken, won)",
        )
        .where(
            f"freed != {_NO_DAY} OR taken != {_NO_DAY} AND bit_count(booked) < facility_limit"
        )
        .selectExpr(*_FACILITY_KEYS, "freed", "taken", "won - lost AS merit")
    )
    additions_by_cost = explode_events(
        f"NOT {_IS_BOOKED_SQL} AND bit_count(booked) < facility_limit"
    ).selectExpr(
        *_FACILITY_KEYS,
        f"stack(2, {_BY_RATE}, day, -cost / worth, {_BY_COST}, day, -double(cost)) AS (freed, taken, merit)",
    )
    drops_by_size = explode_events(_IS_BOOKED_SQL).selectExpr(
        *_FACILITY_KEYS, "day AS freed", f"{_BY_SIZE} AS taken", "-worth AS merit"
    )
    rank_window = Window.partitionBy("plan", "freed", "taken").orderBy(
        desc("merit"), "facility_code"
    )
    top_moves = (
        union_all([moves, additions_by_cost, drops_by_size])
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= ENTRANTS_PER_DAY)
        .where(f"place <= {CANDIDATES_PER_SHIFT} OR least(freed, taken) < 0")
    )
    return priced_facilities.join(
        hint_shuffle_hash(top_moves.select(_FACILITY_KEYS).distinct()),
        _FACILITY_KEYS,
        "left_semi",
    )


def _reoptimize_working_set(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute new bookings and prices for one plan's working set."""
    rows = rows.sort_values("facility_code")
    plan, days = rows.iloc[0], np.arange(MAX_DAYS)
    event_indices = np.repeat(
        np.arange(len(rows)), rows["days"].map(len)
    ), np.concatenate(rows["days"].tolist())
    targets, costs = np.zeros((2, len(rows), MAX_DAYS), np.int64)
    targets[event_indices], costs[event_indices] = (
        np.concatenate(rows[name].tolist()) for name in ("worths", "costs")
    )
    booked = rows["booked"].to_numpy()[:, None] >> days & 1 == 1
    booked, yen_price, day_prices = WorkingSet(
        targets,
        costs,
        rows["facility_limit"].to_numpy(),
        daily_room=plan["daily_limit"] - plan["loads"] + booked.sum(axis=0),
        goal=plan["contract_goal"] - plan["contracts"] + targets[booked].sum(),
        budget=plan["budget"] - plan["cost"] + costs[booked].sum(),
    ).rebook(booked)
    prices = {"yen_price": yen_price, "day_prices": [day_prices] * len(rows)}
    return rows[_FACILITY_KEYS].assign(booked=booked @ (1 << days), **prices)


def _apply_repairs(facilities: DataFrame, repairs: list[DataFrame]) -> DataFrame:
    """Overlay each facility's bookings from its latest repair, without rewriting the facilities table."""
    all_repairs = union_all(
        repair_df.withColumn("repair", lit(i)) for i, repair_df in enumerate(repairs)
    )
    latest_bookings = materialize_lookup(
        all_repairs.groupBy(_FACILITY_KEYS).agg(
            max_by("booked", "repair").alias("rebooked")
        ),
        "repairs",
    )
    joined_df = facilities.join(latest_bookings, _FACILITY_KEYS, "left")
    return joined_df.withColumn("booked", coalesce("rebooked", "booked")).drop(
        "rebooked"
    )


def _repair_schedules(
    booked: DataFrame, prices: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Iterate until no plan needs repair, then return the final bookings and each plan's final summary."""
    add_package_to_worker_path(booked.sparkSession)
    null_columns = dict.fromkeys(("contracts", "cost", "contract_bound"), lit(None))
    plans = prices.withColumns(
        null_columns | dict.fromkeys(("idle_passes", "entrants", "cost_bound"), lit(0))
    )
    facilities = booked
    repairs = []
    finished_plans = []
    while True:
        plans = materialize_lookup(_summarize_plans(facilities, plans), "standings")
        finished_plans.append(
            plans.where(~_needs_repair(tolerance)).withColumn(
                "repairs", lit(len(repairs))
            )
        )
        plans = plans.where(_needs_repair(tolerance))
        if not (pending_count := plans.count()):
            return facilities, union_all(finished_plans)
        log.info("Repairing the bookings of %d plans", pending_count)
        working_sets = _select_working_sets(facilities.join(plans, "plan")).selectExpr(
            "* EXCEPT (events)",
            "events.day AS days",
            "events.worth AS worths",
            "events.cost AS costs",
        )
        grouped_by_plan = working_sets.repartition(
            get_shuffle_partitions(booked.sparkSession), "plan"
        ).groupBy("plan")
        repairs.append(
            materialize(
                grouped_by_plan.applyInPandas(
                    _reoptimize_working_set, _REBOOKED_SCHEMA
                ),
                "rebooked",
            )
        )
        facilities = _apply_repairs(booked, repairs)
        new_prices = (
            repairs[-1]
            .groupBy("plan", "yen_price", "day_prices")
            .agg(count("*").alias("entrants"))
        )
        plans = materialize_lookup(
            new_prices.join(plans.drop("yen_price", "day_prices"), "plan"), "prices"
        )


def _group_events_by_facility(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Collect the affordable ``events`` into one row per plan and facility, capping each ``worth`` at the goal."""
    cost_sql = f"least(CAST(target_value AS DECIMAL(19)) * cpa, if(budget = {_UNBOUNDED}, {_PROHIBITIVE_COST}, budget + 1))"
    fields_sql = f"day(calendar_date) - 1 AS day, least(target_value, contract_goal) AS worth, bigint({cost_sql}) AS cost"
    return (
        events.join(plans, "plan")
        .withColumn("event", expr(f"struct({fields_sql})"))
        .where(
            "event.cost <= budget AND event.worth > 0 AND daily_limit > 0 AND facility_limit > 0"
        )
        .groupBy(*_FACILITY_KEYS, "facility_limit")
        .agg(collect_list("event").alias("events"))
    )


def _normalize_bound(name: str) -> Column:
    return (
        when(isnull(name), _UNBOUNDED).otherwise(greatest(name, lit(0))).cast("bigint")
    )


def optimize_schedules(
    events: DataFrame, conditions: DataFrame, tolerance: float = 0.01
) -> Schedules:
    """Deterministically select the ``events`` to schedule for each month and office in ``conditions``.

    ``events`` must have ``plan_month``, the ``EVENT_COLUMNS`` and the facility's ``monthly_limit``. ``conditions``
    provides ``daily_event_limit``, the goal ``target_pi`` and the budget ``condition_cost``. A null constraint is
    unbounded, and a negative one is treated as 0. A schedule that reaches its goal has no redundant events. A plan is
    finished once it is within ``tolerance`` of its bound and has reached its goal (unless the bound rules that out),
    or once repairs stop improving it.
    """
    plan_id = xxhash64(*OFFICE_MONTH_KEYS).alias("plan")
    conditions = broadcast_if_small(
        conditions.select(*OFFICE_MONTH_KEYS, *_CONSTRAINT_COLUMNS)
    )
    plans = conditions.select(
        plan_id,
        *(
            _normalize_bound(name).alias(alias)
            for name, alias in zip(_CONSTRAINT_COLUMNS, CONSTRAINT_COLUMNS)
        ),
    )
    facility_limit = (
        least(_normalize_bound("monthly_limit"), lit(MAX_DAYS))
        .cast("int")
        .alias("facility_limit")
    )
    events = events.join(conditions, list(OFFICE_MONTH_KEYS), "left_semi")
    events = materialize(
        events.select("plan_month", *EVENT_COLUMNS, plan_id, facility_limit),
        "candidates",
    )

    facility_events = _group_events_by_facility(events, plans).repartition(
        get_shuffle_partitions(events.sparkSession), *_FACILITY_KEYS
    )
    booked, prices = assign_bookings_by_price(
        materialize(facility_events, "facility-events"), plans
    )
    facilities, plan_summaries = _repair_schedules(
        materialize(booked, "bookings"), prices, tolerance
    )

    candidates = events.join(
        hint_shuffle_hash(facilities.select(*_FACILITY_KEYS, "booked")),
        _FACILITY_KEYS,
        "left",
    ).selectExpr(
        "plan_month",
        *EVENT_COLUMNS,
        "bit_get(zeroifnull(booked), day(calendar_date) - 1) = 1 AS is_chosen",
    )
    totals = (
        candidates.where("is_chosen")
        .groupBy(plan_id)
        .agg(
            count("*").alias("events"),
            F.sum("target_value").alias("contracts"),
            expr("sum(target_value * cpa) AS cost"),
        )
    )
    bounds = plan_summaries.select(
        "plan",
        "contract_bound",
        "cost_bound",
        _optimality_gap().alias("optimality_gap"),
        "repairs",
    )
    outcomes = (
        conditions.select("*", plan_id)
        .join(totals, "plan", "left")
        .join(bounds, "plan", "left")
    )
    outcomes = outcomes.fillna(0, totals.columns + bounds.columns[1:]).selectExpr(
        *conditions.columns,
        *totals.columns[1:],
        "contracts >= target_pi AS goal_reached",
        "if(goal_reached, NULL, contract_bound) AS contract_bound",
        "if(goal_reached, cost_bound, NULL) AS cost_bound",
        "optimality_gap",
        "repairs",
    )
    return Schedules(candidates, outcomes)
