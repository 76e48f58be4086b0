"""Test schedules against a sequential greedy reference and exhaustive search."""

import itertools
import random
from collections import Counter, namedtuple
from datetime import date

import pytest
from pyspark.sql.functions import avg, expr

from boothplan.cli import main
from boothplan.operators.small import create_small_dataframe
from boothplan.plans import optimizer, queries
from boothplan.plans.optimizer import optimize_schedules
from boothplan.plans.schedule import build_greedy_schedule
from boothplan.sql_statements import SqlStatements
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_row_counts,
    fetch_sql_rows,
)

Event = namedtuple("Event", "office facility day target cpa facility_limit daily_limit")
Solution = namedtuple("Solution", "chosen contracts cost report")
EVENT_SCHEMA = """regional_office string, facility_code long, calendar_date date, target_value long, cpa long,
    facility_limit int, daily_limit long"""
CONDITION_SCHEMA = "regional_office string, daily_event_limit long, target_pi long, condition_cost long"
UNLIMITED = 10**12
INCREASING_LIMITS = (1, 4, 11, 12, 40, 41, 250)


def generate_random_events(
    office: str,
    num_facilities: int,
    num_days: int,
    daily_limit: int,
    limits=(1, 1, 2, 31),
) -> list[Event]:
    rng = random.Random(office)
    events = []
    for _ in range(num_facilities):
        code, cpa, limit = (
            rng.getrandbits(40),
            rng.randrange(30, 90, 10),
            rng.choice(limits),
        )
        base_target = rng.randint(1, 9)
        events += [
            Event(
                office,
                code,
                date(2026, 5, day + 1),
                base_target + rng.randint(0, 4),
                cpa,
                limit,
                daily_limit,
            )
            for day in range(num_days)
            if rng.random() < 0.9
        ]
    return events


def reference_greedy_schedule(events: list[Event]) -> list[tuple]:
    event_counts, schedule = Counter(), []
    for event in sorted(
        events, key=lambda event: (-event.target, event.cpa, event.day, event.facility)
    ):
        if (
            event_counts[event.facility] < event.facility_limit
            and event_counts[event.office, event.day] < event.daily_limit
        ):
            event_counts.update(
                [event.facility, (event.office, event.day), event.office]
            )
            schedule.append((*event[:5], event_counts[event.office]))
    return schedule


def satisfies_limits(events) -> bool:
    facility_counts = Counter(event.facility for event in events)
    daily_counts = Counter(event.day for event in events)
    return all(
        facility_counts[e.facility] <= e.facility_limit
        and daily_counts[e.day] <= e.daily_limit
        for e in events
    )


def outcome(events) -> tuple[int, int]:
    return sum(event.target for event in events), sum(
        event.target * event.cpa for event in events
    )


def enumerate_feasible_outcomes(events: list[Event]) -> list[tuple[int, int]]:
    subsets = (
        subset for size in range(7) for subset in itertools.combinations(events, size)
    )
    return [outcome(subset) for subset in subsets if satisfies_limits(subset)]


def reference_candidates(source_dir: str) -> list[Event]:
    offices = fetch_sql_rows(source_dir, "topmost_office_limits")
    daily_limits = {row["regional_office"]: row["daily_event_limit"] for row in offices}
    facility_limits = {}
    for row in fetch_sql_rows(source_dir, "upload_facility_limits"):
        raw_limit = row["monthly_event_limit"] or ""
        if raw_limit.isascii() and raw_limit.isdigit() and len(raw_limit) <= 9:
            facility_limits[row["facility_code"]] = min(
                int(raw_limit), facility_limits.get(row["facility_code"], UNLIMITED)
            )
    return [
        Event(
            *(
                row[name]
                for name in (
                    "regional_office",
                    "facility_code",
                    "calendar_date",
                    "target_value",
                    "cpa",
                )
            ),
            facility_limits.get(row["facility_code"], UNLIMITED),
            daily_limits.get(row["regional_office"]) or 0,
        )
        for row in fetch_sql_rows(source_dir, "plan_daily_targets")
        if (row["target_value"] or 0) > 0
    ]


def solve_and_validate(
    spark, problems: dict[str, tuple], tolerance: float = 0
) -> dict[str, Solution]:
    """Solve each (events, goal, budget) problem as a separate office and check the solution invariants."""
    events = {
        (name, *event[1:3]): event
        for name, (office_events, _, _) in problems.items()
        for event in office_events
    }
    candidates = create_small_dataframe(
        spark, [(key[0], *event[1:]) for key, event in events.items()], EVENT_SCHEMA
    )
    conditions = [
        (name, office_events[0].daily_limit, *bounds)
        for name, (office_events, *bounds) in problems.items()
    ]
    schedules = optimize_schedules(
        candidates.selectExpr(
            "*", "'2026-05' AS plan_month", "facility_limit AS monthly_limit"
        ),
        create_small_dataframe(spark, conditions, CONDITION_SCHEMA).selectExpr(
            "*", "'2026-05' AS plan_month"
        ),
        tolerance,
    )
    rows = schedules.candidates.collect()
    solutions = {}
    assert len(rows) == len(events)
    for report in schedules.outcomes.collect():
        _, goal, budget = problems[name := report.regional_office]
        chosen = [
            events[row[1:4]]
            for row in rows
            if row.is_chosen and row.regional_office == name
        ]
        assert satisfies_limits(chosen) and (report.contracts, report.cost) == outcome(
            chosen
        )
        assert budget is None or report.cost <= max(budget, 0)
        assert report.goal_reached == (
            None if goal is None else report.contracts >= goal
        )
        assert goal is None or all(
            report.contracts - event.target < goal for event in chosen
        )
        solutions[name] = Solution(chosen, *outcome(chosen), report)
    return solutions


def make_single_day_events(
    daily_limit: int, *target_cpa_pairs: tuple[int, int]
) -> list[Event]:
    return [
        Event("", code, date(2026, 5, 1), *pair, 31, daily_limit)
        for code, pair in enumerate(target_cpa_pairs)
    ]


@pytest.fixture(scope="module")
def tiny_offices() -> dict[str, list[Event]]:
    return {
        str(office_id): generate_random_events(
            str(office_id), 4, 3, daily_limit=office_id % 2 + 1
        )
        for office_id in range(30)
    }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_greedy_schedule_matches_reference(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    assert_rows(
        queries.plan_schedule_greedy(spark, source_dir),
        reference_greedy_schedule(reference_candidates(source_dir)),
    )


def test_greedy_schedule_when_same_facilities_rank_highest_on_every_date(spark):
    events = generate_random_events(
        "once", 300, 31, 1, limits=[1]
    ) + generate_random_events("mixed", 300, 31, 2)
    events += generate_random_events("large", 900, 3, 300) + generate_random_events(
        "small", 14, 5, 2
    )
    assert_rows(
        build_greedy_schedule(create_small_dataframe(spark, events, EVENT_SCHEMA)),
        reference_greedy_schedule(events),
    )


@pytest.fixture(scope="module")
def solved(spark, tiny_offices) -> dict[str, Solution]:
    outlier_case_events = generate_random_events("freak", 30, 10, 3)
    problems = {
        "wide": (generate_random_events("wide", 60, 20, 4), 150, UNLIMITED),
        "freak": (
            [
                outlier_case_events[0]._replace(target=10**9 + 7),
                *outlier_case_events[1:],
            ],
            UNLIMITED,
            UNLIMITED,
        ),
        "bargain": (
            make_single_day_events(1, (100, 10), (100, 10), (5, 10), (100, 210)),
            5,
            500,
        ),
        "giant": (make_single_day_events(99, (10**6, 1), *[(10, 50)] * 98), 500, None),
        "boulders": (
            make_single_day_events(99, *[(51, 10)] * 40, *[(50, 11)] * 40),
            100,
            None,
        ),
        "gifts": (
            make_single_day_events(99, *[(contracts, 0) for contracts in range(1, 60)]),
            100,
            0,
        ),
        "unbounded": (
            make_single_day_events(2, (5, 10**12), (7, 10**12), (6, 1)),
            None,
            None,
        ),
        "negative goal": (make_single_day_events(2, (5, 0)), -3, None),
        "negative budget": (make_single_day_events(2, (5, 0), (9, 1)), None, -1),
        "negative limit": (make_single_day_events(-1, (5, 0)), 1, None),
    }
    for name, events in tiny_offices.items():
        problems[f"free {name}"] = (events, UNLIMITED, UNLIMITED)
        problems[f"tight {name}"] = (events, UNLIMITED, 1200)
        problems[f"modest {name}"] = (events, 15, UNLIMITED)
    for limit in (40, 41):
        problems[f"star {limit}"] = (
            make_single_day_events(limit, (100, 1), *[(1, 1)] * 40),
            130,
            UNLIMITED,
        )
        problems[f"dear {limit}"] = (
            make_single_day_events(limit, *[(6, 100)] * 41),
            UNLIMITED,
            1000,
        )
    for limit in INCREASING_LIMITS:
        problems[f"large {limit}"] = (
            generate_random_events("large", 200, 8, limit),
            UNLIMITED,
            40_000,
        )
    return solve_and_validate(spark, problems)


def test_schedule_is_optimal_when_only_event_limits_are_binding(solved, tiny_offices):
    for name, events in tiny_offices.items():
        assert (
            solved[f"free {name}"].contracts
            == max(enumerate_feasible_outcomes(events))[0]
        )
        assert solved[f"free {name}"].report.optimality_gap == 0


def test_small_offices_maximize_contracts_within_tight_budget(solved, tiny_offices):
    for name, events in tiny_offices.items():
        max_contracts = max(
            contracts
            for contracts, cost in enumerate_feasible_outcomes(events)
            if cost <= 1200
        )
        assert (
            solved[f"tight {name}"].contracts
            == max_contracts
            <= solved[f"tight {name}"].report.contract_bound
        )


def test_small_offices_reach_goal_at_minimum_cost(solved, tiny_offices):
    for name, events in tiny_offices.items():
        costs = [
            cost
            for contracts, cost in enumerate_feasible_outcomes(events)
            if contracts >= 15
        ]
        report = solved[f"modest {name}"].report
        assert report.goal_reached == bool(costs)
        assert not costs or report.cost_bound <= min(costs) == report.cost


def test_feasible_goal_is_reached_at_minimum_cpa(solved):
    events, (_, contracts, cost, _) = (
        generate_random_events("wide", 60, 20, 4),
        solved["wide"],
    )
    assert 150 <= contracts < 150 + max(event.target for event in events)
    assert cost == contracts * min(event.cpa for event in events)


def test_schedule_is_optimal_with_outlier_target(solved):
    assert max(event.target for event in solved["freak"].chosen) == 10**9 + 7
    assert solved["freak"].report.optimality_gap == 0


@pytest.mark.parametrize("limit", [40, 41])
def test_goal_and_budget_apply_at_office_level(solved, limit):
    assert solved[f"star {limit}"].contracts == 130
    assert solved[f"dear {limit}"].cost == 600


def test_small_event_is_chosen_when_larger_events_exceed_budget(solved):
    assert solved["bargain"][1:3] == (5, 50)


def test_low_cpa_events_are_skipped_when_overshooting_goal_costs_more(solved):
    assert solved["giant"][1:3] == (500, 25_000)
    assert solved["boulders"][1:3] == (102, 1020)


def test_null_bounds_are_ignored_and_negative_bounds_are_clamped_to_zero(solved):
    expected = {
        "unbounded": 13,
        "negative goal": 0,
        "negative budget": 5,
        "negative limit": 0,
    }
    assert {name: solved[name].contracts for name in expected} == expected
    assert (
        solved["gifts"].report.goal_reached
        and solved["negative goal"].report.goal_reached
    )


def test_pricing_solves_large_offices_with_at_most_one_repair(spark):
    events = generate_random_events("vast", 6000, 6, daily_limit=900)
    problems = {
        "days": (events, None, None),
        "budget": (events, None, 1_500_000),
        "goal": (events, 30_000, None),
    }
    for solution in solve_and_validate(spark, problems, tolerance=0.01).values():
        assert (
            len(solution.chosen) > 3000
            and solution.report.repairs <= 1
            and solution.report.optimality_gap <= 0.01
        )


def test_higher_daily_limit_never_reduces_contracts(solved):
    contracts = [solved[f"large {limit}"].contracts for limit in INCREASING_LIMITS]
    assert contracts == sorted(contracts)
    assert all(
        solved[f"large {limit}"].report.optimality_gap < 0.01
        for limit in INCREASING_LIMITS
    )


def test_working_set_size_does_not_change_optimum(spark, monkeypatch):
    monkeypatch.setattr(optimizer, "ENTRANTS_PER_DAY", 2)
    (solution,) = solve_and_validate(
        spark,
        {"narrow": (generate_random_events("narrow", 150, 4, 9), UNLIMITED, UNLIMITED)},
    ).values()
    assert solution.contracts == solution.report.contract_bound


def test_schedules_for_all_entries_are_feasible_and_near_optimal(spark, sample, target):
    candidates = queries.plan_schedule_optimal(spark, sample, target.root)
    assert_matches_sql(
        candidates.drop("is_chosen"),
        sample,
        SqlStatements().standalone("entered_candidates"),
    )
    outcomes = target.read("schedule_outcomes")
    join_keys = ["plan_month", "regional_office"]
    violations = queries.plan_schedule_check(
        spark, sample, target.read("chosen_schedule")
    )
    violations = violations.join(
        target.read("unplanned_entries"), join_keys, "left_anti"
    )
    missed_goals = [
        ("goal", *row)
        for row in outcomes.filter("NOT goal_reached")
        .select(*join_keys, "contracts")
        .collect()
    ]
    assert_rows(violations.select("rule_name", *join_keys, "found"), missed_goals)
    assert {True, False} <= {
        reached for (reached,) in collect_row_counts(outcomes, "goal_reached")
    }

    means = candidates.groupBy(join_keys).agg(
        avg("target_value").alias("one"), expr("avg(target_value * cpa) AS price")
    )
    for plan in outcomes.join(means, join_keys).collect():
        if plan.goal_reached:
            assert plan.cost <= 1.02 * plan.cost_bound + plan.price, plan
        else:
            assert plan.contracts >= 0.98 * plan.contract_bound - plan.one, plan


def test_schedule_command_filters_by_month_and_office(awkward, target):
    candidates = [
        tuple(row.values()) for row in fetch_sql_rows(awkward, "entered_candidates")
    ]
    month, office = key = Counter(row[:2] for row in sorted(candidates)).most_common(1)[
        0
    ][0]
    assert (
        main(
            [
                "schedule",
                "--source",
                awkward,
                "--target",
                target.root,
                "--month",
                month,
                "--office",
                office,
            ]
        )
        == 0
    )
    (report,) = target.read("schedule_outcomes").collect()
    chosen = collect_row_counts(
        target.read("chosen_schedule"), "facility_code", "calendar_date"
    )
    assert report[:2] == key and chosen.total() == report.events
    assert set(chosen) <= {row[2:4] for row in candidates if row[:2] == key}


def test_greedy_schedule_totals_match_at_every_summary_level(spark, sample):
    schedule = reference_greedy_schedule(reference_candidates(sample))
    schedule_df = create_small_dataframe(
        spark, [row[1:3] for row in schedule], "facility_code long, calendar_date date"
    )
    summary = queries.plan_outcome_summary(spark, sample, schedule_df)
    expected = (
        len(schedule),
        sum(row[3] for row in schedule),
        sum(row[3] * row[4] for row in schedule),
    )
    totals = summary.groupBy("summary_level").sum(
        "events", "expected_results", "expected_cost"
    )
    assert_rows(
        totals,
        [(level, *expected) for level in ("event", "facility", "date", "office")],
    )
