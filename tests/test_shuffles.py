"""Test that jobs minimize shuffles of large tables without changing their results."""

import re

import pytest
from pyspark.sql.functions import dayofmonth, spark_partition_id

from boothplan import session
from boothplan.models import actuals, seasonal
from boothplan.models.chain import ModelChain
from boothplan.operators import small
from boothplan.operators.small import create_small_dataframe
from boothplan.plans import outcome
from boothplan.sql_statements import SqlStatements
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_row_counts,
)


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the physical plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Arguments: hashpartitioning\((.*)", get_physical_plan(df)
        )
    ]


def test_only_weekly_rows_with_unknown_codes_are_reaggregated(spark):
    key_schema = (
        "facility_code long, month_no long, week_number_monthly long, date_flag string"
    )
    weekly_rows = [(code, 4, 1, "平日", 12, 1) for code in (1, 2, 8, 9, None)]
    facilities = create_small_dataframe(
        spark,
        [(1, "A"), (2, None), (2, None), (None, "B")],
        "facility_code long, facility_name string",
    )
    pooled = seasonal.pool_unknown_codes(
        create_small_dataframe(
            spark, weekly_rows, f"{key_schema}, tenths long, day_count long"
        ),
        facilities,
    )
    assert get_shuffle_keys(pooled) == [list(seasonal.WEEK_KEYS[1:])]
    assert_rows(
        pooled.drop(*seasonal.WEEK_KEYS[1:]),
        [(1, "A", 12, 1), (2, None, 24, 2), (None, None, 36, 3)],
    )


def test_facility_join_reuses_partitioning_of_deduplicated_daily_results(
    spark, awkward
):
    chain = ModelChain(spark, awkward)
    enriched = actuals.enrich_results(
        chain.daily_results, chain.facilities, chain.calendar
    )
    facility_shuffles = 1
    assert (
        len(get_shuffle_keys(enriched))
        == len(get_shuffle_keys(chain.daily_results)) + facility_shuffles
    )


@pytest.mark.parametrize(
    ("max_small_rows", "of_mappings"), [(small.MAX_SMALL_ROWS, 0), (1, 1)]
)
def test_actuals_are_deduplicated_and_mapped_in_one_shuffle(
    spark, awkward, monkeypatch, max_small_rows, of_mappings
):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", max_small_rows)
    chain = ModelChain(spark, awkward)
    canonical = actuals.canonical_actuals(chain.actuals, chain.name_mappings)
    assert len(get_shuffle_keys(canonical)) == 1 + of_mappings
    assert_matches_sql(
        canonical, awkward, SqlStatements().standalone("canonical_actuals")
    )


def max_shuffle_rows(df) -> float:
    """Return the row count of the largest shuffle. The DataFrame must already have been collected."""
    return max(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", get_physical_plan(df)
            ),
        )
    )


def make_facility_day_grid(spark, num_days: int, *extra_exprs: str):
    """Build a grid of ten facilities by `num_days` dates, partitioned by facility."""
    facilities = spark.range(10).toDF("facility_code").repartition(8, "facility_code")
    date_expr = f"explode(sequence(DATE '2026-04-01', DATE '2026-04-01' + {num_days - 1})) AS calendar_date"
    return facilities.selectExpr("*", date_expr, *extra_exprs)


def test_constraint_check_shuffles_only_scheduled_days(spark):
    key_exprs = "'2026-04' AS plan_month", "'東' AS regional_office"
    summary = make_facility_day_grid(
        spark,
        2,
        *key_exprs,
        "'event' summary_level",
        "1 events",
        "1 expected_cost",
        "1 expected_results",
    )
    facility_days = make_facility_day_grid(
        spark,
        300,
        *key_exprs,
        "true office_open",
        "day(calendar_date) > 1 facility_open",
        "5 monthly_limit",
    )
    conditions = spark.range(1).selectExpr(
        *key_exprs, "9 daily_event_limit", "9 condition_cost", "0 target_pi"
    )
    violations = outcome.find_constraint_violations(
        summary, facility_days, conditions
    ).select("rule_name", "facility_code")
    assert_rows(violations, [("facility_closed", code) for code in range(10)])
    assert max_shuffle_rows(violations) <= 20


def test_event_enrichment_shuffles_only_scheduled_slots(spark):
    facilities = spark.range(10).selectExpr(
        "id AS facility_code", "string(id) facility_name", "'東' regional_office"
    )
    staff = facilities.selectExpr("facility_name", "2 AS staff")
    slots = make_facility_day_grid(
        spark, 300, "day(calendar_date) AS standard_target_seasonal", "10.5D AS cpa"
    )
    events = outcome.enrich_scheduled_events(
        make_facility_day_grid(spark, 2), facilities, slots, staff
    ).select("target", "cost")
    assert_rows(events, [(1, 10), (2, 20)] * 10)
    assert max_shuffle_rows(events) <= 20


@pytest.mark.parametrize("facilities", [100, 600])
def test_daily_results_partition_size_stays_bounded_as_input_grows(
    spark, awkward, monkeypatch, facilities
):
    monkeypatch.setattr(session, "_MAX_TASK_ROWS", 500)
    code_lookup = spark.range(facilities).selectExpr(
        "string(id) AS facility_name", "id AS facility_code"
    )
    date_expr = "explode(sequence(DATE '2026-03-01', DATE '2026-03-10')) AS event_date"
    actuals_df = code_lookup.selectExpr("facility_name", date_expr).withColumn(
        "actual_value", dayofmonth("event_date")
    )
    chain = ModelChain(spark, awkward, actuals=actuals_df, spellings=code_lookup)
    partition_sizes = collect_row_counts(
        chain.daily_results.select(spark_partition_id())
    )
    assert (
        partition_sizes.total() == 10 * facilities
        and max(partition_sizes.values()) < 1_000
    )
    assert collect_row_counts(chain.daily_results) == collect_row_counts(
        actuals.daily_results(actuals_df, code_lookup, chain.calendar)
    )
