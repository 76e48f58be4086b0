"""Tests against hand-calculated results for the minimal facility dataset, independent of the SQL and library code."""

from datetime import date

import pytest
from boothplan.concurrency import submit
from boothplan.models.queries import rolling_period_benchmarks
from boothplan.plans.settings import PlanMonth, PlanSettings
from boothplan.quality.queries import target_column_diff
from tests.comparison import assert_rows
from tests.tables import period
from tests.tiny_chain import MONDAY, TABLES, write_tiny_chain

APRIL_KWARGS = {"settings": PlanSettings(PlanMonth(2026, 4))}
ENTERED_CONDITIONS_KWARGS = {
    "settings": PlanSettings(
        PlanMonth(2026, 4), entered_goals=True, entered_limits=True
    )
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    return write_tiny_chain(tmp_path_factory.mktemp("tiny"))


def test_three_consecutive_months_form_one_rolling_period(spark, tmp_path):
    extra_dates = [
        TABLES["date_master"][0] | {"calendar_date": date(2025, month, 1)}
        for month in (5, 6)
    ]
    source = write_tiny_chain(tmp_path, date_master=TABLES["date_master"] + extra_dates)
    assert_rows(
        rolling_period_benchmarks(spark, source),
        [("2025_04_2025_06", 3, "平日", 5, 2, 14, 17, 18, 19)],
    )


def test_single_result_period_increases_one_facility_target_from_14_to_19(
    spark, tmp_path
):
    periods = [*TABLES["benchmark_periods"], period(MONDAY, MONDAY)]
    diff_df = target_column_diff(
        spark, write_tiny_chain(tmp_path, benchmark_periods=periods)
    )
    assert_rows(
        diff_df.filter("column_name = 'standard_target'"),
        [("standard_target", 15, 5, 0, 1 / 3, 5, 5)],
    )
