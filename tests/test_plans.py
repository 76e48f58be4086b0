"""Test plan parameters, exported files and outcome summaries."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from boothplan.operators.small import create_small_dataframe
from boothplan.plans import inputs
from boothplan.plans.export import split_by_office
from boothplan.plans.month_plan import MonthPlan
from boothplan.plans.outcome import summarize_outcomes, median_staff_by_facility
from boothplan.plans.settings import PlanMonth, PlanSettings
from tests.comparison import assert_rows, list_data_files, get_physical_plan


def test_plan_month():
    month = PlanMonth.parse("2028-02")
    assert (str(month), month.key, month.span_label) == (
        "2028-02",
        "202802",
        "2028/2/1~2028/2/29",
    )


def test_indices_are_computed_for_plan_month_only(spark, sample):
    chain = MonthPlan(spark, sample, PlanSettings(PlanMonth(2026, 8))).chain
    assert set(
        re.findall(
            r"d_\d{4}_(\d\d)",
            get_physical_plan(chain.with_periods(chain.periods).index_books),
        )
    ) == {"08"}


def test_grid_header_has_three_rows_and_one_column_per_day(spark):
    calendar = create_small_dataframe(
        spark,
        [
            (date(2026, 2, 2), "月（2）", "平日", 2026, 2),
            (date(2027, 2, 1), "月（1）", "平日", 2027, 2),
        ],
        "calendar_date date, weekday_name_and_week_number_monthly string, date_flag string, year_no int, month_no int",
    )
    header = inputs.build_grid_header(calendar, PlanMonth(2026, 2))
    assert header.columns[1:] == [f"d_2026_02_{day:02d}" for day in range(1, 29)]
    assert_rows(
        header.select(header.columns[:3]),
        [(1, None, "2026-02-02"), (2, None, "月（2）"), (3, None, "平日")],
    )


def test_every_skipped_office_is_listed(spark, target):
    unknown_offices = [(f"支社{number}",) for number in range(25)]
    sheet = create_small_dataframe(
        spark, [*unknown_offices, ("東",)], "regional_office string"
    )
    split_by_office(sheet, sheet.filter("regional_office = '東'"), target)
    assert_rows(target.read("skipped_offices"), unknown_offices)


def test_split_skips_blank_and_unknown_offices(spark, target, caplog):
    rows = [
        (1, "東", "x"),
        (2, "東", "x"),
        (3, "a/b", "x"),
        (4, " 東", "x"),
        (5, "", "x"),
        (6, None, "x"),
    ]
    sheet = create_small_dataframe(
        spark, rows, "id int, regional_office string, note string"
    )
    offices = create_small_dataframe(
        spark, zip(["東", "東", "a/b", "北", "", None]), "regional_office string"
    )
    for _ in range(2):
        assert_rows(
            split_by_office(sheet, offices, target, width=2),
            [(1, "東"), (2, "東"), (3, "a/b")],
        )
    assert (
        len({path.parent for path in list_data_files(target.path("office_sheets"))})
        == 2
    )
    assert "Skipped 1 offices that are not listed" in caplog.text
    assert_rows(target.read("skipped_offices"), [(" 東",)])


def test_median_staff_count_is_rounded_up(spark):
    staff_counts = {
        "a": ["4名", "5～6", "約7", "未定", "0312345678", "999999"],
        "b": [None],
        "c": ["2", "2", "9"],
        "d": ["0", "1"],
    }
    rows = [
        (name, raw_count) for name in staff_counts for raw_count in staff_counts[name]
    ]
    results = create_small_dataframe(
        spark, rows, "facility_name string, staff_count_raw string"
    )
    assert_rows(median_staff_by_facility(results), [("a", 6), ("c", 2), ("d", 1)])


def test_outcome_summary_counts_all_events_without_imputing_nulls(spark):
    day1, day2 = date(2026, 5, 1), date(2026, 5, 2)
    events = create_small_dataframe(
        spark,
        [
            (1, day1, 10, 1000, 5),
            (1, day2, 5, None, 5),
            (2, day1, 10, 2010, None),
            (3, day2, None, None, None),
        ],
        "facility_code long, calendar_date date, target long, cost long, staff long",
    ).selectExpr("*", "'2026-05' AS plan_month", "string(NULL) AS regional_office")
    expected = [
        ("event", 1, day1, 1, 0, 0, 0, 10, 1000, 100, 5),
        ("event", 1, day2, 1, 0, 1, 0, 5, None, None, 5),
        ("event", 2, day1, 1, 0, 0, 1, 10, 2010, 201, None),
        ("event", 3, day2, 1, 1, 1, 1, None, None, None, None),
        ("facility", 1, None, 2, 0, 1, 0, 15, 1000, 100, 10),
        ("facility", 2, None, 1, 0, 0, 1, 10, 2010, 201, None),
        ("facility", 3, None, 1, 1, 1, 1, None, None, None, None),
        ("date", None, day1, 2, 0, 0, 1, 20, 3010, 150, 5),
        ("date", None, day2, 2, 1, 2, 1, 5, None, None, 5),
        ("office", None, None, 4, 1, 2, 2, 25, 3010, 150, 10),
    ]
    assert_rows(
        summarize_outcomes(events).drop("plan_month", "regional_office"), expected
    )
