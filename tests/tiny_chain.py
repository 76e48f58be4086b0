"""Synthetic dataset for a chain of three facilities, small enough to calculate every result by hand.

The calendar has three weekdays in April 2025, which fall within the only benchmark period, and two in April 2026.
"""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import period, sheet_row, write_tables

TUESDAY = date(2025, 4, 1)
WEDNESDAY = date(2025, 4, 2)
MONDAY = date(2025, 4, 7)
FIRST, SIXTH = date(2026, 4, 1), date(2026, 4, 6)


def named(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


def master_sheets(**sheets: list[list[str]]) -> list[dict]:
    return [
        dict(
            sheet_id=sheet_id,
            sheet_name=name,
            uploaded_at=datetime(2026, 7, 1),
            row_no=row_no,
            cells=cells,
        )
        for sheet_id, (name, rows) in enumerate(sheets.items())
        for row_no, cells in enumerate(rows, 1)
    ]


TABLES = {
    "date_master": named(
        "calendar_date year_no week_number_monthly",
        *(
            (day, day.year, 1 + (day.day > 5))
            for day in (TUESDAY, WEDNESDAY, MONDAY, FIRST, SIXTH)
        ),
        **{"month_no": 4, "date_flag": "平日", "is_offday": False, "is_holiday": False},
    ),
    "benchmark_periods": [period(date(2025, 4, 1), date(2026, 3, 31))],
    "facility_master": named(
        "facility_code facility_name",
        (1, "A"),
        (2, " B･館"),
        (3, "C"),
        regional_office="東",
    ),
    "name_mappings": named("original_name mapped_name", ("old A", "A")),
    "facility_actuals": named(
        "facility_name event_date actual_value floor_label",
        *[
            ("A", TUESDAY, 18, "1F"),
            ("A ", TUESDAY, 18, "1F"),
            ("A", TUESDAY, 18, "2F"),
            ("old A", MONDAY, 19, "1F"),
        ],
        *[
            ("B･館", TUESDAY, 8, "1F"),
            ("B･館", TUESDAY, 10, "2F"),
            ("nobody", TUESDAY, 99, "1F"),
        ],
        source_sheet_name="202504",
    ),
    "traffic_totals": named(
        "facility_code foot_traffic_total", (1, 600), (2, 500), (2, 700)
    ),
    "target_cpa": named(
        "facility_name cpa", ("A", 100), ("A", 103), ("B・館", 101), ("C", 100_001)
    ),
    "excluded_facilities": named("facility_name", ("A\u3000",)),
    "office_limits": named(
        "sheet_row regional_office daily_event_limit", (2, "東", 9), (1, "東", 1)
    ),
    "office_conditions": named(
        "entry_id daily_limit_text operating_days_text target_pi_text condition_cost_text",
        *[(1, "5", None, "9", "9"), (2, None, "土～火", " ５０", "3,025")],
        **{"plan_month": "2026-04", "regional_office": "東"},
    ),
    "chosen_schedule": named(
        "facility_code calendar_date",
        (1, FIRST),
        (1, FIRST),
        (1, SIXTH),
        (3, SIXTH),
        (9, SIXTH),
    ),
    "result_sheets": [
        sheet_row(
            1,
            "2025.05",
            1,
            {"2025/4/2": "1", "2025/4/7": "中止"},
            facility_name="A",
            number_days=[],
        ),
        sheet_row(
            2,
            "2025.05 再",
            2,
            {"2025/4/2": "49.5", "2025/4/7": "中止"},
            facility_name="A",
            number_days=[1],
        ),
    ],
    "master_sheets": master_sheets(
        facility_master=[
            *[
                ["一覧"],
                [
                    "facility_name",
                    " facility_code ",
                    "regional_office",
                    "business_floor_area",
                ],
            ],
            *[
                ["A", "1", "西", "1,200㎡"],
                ["A2", "1", "東"],
                ["B･館", "2.0", "東"],
                ["D", "未定"],
                ["blank", " "],
            ],
        ],
        name_mappings=[
            ["一覧"],
            ["mapped_name", "original_name"],
            ["A", "old A"],
            [None, "B･館"],
        ],
        traffic_totals=[
            ["No", "施設名", "全日|TTL"],
            ["1", "A", "1,200"],
            ["2", "B", "1199.5"],
        ],
        target_cpa=[
            ["CPA", "施設名"],
            ["1，000", "A"],
            ["未定", "A"],
            ["#N/A", "B･館"],
        ],
        facility_limits=[
            ["施設コード", "施設名", "月当たりの開催上限", "稼働曜日"],
            ["1", "A", "1", "水"],
        ],
    ),
}
SENSOR_COUNTS = named(
    "facility_code d_2025_04_01 d_2025_04_02 d_2025_04_07",
    (1, 10, 20, 30),
    (2, 5, 5, 5),
)


def write_tiny_chain(output_dir: Path, **overrides: list[dict]) -> str:
    """Write all tables, applying any per-table overrides, and return the directory as a source path."""
    source = write_tables(output_dir, **(TABLES | overrides))
    traffic_rows = [
        {"facility_name": "sensor", "annual_avg": 20.0} | row for row in SENSOR_COUNTS
    ]
    pq.write_table(
        pa.Table.from_pylist(traffic_rows), output_dir / "traffic_daily.parquet"
    )
    return source
