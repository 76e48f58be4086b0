"""Helpers for writing small raw tables in tests. All names and figures are made up."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from boothplan.date_flags import FLAG_PREFIXES
from boothplan.sources import specs
from boothplan.sources.schemas import DAY_CELL_COLUMNS, LOAD_TIME, RAW_SCHEMAS

LOADED_AT = datetime(2026, 4, 2, 9, 30)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}

TRAFFIC_DAYS = [date(2025, 3, 28) + timedelta(days) for days in range(0, 365, 3)]
TRAFFIC_SCHEMA = ", ".join(
    ["facility_code bigint, facility_name string, annual_avg double"]
    + [f"d_{day:%Y_%m_%d} bigint" for day in TRAFFIC_DAYS]
)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the raw table's schema. Omitted columns are null, except for the load time."""
    fields = (
        field.split() for field in RAW_SCHEMAS.get(name, TRAFFIC_SCHEMA).split(",")
    )
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([{LOAD_TIME: LOADED_AT, **row} for row in rows], schema)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the directory as a source path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def append_stream_file(directory: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a file to a streaming source table by writing a hidden file and renaming it."""
    table_dir = directory / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def sheet_row(
    row_id: int, sheet_name: str, upload_day: int, cells: dict[str, str], **fields
) -> dict:
    """Build a result sheet row from a mapping of day headers to cell values."""
    return {
        "row_id": row_id,
        "sheet_name": sheet_name,
        "uploaded_at": datetime(2026, 7, upload_day),
        "facility_name": "北モール",
        "day_headers": list(cells),
        **dict(zip(DAY_CELL_COLUMNS, cells.values(), strict=False)),
        **fields,
    }


def period(start: date, end: date) -> dict:
    return {
        "benchmark_period_key": f"{start:%Y_%m}_{end:%Y_%m}",
        "benchmark_period_name": f"{start.year}年{start.month}月〜{end.year}年{end.month}月",
        "period_start_date": start,
        "period_end_date": end,
        "period_month_count": (end.year - start.year) * 12
        + end.month
        - start.month
        + 1,
    }


# Synthetic string values, deliberately malformed.
NAMES = [f"Mall･{letter}" for letter in "abcdefghijklmnopqrstuvwx"] + [
    *(
        "Mall・y",
        " Mall･a ",
        "Mall･b\u3000",
        "",
        " ",
        'say "hi",\nthere\r\nand\rback\\',
        "𠮷野店",
        "ｚ店",
        "#N/A",
    ),
]
OFFICES = ["東", "東", "東", "西", "西", "a/b=c%", "..", " 東", "", "0", "#N/A", None]
NUMBER_TEXTS = [
    *(
        "1",
        "2",
        "3",
        " 4\u3000",
        "1,234",
        "1，5",
        "2.5",
        "-2.5",
        "+7",
        "2.49996",
        "007",
        "5\n",
        "1e3",
        ".5",
        "5.",
    ),
    *("１２", "1" * 19, "未定", "#REF!", "", "\u00a0", "\u200b", None),
]
CELL_TEXTS = [
    *NUMBER_TEXTS,
    "＠",
    "@",
    " 中止 ",
    "確認中\u3000",
    "なし",
    "\tなし",
    "不明",
]
SHEET_NAMES = [
    "2026.02",
    "202602 再",
    "2026年03月",
    "2026\n04",
    "2026.5",
    " 2026.06",
    "2026--07",
    "0001x99",
    "メモ",
    "",
]


class DirtyTables:
    """Generate small raw tables with data as dirty as their data contracts allow."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        plan_tables = ("office_conditions", "chosen_schedule")
        names = (
            *(
                name
                for name in RAW_SCHEMAS
                if name not in (*plan_tables, "result_changes")
            ),
            "traffic_daily",
            *plan_tables,
        )
        return {name: getattr(self, name)() for name in names}

    def _any_name(self) -> str:
        return self.pick(
            [
                *NAMES,
                *NAMES,
                "MALL･c",
                "Ｍａｌｌ･ d",
                "Mall･",
                "Mall･aa",
                "old",
                "older",
                "oldest",
            ]
        )

    def _date_text(self, month: int, day: int) -> str | None:
        variants = [
            f"2026/{month}/{day}",
            f" 2026-{month:02d}-{day:02d}\u3000",
            f"2026年{month}月{day}日",
        ]
        return self.pick(
            [
                *variants * 4,
                f"2026/{month}/1",
                f"2026年{month}/{day}日\n",
                "2026/13/1",
                "合計",
                "",
                None,
            ]
        )

    def date_master(self) -> list[dict]:
        """Generate a calendar with gaps, a missing month, an unknown date flag and custom week numbering."""
        days = (
            date(2025, 4, 1) + timedelta(offset) for offset in range(440) if offset % 17
        )
        return [
            {
                **{
                    field.name: self.pick(["x", "", ' y,"'])
                    for field in specs.DATE_MASTER.fields
                },
                "calendar_date": day,
                "year_no": day.year,
                "month_no": day.month,
                "day_no": day.day,
                "week_number_yearly": day.isocalendar().week,
                "week_number_monthly": (day.day + 5) // 7,
                "is_offday": day.weekday() > 4,
                "is_holiday": day.day == 5,
                "date_flag": self.pick(["平日"] * 6 + [*FLAG_PREFIXES, "創業祭"]),
            }
            for day in days
            if day.month != 7
        ]

    def benchmark_periods(self) -> list[dict]:
        return [
            period(date(2025, 4, 1), date(2026, 3, 31)),
            period(date(2025, 10, 1), date(2025, 12, 31)),
            period(date(2025, 10, 9), date(2026, 2, 20)),
            period(date(2025, 6, 30), date(2025, 5, 1)),
        ]

    def facility_master(self) -> list[dict]:
        return [
            {
                "facility_code": code,
                "facility_name": name,
                "po_level": self.pick(["S", "A", None]),
                "regional_office": self.pick(OFFICES),
                "branch_office": self.pick(OFFICES),
            }
            for code, name in enumerate(NAMES, start=-1)
        ]

    def facility_actuals(self) -> list[dict]:
        rows = [
            {
                "source_sheet_name": self.pick(
                    [
                        "202510",
                        "202602",
                        "202603",
                        "202608",
                        "000199",
                        "2025.1",
                        "",
                        "a/b",
                    ]
                ),
                "regional_office_name": self.pick(OFFICES),
                "facility_name": self.pick(
                    ["Mall･e", self._any_name(), self._any_name()]
                ),
                "floor_label": self.pick(["1F", "", "#N/A", None]),
                "space_name": self.pick(["1F", "", None]),
                "staff_count_raw": self.pick(["2", "5名", "3～4", "未定", None]),
                "event_date": self.pick(
                    [date(2025, 3, 1) + timedelta(self.random.randrange(420))] * 30
                    + [None]
                ),
                "actual_value": self.pick([None, -3, 0, 0, *range(30)]),
            }
            for _ in range(2500)
        ]
        return [
            *rows,
            *rows[:200],
            {**rows[0], "facility_name": "Mall･f", "actual_value": 10**11},
        ]

    def name_mappings(self) -> list[dict]:
        mappings = [
            ("oldest", "older"),
            ("older", "old"),
            ("old", "Mall･g"),
            ("old", "Mall･h"),
            ("Mall･i", "Mall･i"),
        ]
        mappings += [
            ("p", "q"),
            ("q", "r"),
            ("r", "p"),
            ("o", "p"),
            ("z", "z"),
            ("u", "𠮷野店"),
            ("u", "ｚ店"),
        ]
        mappings += [(self._any_name(), self._any_name()) for _ in range(5)]
        return [
            {"original_name": original, "mapped_name": mapped}
            for original, mapped in mappings + mappings[:3]
        ]

    def target_cpa(self) -> list[dict]:
        costs = [0, -5, 30_000, 30_001, 100_000, 100_001]
        return [
            {"facility_name": self._any_name(), "cpa": self.pick(costs)}
            for _ in range(70)
        ]

    def excluded_facilities(self) -> list[dict]:
        return [
            {"facility_name": name}
            for name in ("Mall･b", "Mall･b", "\tMall･c", " Mall･b", "", "nobody")
        ]

    def traffic_daily(self) -> list[dict]:
        def generate_counts() -> list[int | None]:
            return [
                self.pick([None, 0, -2, *range(100, 130), 10**7]) for _ in TRAFFIC_DAYS
            ]

        shared_counts = generate_counts()
        edge_cases = [
            shared_counts,
            shared_counts,
            [7] * 200,
            [0] * 200,
            [],
            [None] * 9 + [5],
            generate_counts()[:25],
            [4, -4],
        ]
        counts = [*edge_cases, *(generate_counts() for _ in range(32))]
        codes = [*range(34), 3, 9, 9, None, None, 999]
        rows = []
        for code, cells in zip(codes, counts, strict=True):
            non_null = [cell for cell in cells if cell is not None] or [0]
            approx_mean = sum(cell / len(non_null) for cell in non_null)
            annual_avg = self.pick(
                [approx_mean] * 6
                + [-0.0, -1e300, 5e-324, float("nan"), float("inf"), None]
            )
            day_columns = {
                f"d_{day:%Y_%m_%d}": cell
                for day, cell in zip(TRAFFIC_DAYS, cells, strict=False)
            }
            rows.append(
                {
                    "facility_code": code,
                    "facility_name": self.pick(NAMES[-12:]),
                    "annual_avg": annual_avg,
                    **day_columns,
                }
            )
        return [*rows, rows[12]]

    def traffic_totals(self) -> list[dict]:
        totals = [None, 0, -10, 1000, 1000, 1000, 1001, 3 * 10**9]
        codes = [*range(32), 4, 4, 5, None, 999]
        return [
            {"facility_code": code, "foot_traffic_total": self.pick(totals)}
            for code in codes
        ]

    def office_limits(self) -> list[dict]:
        limits = [
            ("東", 9),
            ("東", 2),
            ("西", 10**15),
            ("a/b=c%", 1),
            ("..", None),
            ("", 1),
            ("0", -1),
            (None, 5),
        ]
        return [
            {
                "sheet_row": 20 - position,
                "regional_office": office,
                "daily_event_limit": limit,
                "operating_days": self.pick(["土日祝", "金～月", " 全日", "", None]),
            }
            for position, (office, limit) in enumerate(limits)
        ]

    def office_conditions(self) -> list[dict]:
        patterns = [
            "平日のみ",
            "\u3000土～火祝",
            "月～月",
            "月～水～金",
            "土・日",
            "平日",
            "～日",
            "祝",
            "",
            None,
            None,
        ]
        return [
            {
                "entry_id": entry_id,
                "plan_month": self.pick(
                    ["2026-04", "2026-05", "2026-05", "2025-07", "2026-5", None]
                ),
                "regional_office": self.pick(OFFICES),
                "daily_limit_text": self.pick([*NUMBER_TEXTS, *[None] * 8]),
                "operating_days_text": self.pick(patterns),
                "target_pi_text": self.pick(
                    [*NUMBER_TEXTS, "0", "-0", "-4", "2", "9,999"]
                ),
                "condition_cost_text": self.pick(
                    [*NUMBER_TEXTS, "-1", "5", "９,０００", ","]
                ),
            }
            for entry_id in self.random.sample(range(100), 70)
        ]

    def chosen_schedule(self) -> list[dict]:
        days = [date(2026, 4, 20) + timedelta(offset) for offset in range(25)] + [
            date(2025, 7, 1),
            date(2027, 1, 1),
        ]
        return [
            {
                "facility_code": self.random.randrange(-1, 35),
                "calendar_date": self.pick(days),
            }
            for _ in range(600)
        ]

    def result_sheets(self) -> list[dict]:
        """Generate uploads with inconsistent headers across rows, plus a month whose latest upload has no valid results."""
        rows = []
        for sheet_index, name in enumerate(SHEET_NAMES * 2):
            headers = [
                [self._date_text(sheet_index % 3 + 1, day) for day in range(1, length)]
                for length in (32, 34, 9)
            ]
            uploaded_at = datetime(2026, 7, self.pick([1, 2, 3]))
            for _ in range(12):
                cells = {
                    column: self.pick(CELL_TEXTS)
                    for column in self.random.sample(DAY_CELL_COLUMNS, 12)
                }
                rows.append(
                    {
                        "sheet_name": name,
                        "uploaded_at": uploaded_at,
                        "entry_no": self.pick(NUMBER_TEXTS),
                        "facility_name": self.pick(
                            [self._any_name()] * 8 + ["\u3000", None]
                        ),
                        "floor_label": self.pick(["1F", "", "#N/A", None]),
                        "start_text": self._date_text(2, self.pick([1, 29])),
                        "end_text": self._date_text(3, 31),
                        "day_headers": self.pick([*headers, headers[0], [], None]),
                        "number_days": self.pick(
                            [list(range(1, 20)), [3, None], [], None]
                        ),
                        **cells,
                    }
                )
        rows += [{**row, "uploaded_at": datetime(2026, 7, 3)} for row in rows[:20] * 2]
        rows += [
            sheet_row(0, "2026.08", 1, {"2026/8/1": "5"}),
            sheet_row(0, "2026.08", 2, {"合計": "5"}),
        ]
        return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]

    def _master_cell(self, field: specs.Field) -> str | None:
        if field.kind == "boolean":
            return self.pick([" TRUE ", "False", "1", "0.0", "1.00", "yes", "", None])
        if field.kind != "string" or field.name == "monthly_event_limit":
            return self.pick([*NUMBER_TEXTS, "1,200㎡", *map(str, range(20))])
        if field.name == "operating_days":
            return self.pick(["平日のみ", "水～土", "土日", "応相談", None])
        return self.pick([self._any_name(), self._any_name(), None])

    def master_sheets(self) -> list[dict]:
        """Generate sheets with shuffled, duplicate and missing headers, including one per master with no header row."""
        master_specs = (
            specs.FACILITY_MASTER,
            specs.NAME_MAPPINGS,
            specs.TRAFFIC_TOTALS,
            specs.TARGET_CPA,
        )
        rows = []
        for sheet_id, spec in enumerate((*master_specs, specs.FACILITY_LIMITS) * 5):
            fields = [
                *spec.fields[: None if sheet_id % 4 else -1],
                spec.fields[0],
                specs.Field("Unnamed: 0"),
            ]
            self.random.shuffle(fields)
            header = [
                self.pick(["", " ", "\u3000"]) + field.header for field in fields
            ] + [None]
            grid = {1: ["一覧表"], spec.header_row: header if sheet_id < 20 else None}
            for row_no in range(spec.header_row + 1, 14):
                cells = [self._master_cell(field) for field in fields]
                grid[row_no] = self.pick([cells] * 8 + [cells[:2], [], None])
            if sheet_id < 5:
                del grid[spec.header_row]
            uploaded_at = datetime(2026, 7, self.pick([1, 2]))
            sheet = {
                "sheet_id": sheet_id,
                "sheet_name": spec.sheet_name,
                "uploaded_at": uploaded_at,
            }
            rows += [
                {**sheet, "row_no": row_no, "cells": cells}
                for row_no, cells in grid.items()
            ]
        self.random.shuffle(rows)
        return rows
