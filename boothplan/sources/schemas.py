"""Declared schemas of the raw tables. ``traffic_daily`` has none because its day columns vary."""

from boothplan.date_flags import get_flag_columns

LOAD_TIME = "latest_updated_at"

DAY_CELL_COLUMNS = tuple(f"day_{day:02d}" for day in range(1, 32))

# Event location and staffing columns, as entered in the result sheets.
BOOTH_COLUMNS = (
    "regional_office_name",
    "branch_office_name",
    "facility_name",
    "floor_label",
    "space_name",
    "area_raw",
    "helper_company_name",
    "staff_count_raw",
)
RESULT_COLUMNS = (
    "source_sheet_name",
    *BOOTH_COLUMNS,
    "start_date",
    "end_date",
    "event_date",
    "actual_value",
)
FACILITY_COLUMNS = (
    "facility_code",
    "facility_name",
    "po_level",
    "regional_office",
    "branch_office",
)
PERIOD_COLUMNS = (
    "benchmark_period_key",
    "benchmark_period_name",
    "period_start_date",
    "period_end_date",
)

# Column names of the wide traffic decile table, keyed by date flag.
AVERAGE_COLUMNS = get_flag_columns("{}_foot_traffic_avg")
DECILE_COLUMNS = get_flag_columns("{}_decile_rank")


def _texts(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


FACILITY_SCHEMA = f"facility_code bigint, {_texts(FACILITY_COLUMNS[1:])}"
PERIOD_SCHEMA = (
    f"{_texts(PERIOD_COLUMNS[:2])}, period_start_date date, period_end_date date"
)
_RESULT_SCHEMA = f"""source_sheet_name string, {_texts(BOOTH_COLUMNS)},
    start_date date, end_date date, event_date date, actual_value bigint"""

RAW_SCHEMAS = {
    "facility_actuals": _RESULT_SCHEMA,
    "result_changes": f"{_RESULT_SCHEMA}, copies bigint",
    "result_sheets": f"""row_id bigint, sheet_name string, uploaded_at timestamp_ntz,
        entry_no string, event_kind string, {_texts(BOOTH_COLUMNS)},
        start_text string, end_text string, event_days_raw string,
        day_headers array<string>, {_texts(DAY_CELL_COLUMNS)}, number_days array<int>""",
    "master_sheets": """sheet_id bigint, row_no bigint, sheet_name string, uploaded_at timestamp_ntz,
        cells array<string>""",
    "facility_master": f"{FACILITY_SCHEMA}, {LOAD_TIME} timestamp_ntz",
    "name_mappings": f"original_name string, mapped_name string, {LOAD_TIME} timestamp_ntz",
    "target_cpa": f"facility_name string, cpa bigint, {LOAD_TIME} timestamp_ntz",
    "excluded_facilities": "facility_name string",
    "traffic_totals": f"""facility_code bigint, facility_name string, foot_traffic_total bigint,
        {LOAD_TIME} timestamp_ntz""",
    "date_master": f"""calendar_date date, year_month string, year_no bigint, month_no bigint, day_no bigint,
        week_number_yearly bigint, week_number_monthly bigint, weekday_name string,
        weekday_name_and_week_number_monthly string, weekday_holiday_weekend string, is_offday boolean,
        holiday_name string, is_holiday boolean, weekday_holiday_with_holiday string, date_type string,
        date_flag string, {LOAD_TIME} timestamp_ntz""",
    "benchmark_periods": f"{PERIOD_SCHEMA}, period_month_count int",
    "office_limits": f"""sheet_row bigint, regional_office string, daily_event_limit bigint,
        operating_days string, {LOAD_TIME} timestamp_ntz""",
    "office_conditions": f"""entry_id bigint, plan_month string, regional_office string, daily_limit_text string,
        operating_days_text string, target_pi_text string, condition_cost_text string, {LOAD_TIME} timestamp_ntz""",
    "chosen_schedule": f"facility_code bigint, calendar_date date, {LOAD_TIME} timestamp_ntz",
}
