"""Specs for the datasets that can be uploaded. Adding a dataset only requires a new spec here."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from boothplan.functions.dates import parse_date
from boothplan.functions.numbers import (
    parse_boolean,
    parse_double,
    parse_quantity,
    parse_whole_number,
)
from boothplan.sources.schemas import AVERAGE_COLUMNS, DECILE_COLUMNS

# Cell parser for each field type. Unparseable text yields null.
PARSERS = {
    "string": lambda text: text,
    "bigint": parse_whole_number,
    "int": lambda text: parse_whole_number(text).try_cast("int"),
    "double": parse_double,
    "quantity": parse_quantity,
    "boolean": parse_boolean,
    "date": parse_date,
}


@dataclass(frozen=True)
class Field:
    """A column of a raw table. ``title`` is its header in the sheet, if different from ``name``."""

    name: str
    kind: str = "string"
    title: str | None = None

    @property
    def header(self) -> str:
        """The field's column header in the sheet."""
        return self.title or self.name


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for loading a sheet into a raw table.

    Attributes:
        table: Name of the raw table.
        fields: Columns to keep. Other columns of the sheet, such as unnamed ones, are dropped.
        header_row: 1-based index of the header row. Rows above it are titles.
        key: Name of the key field. Rows where it is blank are dropped.
        day_kind: For a wide sheet, the field type of the columns whose header is a date.
        sheet: Name of the sheet, if different from the table name.
        required: Whether the load fails if the sheet has not been uploaded.
    """

    table: str
    fields: tuple[Field, ...]
    header_row: int = 1
    key: str | None = None
    day_kind: str | None = None
    sheet: str | None = None
    required: bool = False

    @property
    def sheet_name(self) -> str:
        """The name under which the dataset's sheets are uploaded."""
        return self.sheet or self.table

    def typed_columns(self) -> dict[str, Column]:
        """Map each non-string field to an expression that parses the string column of the same name."""
        return {
            field.name: PARSERS[field.kind](col(field.name))
            for field in self.fields
            if field.kind != "string"
        }


# The 39 columns of the facility master sheet, from left to right.
FACILITY_MASTER = DatasetSpec(
    "facility_master",
    (
        Field("facility_code", "bigint"),
        Field("check_mark"),
        Field("retail_data_sheet_name"),
        Field("search_keyword_competitor_map"),
        Field("facility_name"),
        Field("po_level"),
        Field("facility_category"),
        Field("regional_office"),
        Field("branch_office"),
        Field("facility_address_raw"),
        Field("inshop_store_name"),
        Field("satellite"),
        Field("satellite_parent_store"),
        Field("satellite_code"),
        Field("retail_store_1"),
        Field("retail_store_2"),
        Field("retail_store_3"),
        Field("retail_internal_code_1"),
        Field("retail_internal_code_2"),
        Field("retail_internal_code_3"),
        Field("has_ds_or_satellite"),
        Field("has_ds_or_satellite_bool", "boolean"),
        Field("ds_flag"),
        Field("ds_bool", "boolean"),
        Field("st_flag"),
        Field("st_bool", "boolean"),
        Field("retail_flag"),
        Field("retail_bool", "boolean"),
        Field("rival_a_flag"),
        Field("rival_a_bool", "boolean"),
        Field("rival_b_flag"),
        Field("rival_b_bool", "boolean"),
        Field("rival_c_flag"),
        Field("rival_c_bool", "boolean"),
        Field("facility_group"),
        Field("notes"),
        Field("facility_category_2"),
        Field("business_floor_area"),
        Field("tenant_count"),
    ),
    header_row=2,
    key="facility_code",
    required=True,
)

# The size metrics come from the facility master sheets, where they are stored as text such as 33,922㎡.
FACILITY_STATISTICS = DatasetSpec(
    "facility_statistics",
    (
        Field("facility_code", "bigint"),
        Field("facility_name"),
        Field("facility_category"),
        Field("facility_group"),
        Field("size_class", title="facility_category_2"),
        Field("floor_area_sqm", "quantity", "business_floor_area"),
        Field("tenant_count", "bigint"),
    ),
    header_row=2,
    key="facility_code",
    sheet="facility_master",
)

NAME_MAPPINGS = DatasetSpec(
    "name_mappings",
    (Field("original_name"), Field("mapped_name")),
    header_row=2,
    key="original_name",
)

TRAFFIC_TOTALS = DatasetSpec(
    "traffic_totals",
    (
        Field("facility_code", "bigint", "No"),
        Field("facility_name", title="施設名"),
        Field("foot_traffic_total", "bigint", "全日|TTL"),
    ),
    key="facility_code",
)

TRAFFIC_DAILY = DatasetSpec(
    "traffic_daily",
    (
        Field("facility_code", "bigint", "施設コード"),
        Field("facility_name", title="施設名"),
        Field("annual_avg", "double", "年間平均値"),
    ),
    key="facility_name",
    day_kind="bigint",
)

TARGET_CPA = DatasetSpec(
    "target_cpa",
    (Field("facility_name", title="施設名"), Field("cpa", "bigint", "CPA")),
)

FACILITY_LIMITS = DatasetSpec(
    "facility_limits",
    (
        Field("facility_code", "bigint", "施設コード"),
        Field("facility_name", title="施設名"),
        Field("monthly_event_limit", title="月当たりの開催上限"),
        Field("operating_days", title="稼働曜日"),
    ),
)

OFFICE_LIMITS = DatasetSpec(
    "office_limits",
    (
        Field("sheet_row", "bigint", "行"),
        Field("regional_office", title="支社名"),
        Field("daily_event_limit", "bigint", "稼働ライン（日当たり）"),
        Field("operating_days", title="稼働曜日"),
    ),
)

DATE_MASTER = DatasetSpec(
    "date_master",
    (
        Field("calendar_date", "date"),
        Field("year_month"),
        Field("year_no", "bigint"),
        Field("month_no", "bigint"),
        Field("day_no", "bigint"),
        Field("week_number_yearly", "bigint"),
        Field("week_number_monthly", "bigint"),
        Field("weekday_name"),
        Field("weekday_name_and_week_number_monthly"),
        Field("weekday_holiday_weekend"),
        Field("is_offday", "boolean"),
        Field("holiday_name"),
        Field("is_holiday", "boolean"),
        Field("weekday_holiday_with_holiday"),
        Field("date_type"),
        Field("date_flag"),
    ),
    header_row=2,
    key="calendar_date",
)

DATE_FLAGS = DatasetSpec(
    "date_flags",
    (Field("calendar_date", "date"), Field("date_flag")),
    header_row=2,
    key="calendar_date",
    sheet="date_master",
)

EXCLUDED_FACILITIES = DatasetSpec(
    "excluded_facilities",
    (Field("facility_name", title="施設名"),),
    key="facility_name",
)

# The next two tables are usually derived from the sensor counts, but can also be uploaded precomputed.
SEASONAL_INDEX = DatasetSpec(
    "seasonal_index",
    (
        Field("traffic_date", "date"),
        Field("facility_code", "bigint"),
        Field("facility_name"),
        Field("z_score", "double"),
        Field("month_no", "bigint"),
        Field("week_number_monthly", "bigint"),
        Field("date_flag"),
    ),
    key="traffic_date",
)

TRAFFIC_DECILE_TABLE = DatasetSpec(
    "traffic_decile_table",
    (
        Field("facility_code", "bigint"),
        Field("facility_name"),
        *(Field(name, "bigint") for name in AVERAGE_COLUMNS.values()),
        *(Field(name, "int") for name in DECILE_COLUMNS.values()),
    ),
    key="facility_code",
)

# One table per month, named with this prefix plus the month key. Day cells remain strings until they are combined.
MONTH_RESULTS = DatasetSpec(
    "facility_actuals_",
    (
        Field("entry_no", "bigint", "No"),
        Field("event_kind", title="種別"),
        Field("regional_office_name", title="支社名"),
        Field("branch_office_name", title="支店"),
        Field("facility_name", title="施設名"),
        Field("floor_label", title="フロア"),
        Field("space_name", title="スペース名"),
        Field("area_raw", title="面積"),
        Field("helper_company_name", title="ヘルパー会社"),
        Field("staff_count_raw", title="スタッフ数"),
        Field("start_date", "date", "開始日"),
        Field("end_date", "date", "終了日"),
        Field("event_days_raw", title="実施日数"),
    ),
    header_row=4,
    key="facility_name",
    day_kind="string",
)

DATASETS = {
    spec.table: spec
    for spec in (
        FACILITY_MASTER,
        FACILITY_STATISTICS,
        NAME_MAPPINGS,
        TRAFFIC_TOTALS,
        TRAFFIC_DAILY,
        TARGET_CPA,
        FACILITY_LIMITS,
        OFFICE_LIMITS,
        DATE_MASTER,
        DATE_FLAGS,
        EXCLUDED_FACILITIES,
        SEASONAL_INDEX,
        TRAFFIC_DECILE_TABLE,
    )
}
