"""Unpivot uploaded result sheets, which have one cell per event day, into long-format result rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    expr,
    get,
    inline_outer,
    isnotnull,
    struct,
    transform,
    when,
)

from boothplan.functions.cells import (
    parse_cell_value,
    is_valid_cell,
    is_valid_cell_strict,
    parse_cell_value_strict,
)
from boothplan.functions.dates import is_month_sheet, month_key, parse_date
from boothplan.functions.text import is_blank
from boothplan.operators.small import broadcast_if_small, small_copy
from boothplan.sources.schemas import DAY_CELL_COLUMNS, RESULT_COLUMNS

UPLOAD_KEYS = ("sheet_name", "uploaded_at")


def filter_month_sheets(sheets: DataFrame) -> DataFrame:
    """The rows of all sheets that are named after a month, with their ``month_key``."""
    return sheets.filter(is_month_sheet("sheet_name")).withColumn(
        "month_key", month_key("sheet_name")
    )


def get_latest_uploads(sheets: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest ``uploaded_at``, grouped by ``sheet_name`` and the ``extra_keys`` columns."""
    return sheets.groupBy("sheet_name", *extra_keys).agg(
        F.max("uploaded_at").alias("uploaded_at")
    )


def get_latest_month_uploads(sheets: DataFrame, *extra_keys: str) -> DataFrame:
    """Filter :func:`get_latest_uploads` to each month's latest upload, and add its ``month_key``."""
    max_uploaded_at = F.max("uploaded_at").over(Window.partitionBy("month_key"))
    month_uploads = filter_month_sheets(get_latest_uploads(sheets, *extra_keys))
    return (
        month_uploads.withColumn("latest", max_uploaded_at)
        .filter("uploaded_at = latest")
        .drop("latest")
    )


def filter_rows_by_uploads(sheets: DataFrame, uploads: DataFrame) -> DataFrame:
    """Inner-join the sheet rows to ``uploads`` on the upload keys.

    If ``uploads`` is small, its sheet names are also pushed down to the scan to skip the files of other sheets.
    """
    if (small_uploads := small_copy(uploads)) is not None:
        sheets = sheets.filter(
            col("sheet_name").isin(
                {upload.sheet_name for upload in small_uploads.collect()}
            )
        )
    return sheets.join(broadcast_if_small(uploads), list(UPLOAD_KEYS))


def get_latest_month_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows of each month's latest upload, with their ``month_key``."""
    return filter_rows_by_uploads(sheets, get_latest_month_uploads(sheets))


def explode_day_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-null day ``cell``, with its ``day_position`` and the ``event_date`` from its header."""

    def build_cell_struct(cell: Column, position: Column) -> Column:
        event_date = parse_date(get("day_headers", position))
        cell_struct = struct(
            position.alias("day_position"),
            cell.alias("cell"),
            event_date.alias("event_date"),
        )
        return when(cell.isNotNull(), cell_struct)

    cells = expr(f"array({', '.join(DAY_CELL_COLUMNS)})")
    # About 90% of cells are null. Dropping them before the explode avoids processing the other columns for each one.
    non_null_cells = array_compact(transform(cells, build_cell_struct))
    date_columns = {
        "start_date": parse_date("start_text"),
        "end_date": parse_date("end_text"),
    }
    nested_df = df.withColumns({**date_columns, "filled": non_null_cells})
    return nested_df.select("*", inline_outer("filled")).filter(isnotnull("cell"))


def cleanse_cells(cells: DataFrame) -> DataFrame:
    """Keep the cells that have an event date and a valid result or status, and parse their ``actual_value``."""
    valid_df = cells.filter(isnotnull("event_date") & is_valid_cell("cell"))
    return valid_df.withColumn("actual_value", parse_cell_value("cell"))


def unpivot_results(month_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot month sheet rows into result rows, appending the ``keep`` columns. Duplicates are preserved."""
    cells = cleanse_cells(
        explode_day_cells(month_rows.filter(~is_blank("facility_name")))
    )
    return cells.withColumn("source_sheet_name", col("month_key")).select(
        *RESULT_COLUMNS, *keep
    )


def typed_results(sheets: DataFrame) -> DataFrame:
    """Unpivot each sheet's latest upload into result rows, using strict parsing that rejects numbers stored as text."""
    latest_df = filter_rows_by_uploads(sheets, get_latest_uploads(sheets)).filter(
        col("facility_name") != ""
    )
    stored_as_number = array_contains("number_days", col("day_position") + 1)
    return (
        explode_day_cells(latest_df)
        .filter(
            isnotnull("event_date") & is_valid_cell_strict("cell", stored_as_number)
        )
        .withColumn("actual_value", parse_cell_value_strict("cell", stored_as_number))
        .withColumnRenamed("sheet_name", "source_sheet_name")
        .select(*RESULT_COLUMNS)
    )
