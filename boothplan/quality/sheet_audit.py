"""Audit reports on uploaded result sheets and how the load processes them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    posexplode_outer,
    when,
)

from boothplan.functions.cells import classify_cell
from boothplan.functions.dates import infer_month_key, is_month_sheet, parse_date
from boothplan.functions.text import is_blank
from boothplan.sources.result_sheets import get_latest_month_rows, explode_day_cells


def catalog(sheets_df: DataFrame) -> DataFrame:
    """Return one row per upload with its row count, month, date columns and whether it is the one that gets loaded."""
    upload_keys = ("sheet_name", "uploaded_at")
    header_counts_df = sheets_df.groupBy(*upload_keys, "day_headers").agg(
        count("*").alias("rows")
    )
    headers_df = header_counts_df.select(
        *upload_keys,
        "rows",
        posexplode_outer("day_headers").alias("position", "header"),
    )
    uploads_df = (
        headers_df.withColumn("day", parse_date("header"))
        .groupBy(*upload_keys)
        .agg(
            expr("sum(rows) FILTER (WHERE coalesce(position, 0) = 0)").alias(
                "row_count"
            ),
            infer_month_key("sheet_name").alias("month_key"),
            is_month_sheet("sheet_name").alias("is_month_sheet"),
            count_distinct("day").cast("int").alias("date_columns"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    latest_uploaded_at = F.max("uploaded_at").over(
        Window.partitionBy("month_key", "is_month_sheet")
    )
    is_current = col("is_month_sheet") & (col("uploaded_at") == latest_uploaded_at)
    return uploads_df.select(
        *upload_keys,
        "row_count",
        "month_key",
        "is_month_sheet",
        is_current.alias("is_current"),
        "date_columns",
        "first_date",
        "last_date",
    )


def count_cell_outcomes(sheets_df: DataFrame) -> DataFrame:
    """Count the non-empty cells of each month's latest upload by cleansing outcome."""
    outcome = (
        when(is_blank("facility_name"), "blank_facility")
        .when(isnull("event_date"), "no_date_header")
        .otherwise(classify_cell("cell"))
    )
    return (
        explode_day_cells(get_latest_month_rows(sheets_df))
        .groupBy("month_key", outcome.alias("outcome"))
        .agg(
            count("*").alias("cell_count"),
            count_distinct("cell").alias("distinct_texts"),
        )
    )
