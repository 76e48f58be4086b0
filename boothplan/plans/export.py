"""Export plans to one folder per office. Spark writes all offices in parallel, regardless of their size."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, map_from_arrays

from boothplan.concurrency import map_concurrently
from boothplan.functions import quoted
from boothplan.functions.text import to_safe_folder_name
from boothplan.operators.joins import cross_join_small
from boothplan.operators.small import broadcast_if_small
from boothplan.plans.inputs import matches_office
from boothplan.plans.month_plan import MonthPlan
from boothplan.plans.priority import rank_facilities
from boothplan.scratch import materialize
from boothplan.sources.files import requires_ascii_paths
from boothplan.sources.store import Store

log = logging.getLogger(__name__)

# The title used in each workbook's file label.
WORKBOOK_TITLES = {"input": "AI入力シート", "output": "AI出力貼付シート"}
OUTPUT_ONLY_TABLES = ("priority",)
WORKBOOKS_TABLE = "plan_workbooks"
WORKBOOK_PARTITION_COLUMNS = ("export_month", "office", "workbook", "table_name")

OFFICE_SHEETS_TABLE = "office_sheets"
OFFICE_SHEET_WIDTH = 7
SKIPPED_TABLE = "skipped_offices"


def _office_partition_column(target: Store) -> Column:
    return to_safe_folder_name(
        "regional_office", requires_ascii_paths(target.spark, target.root)
    ).alias("office")


def report(df: DataFrame, message_template: str, target: Store, table: str) -> None:
    """Write flagged rows to ``table``. If there are any, log ``message_template`` with the row count as a warning."""
    if count := target.replace(table, df).count():
        log.warning(
            "%s. They are listed in %s", message_template % count, target.path(table)
        )


def _report_skipped(offices: DataFrame, reason: str, target: Store, table: str) -> None:
    report(
        offices.select("regional_office").distinct(),
        f"Skipped %d offices that {reason}",
        target,
        table,
    )


def split_by_office(
    sheet: DataFrame, offices: DataFrame, target: Store, width: int = OFFICE_SHEET_WIDTH
) -> DataFrame:
    """Write the first ``width`` columns of a planning sheet, partitioned by office, and read them back.

    Rows with a blank ``regional_office`` are skipped. Offices missing from ``offices`` are also skipped,
    and are recorded in the ``skipped_offices`` table.
    """
    has_office = col("regional_office") != ""
    known_offices = broadcast_if_small(
        offices.filter(has_office).select("regional_office").distinct()
    )
    unmatched_df = sheet.filter(has_office).join(
        known_offices, "regional_office", "left_anti"
    )
    _report_skipped(unmatched_df, "are not listed", target, SKIPPED_TABLE)
    matched_df = sheet.join(known_offices, "regional_office", "left_semi").select(
        *map(quoted, sheet.columns[:width]), _office_partition_column(target)
    )
    return target.replace(OFFICE_SHEETS_TABLE, matched_df, ["office"]).drop("office")


def build_workbook_tables(plan: MonthPlan) -> dict[str, DataFrame]:
    """Build the workbook tables, keyed by name, for the offices that have facilities, targets and dates."""
    profile = materialize(plan.profile, "profile")
    if plan.dates.isEmpty():
        profile = profile.limit(0)
    # An office has daily targets if and only if it has profile rows, since both derive from the same slots.
    offices = broadcast_if_small(profile.select("regional_office").distinct())
    return {
        "priority": rank_facilities(profile),
        "constraints": plan.constraints.join(offices, "regional_office", "left_semi"),
        "facilities": profile,
        "daily_targets": plan.daily_targets.join(
            offices, "regional_office", "left_semi"
        ),
        "dates": cross_join_small(
            profile.select("regional_office").distinct(), plan.dates
        ),
    }


def _file_label(month: str) -> Column:
    titles = map_from_arrays(
        lit(list(WORKBOOK_TITLES)), lit(list(WORKBOOK_TITLES.values()))
    )
    return concat_ws("_", "regional_office", titles[col("workbook")], lit(month))


def read_exported_rows(target: Store, month: str | None = None) -> DataFrame:
    """Read the office and partition columns of every exported row, optionally for a single month."""
    common_schema = ", ".join(
        f"{name} string" for name in ("regional_office", *WORKBOOK_PARTITION_COLUMNS)
    )
    if month is None:
        return target.read_or_empty(WORKBOOKS_TABLE, common_schema)
    return target.read_partitions(
        WORKBOOKS_TABLE, common_schema, "export_month", [month]
    )


def clear_workbooks(partitions: DataFrame, target: Store) -> None:
    """Clear both workbooks for each ``export_month`` and ``office`` in ``partitions``."""
    for partition in partitions.toLocalIterator():
        target.empty_partitions(
            WORKBOOKS_TABLE,
            WORKBOOK_PARTITION_COLUMNS,
            [partition.office],
            partition.export_month,
        )


def write_workbooks(tables: Mapping[str, DataFrame], target: Store) -> None:
    """Write the tables partitioned by ``export_month`` and office, overwriting only the affected partitions."""

    def write_table(name: str) -> None:
        workbooks = ["output"] if name in OUTPUT_ONLY_TABLES else list(WORKBOOK_TITLES)
        output_df = tables[name].select(
            "*",
            _office_partition_column(target),
            explode(lit(workbooks)).alias("workbook"),
            lit(name).alias("table_name"),
        )
        sort_columns = [
            column
            for column in ("facility_code", "calendar_date")
            if column in output_df.columns
        ]
        sorted_df = output_df.hint(
            "rebalance", *WORKBOOK_PARTITION_COLUMNS[:-1]
        ).sortWithinPartitions(*WORKBOOK_PARTITION_COLUMNS, *sort_columns)
        target.replace_partitions(
            WORKBOOKS_TABLE, sorted_df, WORKBOOK_PARTITION_COLUMNS
        )

    map_concurrently(target.spark, write_table, tables)


def _clear_unplanned_workbooks(
    plan: MonthPlan, planned_offices: DataFrame, target: Store
) -> None:
    """Report requested offices that have nothing to plan, and clear their previously exported workbooks."""
    month = plan.settings.month.key

    def filter_unplanned(df: DataFrame) -> DataFrame:
        return df.filter(matches_office(plan.settings.office)).join(
            planned_offices, "regional_office", "left_anti"
        )

    _report_skipped(
        filter_unplanned(plan.chain.facilities),
        "have nothing to plan",
        target,
        f"{SKIPPED_TABLE}_{month}",
    )
    existing_partitions = (
        read_exported_rows(target, month)
        .select("export_month", "regional_office", "office")
        .distinct()
    )
    clear_workbooks(filter_unplanned(existing_partitions), target)


def export_workbooks(plan: MonthPlan, target: Store) -> DataFrame:
    """Write each office's input and output workbook, and return the row count of each written table.

    A workbook is the folder ``export_month=…/office=…/workbook=…`` with one subfolder per table. A previous
    export of the same month and office is overwritten; all others are preserved. An office with nothing to plan has
    its workbooks cleared and is recorded in the ``skipped_offices_<month>`` table.
    """
    month = plan.settings.month.key
    tables = build_workbook_tables(plan)
    planned_offices = broadcast_if_small(
        tables["facilities"].select("regional_office").distinct()
    )
    _clear_unplanned_workbooks(plan, planned_offices, target)
    write_workbooks(
        {
            name: df.withColumn("export_month", lit(month))
            for name, df in tables.items()
        },
        target,
    )
    return (
        read_exported_rows(target, month)
        .groupBy("regional_office", "workbook", "table_name")
        .agg(_file_label(month).alias("file_label"), F.count("*").alias("row_count"))
        .join(planned_offices, "regional_office", "left_semi")
    )
