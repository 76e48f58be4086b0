"""Upload jobs that read from a directory of tables.

Each job writes under ``target``, which defaults to a new subdirectory of the shared checkpoint directory,
and returns its output as read back from storage.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, lit, size

from boothplan.operators.reshape import DayColumns, union_all
from boothplan.operators.small import create_small_dataframe
from boothplan.sources import specs
from boothplan.sources.loading import LoadedTable, load_raw_table
from boothplan.sources.master_sheets import check_sheet_exists, read_master
from boothplan.sources.month_tables import (
    combine_month_tables,
    load_month_tables,
    parse_month_key,
)
from boothplan.sources.result_sheets import typed_results
from boothplan.sources.schemas import LOAD_TIME
from boothplan.sources.store import Store
from boothplan.sources.stored_results import StoredResults


def _summarize_month_rows(month: LoadedTable) -> DataFrame:
    filled_days = size(array_compact(DayColumns.of(month.rows, "string").cells()))
    return month.rows.select(
        "row_id",
        lit(parse_month_key(month.name)).alias("month_key"),
        "entry_no",
        "facility_name",
        "start_date",
        "end_date",
        filled_days.alias("filled_days"),
    )


def upload_month_sheets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each month's latest result sheet into a wide table, and return a summary of each loaded row."""
    sheets = Store(spark, source).read("result_sheets")
    month_tables = load_month_tables(
        sheets, Store.for_output(spark, target, "month-tables")
    )
    return union_all(map(_summarize_month_rows, month_tables))


def combine_monthly_actuals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the month tables, then rebuild the cleansed, long-format results table from all of them."""
    store = Store.for_output(spark, target, "month-tables")
    load_month_tables(Store(spark, source).read("result_sheets"), store)
    return combine_month_tables(store).rows


def merge_month_uploads(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the uploaded months into the stored results, leaving the other months unchanged."""
    source_store = Store(spark, source)
    results = StoredResults(Store.for_output(spark, target, "results"))
    results.create_if_missing(source_store)
    results.merge(source_store.read("result_sheets"))
    return results.read()


def normalize_typed_sheets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Unpivot every result sheet, accepting only status keywords and cells that were stored as numbers."""
    results = typed_results(Store(spark, source).read("result_sheets"))
    return Store.for_output(spark, target, "typed-results").replace(
        "typed_results", results
    )


def _upload_master(
    spark: SparkSession, source: str, target: str | None, spec: specs.DatasetSpec
) -> DataFrame:
    """Load a master table and return its rows. If its sheet is missing, write nothing and return no rows."""
    sheets = Store(spark, source).read("master_sheets")
    master_df = read_master(sheets, spec)
    if not check_sheet_exists(sheets, spec):
        return master_df
    return load_raw_table(
        Store.for_output(spark, target, "masters"), spec.table, master_df
    ).rows.drop(LOAD_TIME)


def upload_facility_master(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all 39 columns of the facility master from its sheets."""
    return _upload_master(spark, source, target, specs.FACILITY_MASTER)


def upload_facility_statistics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each facility's category, floor area and tenant count, parsing the last two as numbers."""
    return _upload_master(spark, source, target, specs.FACILITY_STATISTICS)


def upload_name_mappings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the lookup table that maps name variants in the results to canonical facility names."""
    return _upload_master(spark, source, target, specs.NAME_MAPPINGS)


def upload_traffic_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the annual foot traffic totals."""
    return _upload_master(spark, source, target, specs.TRAFFIC_TOTALS)


def upload_target_cpa(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each facility's historical cost per acquisition (CPA)."""
    return _upload_master(spark, source, target, specs.TARGET_CPA)


def upload_facility_limits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each facility's monthly event limit and operating days."""
    return _upload_master(spark, source, target, specs.FACILITY_LIMITS)
