"""Load results into one wide raw table per month, and combine those tables into one long-format table."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_sort,
    col,
    collect_set,
    elt,
    flatten,
    lit,
    transform,
    when,
)

from boothplan.concurrency import map_concurrently
from boothplan.errors import InvalidInputError, MissingInputError
from boothplan.functions import quoted
from boothplan.functions.dates import parse_date
from boothplan.operators.joins import join_group_aggregates
from boothplan.operators.reshape import DayColumns, day_column_names, union_all
from boothplan.operators.small import (
    broadcast_if_small,
    collect_small,
    create_small_dataframe,
)
from boothplan.scratch import materialize
from boothplan.sources import stored_results
from boothplan.sources.loading import (
    LoadedTable,
    apply_spec,
    log_loaded_table,
    load_raw_table,
)
from boothplan.sources.result_sheets import (
    UPLOAD_KEYS,
    cleanse_cells,
    get_latest_month_uploads,
    filter_month_sheets,
)
from boothplan.sources.schemas import BOOTH_COLUMNS, DAY_CELL_COLUMNS, RESULT_COLUMNS
from boothplan.sources.specs import MONTH_RESULTS
from boothplan.sources.store import Store
from boothplan.sources.text_sheets import load_text_sheet

_LAYOUT_KEYS = (*UPLOAD_KEYS, "day_headers")


def parse_month_key(table_name: str) -> str:
    """Extract the ``YYYYMM`` suffix from a month table's name."""
    return table_name.removeprefix(MONTH_RESULTS.table)


def _get_latest_layouts(sheets: DataFrame) -> DataFrame:
    """Return the distinct header rows of each month's latest upload, with the derived ``day_names``."""
    return (
        get_latest_month_uploads(sheets, "day_headers")
        .withColumn(
            "dates",
            transform(F.slice("day_headers", 1, len(DAY_CELL_COLUMNS)), parse_date),
        )
        .select(
            *_LAYOUT_KEYS,
            "month_key",
            day_column_names(col("dates")).alias("day_names"),
        )
    )


def _get_latest_rows(sheets: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the typed rows that match a layout, with ``cells`` aligned to their month's ``month_days``."""
    positions = transform(
        "month_days", lambda name: array_position("day_names", name).cast("int")
    )
    position_lookup = broadcast_if_small(
        layouts.select(*_LAYOUT_KEYS, "month_key", positions.alias("positions"))
    )
    cells = transform(
        "positions",
        lambda position: when(position > 0, elt(position, *DAY_CELL_COLUMNS)),
    )
    joined_df = join_group_aggregates(sheets, position_lookup, _LAYOUT_KEYS, "inner")
    renamed_df = joined_df.withColumnsRenamed(
        {"start_text": "start_date", "end_text": "end_date"}
    )
    field_names = (field.name for field in MONTH_RESULTS.fields)
    return apply_spec(renamed_df, MONTH_RESULTS).select(
        "month_key", "row_id", *field_names, cells.alias("cells")
    )


def load_month_tables(sheets: DataFrame, target: Store) -> list[LoadedTable]:
    """Overwrite each uploaded month's table with its latest upload. Day cells remain raw strings.

    The sheets are parsed once and staged partitioned by month, so each month's load reads only its own partition.
    """
    all_day_names = flatten(
        collect_set("day_names").over(Window.partitionBy("month_key"))
    )
    month_days = array_sort(array_compact(array_distinct(all_day_names)))
    layouts = materialize(
        _get_latest_layouts(sheets).withColumn("month_days", month_days),
        "sheet-layouts",
    )
    months = sorted(
        collect_small(
            layouts.select("month_key", "month_days").distinct(), "uploaded months"
        )
    )
    if not months:
        raise MissingInputError(
            "No uploaded sheet is named after a month, such as 202605 or 2026.05."
        )
    scratch = Store.for_output(target.spark, None, "current-rows")
    staged_df = scratch.replace(
        "by_month", _get_latest_rows(sheets, layouts), ["month_key"]
    )

    def load_month(month: Row) -> LoadedTable:
        day_exprs = (
            f"cells[{i}] AS {quoted(name)}" for i, name in enumerate(month.month_days)
        )
        df = staged_df.filter(col("month_key") == month.month_key).selectExpr(
            "* EXCEPT (month_key, cells)", *day_exprs
        )
        return load_raw_table(target, MONTH_RESULTS.table + month.month_key, df)

    return map_concurrently(target.spark, load_month, months)


def load_month_file(path: str, sheet_name: str, target: Store) -> LoadedTable:
    """Overwrite one month's table with a result sheet exported as CSV."""
    month = filter_month_sheets(
        create_small_dataframe(target.spark, [(sheet_name,)], "sheet_name string")
    ).first()
    if month is None:
        raise InvalidInputError(
            f"'{sheet_name}' does not name a month, such as 202605 or 2026.05."
        )
    return load_text_sheet(
        path,
        replace(MONTH_RESULTS, table=MONTH_RESULTS.table + month.month_key),
        target,
    )


def _unpivot_month_table(wide_df: DataFrame, month: str) -> DataFrame:
    id_columns = [*BOOTH_COLUMNS, "start_date", "end_date"]
    cells = DayColumns.of(wide_df, "string").unpivot(
        wide_df, id_columns, "event_date", "cell"
    )
    return cells.withColumn("source_sheet_name", lit(month))


def _check_no_orphaned_results(store: Store, months: list[str]) -> None:
    if not store.exists(stored_results.TABLE):
        return
    sheet_names = store.read(stored_results.TABLE).select("source_sheet_name")
    if orphan := sheet_names.filter(~col("source_sheet_name").isin(months)).first():
        raise InvalidInputError(
            f"{store.path(stored_results.TABLE)} holds results of '{orphan[0]}', which has no month table. "
            "Merge the uploads into it instead, or allow other months to be dropped."
        )


def combine_month_tables(store: Store, drop_other_months: bool = False) -> LoadedTable:
    """Overwrite the long-format results table with the cleansed cells of all month tables in ``store``.

    The month tables are only read, so a failure leaves them intact. Raises if any stored results have no month
    table and would be lost, unless ``drop_other_months`` is set.
    """
    tables = store.names(MONTH_RESULTS.table + "[0-9]" * 6)
    if not tables:
        raise MissingInputError(
            f"{store.root} holds no table named {MONTH_RESULTS.table}YYYYMM."
        )
    if incomplete_tables := [table for table in tables if not store.is_complete(table)]:
        raise InvalidInputError(
            f"The load of {', '.join(incomplete_tables)} did not finish. Load it again."
        )
    if not drop_other_months:
        _check_no_orphaned_results(store, [parse_month_key(table) for table in tables])
    cells = union_all(
        _unpivot_month_table(store.read(table), parse_month_key(table))
        for table in tables
    )
    combined_df = stored_results.StoredResults(store).replace(
        cleanse_cells(cells).select(*RESULT_COLUMNS)
    )
    return log_loaded_table(store, stored_results.TABLE, combined_df)
