"""Load master data uploaded as cell grids across multiple sheets, each with its own column order."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
)

from boothplan.errors import MissingInputError
from boothplan.functions.text import trim_unicode
from boothplan.operators.joins import join_salted
from boothplan.sources.loading import LoadedTable, apply_spec, load_raw_table
from boothplan.sources.specs import DatasetSpec
from boothplan.sources.store import Store

log = logging.getLogger(__name__)


def sheet_layouts(sheets_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the 1-based header ``positions`` of the spec's fields for each ``sheet_id``, with 0 for missing fields."""
    headers_df = sheets_df.filter(
        (col("sheet_name") == spec.sheet_name) & (col("row_no") == spec.header_row)
    )
    expected_headers = lit([field.header for field in spec.fields])
    return headers_df.select(
        "sheet_id", transform("cells", trim_unicode).alias("headers")
    ).select(
        "sheet_id",
        transform(
            expected_headers, lambda header: array_position("headers", header)
        ).alias("positions"),
    )


def get_data_rows(sheets_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the rows below the header in the spec's sheets."""
    return sheets_df.filter(
        (col("sheet_name") == spec.sheet_name) & (col("row_no") > spec.header_row)
    )


def apply_layouts(
    rows_df: DataFrame, layouts_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Extract named, typed columns from the cells of each data row whose sheet has a layout.

    Layouts are attached with a salted join rather than a window, so a very long sheet is split across partitions.
    """
    field_exprs = (
        f"get(cells, int(positions[{i}]) - 1) AS {field.name}"
        for i, field in enumerate(spec.fields)
    )
    joined_df = join_salted(
        rows_df, layouts_df, "sheet_id", "inner", spread_by=["row_no"]
    )
    raw_df = joined_df.selectExpr("sheet_id", "row_no", "uploaded_at", *field_exprs)
    return apply_spec(raw_df, spec)


def read_master(sheets_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the typed rows of a master table, each with its source ``sheet_id`` and ``row_no``."""
    return apply_layouts(
        get_data_rows(sheets_df, spec), sheet_layouts(sheets_df, spec), spec
    ).drop("uploaded_at")


def deduplicate_by_facility_code(
    master_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each non-null ``facility_code`` of :func:`read_master`: its ``row_count`` and its first row's columns."""
    first_row = min_by(struct(*columns), struct("sheet_id", "row_no"))
    return (
        master_df.filter(isnotnull("facility_code"))
        .groupBy("facility_code")
        .agg(count("*").alias("row_count"), first_row.alias("first"))
        .select("facility_code", "row_count", "first.*")
    )


def has_sheet(sheets_df: DataFrame, spec: DatasetSpec) -> bool:
    """Return whether any sheet was uploaded for ``spec``."""
    return not sheets_df.filter(col("sheet_name") == spec.sheet_name).isEmpty()


def check_sheet_exists(sheets_df: DataFrame, spec: DatasetSpec) -> bool:
    """Like :func:`has_sheet`, but raise if a required sheet is missing and log a warning for an optional one."""
    if has_sheet(sheets_df, spec):
        return True
    message = f"No sheet named '{spec.sheet_name}' was uploaded."
    if spec.required:
        raise MissingInputError(message)
    log.warning(message)
    return False


def load_master(sheets_df: DataFrame, spec: DatasetSpec, target: Store) -> LoadedTable:
    """Overwrite a master's raw table. If its sheet is missing, keep any existing table, and raise if it is required."""
    if not check_sheet_exists(sheets_df, spec) and target.is_complete(spec.table):
        existing_df = target.read_as_stored(spec.table)
        return LoadedTable(spec.table, existing_df, existing_df.count())
    return load_raw_table(target, spec.table, read_master(sheets_df, spec))
