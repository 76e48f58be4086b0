"""Read sheets exported as CSV, from either one file or a directory of files with the same header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    col,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from boothplan.errors import InvalidInputError, MissingInputError
from boothplan.functions import quoted
from boothplan.functions.dates import parse_date
from boothplan.functions.text import UNICODE_WHITE_SPACE
from boothplan.operators.reshape import DayColumns, day_column_names, union_all
from boothplan.operators.small import create_small_dataframe
from boothplan.sources.file_heads import (
    CsvHeader,
    group_files_by_header,
    row_number_in_file,
)
from boothplan.sources.files import literal_pattern
from boothplan.sources.loading import LoadedTable, apply_spec, load_raw_table
from boothplan.sources.specs import PARSERS, DatasetSpec
from boothplan.sources.store import Store

# Spreadsheet-style CSV: quotes are escaped by doubling, whitespace is preserved, and quoted cells may span lines.
CSV_DIALECT = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _read_data_rows(
    spark: SparkSession, paths: list[str], csv_header: CsvHeader
) -> DataFrame:
    """Read the data rows of files that share a header as ``cells`` arrays. Spark's reader already skips empty lines."""
    column_names = [f"cell_{position}" for position in range(len(csv_header.header))]
    reader = spark.read.options(**CSV_DIALECT).schema(
        ", ".join(f"{name} string" for name in column_names)
    )
    df = reader.csv(
        list(map(literal_pattern, paths)),
        header=csv_header.rows == 1,
        lineSep=csv_header.line_end,
    )
    df = df.selectExpr(
        f"array({', '.join(column_names)}) AS cells", "_metadata.file_path AS file"
    )
    if csv_header.rows > 1:
        df = df.withColumn("row_no", row_number_in_file(col("file"))).filter(
            col("row_no") > csv_header.rows
        )
    return df.select("cells")


def _read_header_and_rows(
    spark: SparkSession, path: str, header_row: int
) -> tuple[list[str], DataFrame]:
    """Return the trimmed headers, and the data rows as a single ``cells`` array column."""
    paths_by_header = group_files_by_header(spark, path, header_row)
    headers = {csv_header.header for csv_header in paths_by_header}
    if not any(headers):
        raise MissingInputError(f"{path} has no header in line {header_row}.")
    if len(headers) > 1:
        raise InvalidInputError(
            f"The files in {path} have different headers in line {header_row}."
        )
    df = union_all(
        _read_data_rows(spark, paths, csv_header)
        for csv_header, paths in paths_by_header.items()
    )
    return [header.strip(UNICODE_WHITE_SPACE) for header in headers.pop()], df


def _get_date_column_positions(
    spark: SparkSession, headers: list[str]
) -> dict[str, int]:
    """Map the ISO date of each date header to its column position."""
    dates = create_small_dataframe(spark, [(headers,)], "headers array<string>").select(
        transform("headers", parse_date).alias("dates")
    )
    column_names = dates.select(day_column_names(col("dates"))).first()[0]
    return {name: position for position, name in enumerate(column_names) if name}


def read_text_sheet(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """Read the spec's typed fields and, for a wide sheet, one column per date header, named by its ISO date.

    All cells are read as strings; types come from the spec and are never inferred. For duplicate headers the first
    is used, and a field with no matching header is null. Title rows above the header may contain quotes and line
    breaks. Each file is read by a single task with no shuffle, so split large sheets into multiple files.
    """
    headers, raw_df = _read_header_and_rows(spark, path, spec.header_row)
    positions = {
        field.name: headers.index(field.header)
        for field in spec.fields
        if field.header in headers
    }
    field_exprs = (
        f"get(cells, {positions.get(field.name, -1)}) AS {field.name}"
        for field in spec.fields
    )
    typed_df = apply_spec(raw_df.selectExpr(*field_exprs, "cells"), spec)
    if spec.day_kind is None:
        return typed_df.drop("cells")
    day_exprs = (
        f"cells[{position}] AS {quoted(name)}"
        for name, position in _get_date_column_positions(spark, headers).items()
    )
    parsed_df = typed_df.withColumn("cells", transform("cells", PARSERS[spec.day_kind]))
    return parsed_df.selectExpr("* EXCEPT (cells)", *day_exprs)


def load_text_sheet(path: str, spec: DatasetSpec, target: Store) -> LoadedTable:
    """Overwrite the spec's raw table with the sheet at ``path``."""
    return load_raw_table(target, spec.table, read_text_sheet(target.spark, path, spec))


def summarize_day_cells(wide_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return each traffic row's fields with the count, sum, and first and last date of its non-null day cells."""
    day_columns = DayColumns.of(wide_df, "bigint")
    counts_df = wide_df.select(
        *(field.name for field in spec.fields), day_columns.cells().alias("counts")
    )
    non_null_positions = array_compact(
        transform("counts", lambda count, i: when(count.isNotNull(), i))
    )
    total = aggregate(
        "counts", lit(0).cast("bigint"), lambda acc, count: acc + zeroifnull(count)
    )
    return counts_df.withColumn("filled", non_null_positions).select(
        *(field.name for field in spec.fields),
        size("filled").alias("filled_days"),
        when(size("filled") > 0, total).alias("traffic_sum"),
        day_columns.date_at(array_min("filled")).alias("first_date"),
        day_columns.date_at(array_max("filled")).alias("last_date"),
    )
