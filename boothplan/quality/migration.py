"""Validate migrated tables against their source, allowing for different physical types and column name spellings."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boothplan.concurrency import map_concurrently
from boothplan.errors import MissingInputError
from boothplan.operators.digests import DigestTree, compare_by_digests
from boothplan.operators.logical_types import (
    TEXT,
    as_text,
    in_common_form,
    logical_type,
)
from boothplan.operators.small import create_small_dataframe
from boothplan.quality.reconcile import TablePair, compared_columns, log_verdict
from boothplan.sources.schemas import LOAD_TIME
from boothplan.sources.store import Store

log = logging.getLogger(__name__)

REPORT_SCHEMA = """table_name string, column_name string, logical_type string, left_rows bigint, right_rows bigint,
    matched bigint, left_only bigint, right_only bigint, is_equal boolean,
    left_fingerprint string, right_fingerprint string"""
DEFAULT_EXCLUDED_COLUMNS = {LOAD_TIME: "a copy has its own load time"}


def _count_unmatched_values(row_counts_df: DataFrame) -> dict[int, int]:
    """Count the unmatched left-side values per column index, given each distinct row's count on both sides.

    Matching rows cancel out in every column, so only rows with different counts are exploded.
    """
    fields = row_counts_df.drop("left_count", "right_count").schema
    string_exprs = ", ".join(
        as_text(field.name, field.dataType, TEXT) for field in fields
    )
    return dict(
        row_counts_df.filter("left_count != right_count")
        .selectExpr(
            f"posexplode(array({string_exprs})) AS (place, value)",
            "left_count - right_count AS surplus",
        )
        .groupBy("place", "value")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus > 0")
        .groupBy("place")
        .agg(F.sum("surplus"))
        .collect()
    )


def _verify_table(
    pair: TablePair, source_df: DataFrame, target_df: DataFrame, tree: DigestTree
) -> list[dict]:
    """Return the row-level comparison result, followed by one result per column."""
    left_df, right_df = in_common_form(
        compared_columns(pair, source_df, target_df), target_df
    )
    comparison = compare_by_digests(left_df, right_df, tree=tree).stored()
    summary = comparison.summary().first().asDict() | {"table_name": pair.table}
    unmatched_counts = (
        {} if summary["is_equal"] else _count_unmatched_values(comparison.tallies)
    )

    def build_column_result(index: int, name: str) -> dict:
        table_stats = {
            key: summary[key] for key in ("table_name", "left_rows", "right_rows")
        }
        matched = summary["left_rows"] - unmatched_counts.get(index, 0)
        mismatches = {
            "left_only": summary["left_rows"] - matched,
            "right_only": summary["right_rows"] - matched,
        }
        column_info = {
            "column_name": name,
            "logical_type": logical_type(source_df.schema[name].dataType),
        }
        return (
            table_stats
            | column_info
            | mismatches
            | {"matched": matched, "is_equal": not any(mismatches.values())}
        )

    column_results = [
        build_column_result(*column) for column in enumerate(left_df.columns)
    ]
    log.info(
        "%s: %s and %s",
        pair.table,
        summary["left_fingerprint"],
        summary["right_fingerprint"],
    )
    if not summary["is_equal"]:
        names = ", ".join(
            result["column_name"] for result in column_results if not result["is_equal"]
        )
        log.warning(
            "%s differs in %s",
            pair.table,
            names or "no column by itself, only in how values are combined",
        )
    return [summary, *column_results]


def verify_tables(
    spark: SparkSession,
    df_pairs: Mapping[str, tuple[DataFrame, DataFrame]],
    excluded_columns: Mapping[str, str] = DEFAULT_EXCLUDED_COLUMNS,
    tree: DigestTree = DigestTree(),
) -> DataFrame:
    """Compare each source table with its copy as multisets, both at row level and per shared column.

    The source schema defines the columns and their logical types; ``excluded_columns`` maps each column to skip to
    the reason. The row-level result has a null ``column_name`` and includes both fingerprints, which match if and
    only if the rows do. Missing columns, mismatched columns and the overall result are logged.
    """

    def verify(table: str) -> list[dict]:
        return _verify_table(
            TablePair(table, "copy", excluded_columns), *df_pairs[table], tree
        )

    results = map_concurrently(spark, verify, df_pairs)
    columns = StructType.fromDDL(REPORT_SCHEMA).names
    log_verdict([summary for summary, *_ in results])
    return create_small_dataframe(
        spark,
        (map(row.get, columns) for table_rows in results for row in table_rows),
        REPORT_SCHEMA,
    )


def verify_copy(
    source: Store,
    target: Store,
    tables: Sequence[str] = (),
    excluded_columns: Iterable[str] = (),
) -> DataFrame:
    """Run :func:`verify_tables` on ``tables`` (default: all) in two stores, matching table names case-insensitively."""
    tables, target_names = tables or source.names("*"), {
        name.casefold(): name for name in target.names("*")
    }
    if not tables:
        raise MissingInputError(f"{source.root} holds no tables.")
    if missing := [table for table in tables if table.casefold() not in target_names]:
        raise MissingInputError(f"{target.root} has no copy of {', '.join(missing)}.")
    df_pairs = {
        name: (
            source.read_as_stored(name),
            target.read_as_stored(target_names[name.casefold()]),
        )
        for name in tables
    }
    return verify_tables(
        source.spark,
        df_pairs,
        DEFAULT_EXCLUDED_COLUMNS
        | dict.fromkeys(excluded_columns, "that was asked for"),
    )
