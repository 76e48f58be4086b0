"""Staging layer: raw tables with facility names cleaned and the load timestamp dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from boothplan.functions.text import normalize_middle_dots
from boothplan.sources.master_sheets import deduplicate_by_facility_code
from boothplan.sources.schemas import FACILITY_COLUMNS, LOAD_TIME
from boothplan.sources.store import Store
from boothplan.sources.versions import VersionedTable

# Facility name cleanup per table. Name mappings are left as is because they intentionally list spelling variants.
NAME_RULES = {
    "facility_actuals": trim,
    "facility_master": trim,
    "excluded_facilities": trim,
    "target_cpa": lambda name: normalize_middle_dots(trim(name)),
}
PUBLISHED_TABLES = (*NAME_RULES, "name_mappings", "date_master", "office_limits")
VIEW_PREFIX = "stg_"
PERIODS_TABLE = "benchmark_periods"
DATE_FLAGS_TABLE = "date_flags"


def stage_table(table: str, raw_df: DataFrame) -> DataFrame:
    """Drop the load timestamp and apply the table's name cleanup rule, if any. No rows are filtered out."""
    staged_df = raw_df.drop(LOAD_TIME)
    clean_name = NAME_RULES.get(table)
    return (
        staged_df.withColumn("facility_name", clean_name("facility_name"))
        if clean_name
        else staged_df
    )


def _read_facilities(source: Store) -> DataFrame:
    """Read the facility master. Sheet loads may have duplicate or missing codes, so keep the first row per code."""
    master_df = source.read_as_stored("facility_master")
    deduplicated_df = (
        deduplicate_by_facility_code(master_df, FACILITY_COLUMNS[1:])
        if "sheet_id" in master_df.columns
        else master_df
    )
    return deduplicated_df.select(*FACILITY_COLUMNS)


def _read_periods(source: Store) -> DataFrame:
    """Read the benchmark periods from the versioned table if they have been edited, otherwise from the raw table."""
    versioned_table = VersionedTable(source, PERIODS_TABLE)
    return (
        source.read(PERIODS_TABLE)
        if versioned_table.version() is None
        else versioned_table.read()
    )


def _read_date_flags(source: Store) -> DataFrame:
    """Read date flags for the traffic models, preferring the dedicated table, which extends beyond the calendar."""
    return source.read(
        DATE_FLAGS_TABLE if source.exists(DATE_FLAGS_TABLE) else "date_master"
    ).select("calendar_date", "date_flag")


_READERS: dict[str, Callable[[Store], DataFrame]] = {
    "facility_master": _read_facilities,
    PERIODS_TABLE: _read_periods,
    DATE_FLAGS_TABLE: _read_date_flags,
}


def read_staged(source: Store, table: str) -> DataFrame:
    """Read and stage a table for use by downstream models."""
    return stage_table(
        table, _READERS[table](source) if table in _READERS else source.read(table)
    )


def raw_modified_ms(source: Store, table: str) -> int:
    """Return the last modification time, in milliseconds, of the table that :func:`read_staged` reads."""
    if table == DATE_FLAGS_TABLE and not source.exists(DATE_FLAGS_TABLE):
        table = "date_master"
    return max(source.modified_ms(table), VersionedTable(source, table).modified_ms())


def publish_staging(source: Store, target: Store | None = None) -> dict[str, DataFrame]:
    """Publish each staged table as the temporary view ``stg_<table>``.

    Views do not copy data. Pass ``target`` to also persist the tables for consumers outside this session.
    """
    published = {}
    for table in PUBLISHED_TABLES:
        staged_df = stage_table(table, source.read_as_stored(table))
        published[table] = (
            target.replace(VIEW_PREFIX + table, staged_df) if target else staged_df
        )
        published[table].createOrReplaceTempView(VIEW_PREFIX + table)
    return published
