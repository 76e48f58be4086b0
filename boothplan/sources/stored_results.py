"""The long-format results table, partitioned by month so that an upload overwrites only its own partition."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from boothplan.errors import InvalidInputError
from boothplan.functions.text import full_match
from boothplan.session import with_settings
from boothplan.sources import files
from boothplan.sources.result_sheets import (
    get_latest_month_rows,
    unpivot_results,
    filter_month_sheets,
)
from boothplan.sources.schemas import RAW_SCHEMAS, RESULT_COLUMNS
from boothplan.sources.store import Store

log = logging.getLogger(__name__)

TABLE = "facility_actuals"
PARTITION = "month_key"
SCHEMA = f"{RAW_SCHEMAS[TABLE]}, {PARTITION} string"
_MAX_OPEN_WRITERS = 36
# Results compress so well that a month with millions of rows would fit in one row group, which readers cannot split.
_ROWS_PER_FILE = 500_000


def add_partition_column(results: DataFrame) -> DataFrame:
    """Add the month partition column. Legacy rows from non-month sheets share one, as no upload can replace them."""
    is_month = full_match("source_sheet_name", "[0-9]{6}")
    return results.withColumn(
        PARTITION, when(is_month, col("source_sheet_name")).otherwise("other")
    )


def _enable_concurrent_writers(results: DataFrame) -> DataFrame:
    """Let each task keep one file open per month, so it does not have to buffer and sort its rows by month."""
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_WRITERS),
        "spark.sql.files.maxRecordsPerFile": str(_ROWS_PER_FILE),
    }
    return with_settings(add_partition_column(results), settings)


@dataclass(frozen=True)
class StoredResults:
    """A store's ``facility_actuals`` table, into which monthly uploads are merged."""

    store: Store

    def replace(self, results: DataFrame) -> DataFrame:
        """Overwrite the entire table and return it as read back from storage."""
        return self.store.replace(
            TABLE, _enable_concurrent_writers(results), [PARTITION]
        ).drop(PARTITION)

    def create_if_missing(self, source: Store) -> None:
        """Copy the table from ``source`` if it does not exist or a previous copy was interrupted."""
        copy_marker = self.store.marker(TABLE, "copying")
        if not self.store.exists(TABLE) or files.exists(source.spark, copy_marker):
            results = source.read(TABLE)
            with files.marked_until_done(source.spark, copy_marker):
                self.replace(results)

    def read(self) -> DataFrame:
        """Read all result rows."""
        return self.store.read(TABLE).select(*RESULT_COLUMNS)

    def merge(self, sheets: DataFrame) -> list[str]:
        """Overwrite each uploaded month with its latest upload, even an empty one, and return those month keys.

        The merge is idempotent, so an interrupted run can be completed by rerunning it with the same sheets.
        """
        spark = self.store.spark
        path = self.store.path(TABLE)
        if not self.store.is_partitioned(TABLE):
            raise InvalidInputError(
                f"{path} is not partitioned by month. Merge into another target folder."
            )
        # Safe to collect: month keys have six digits, which bounds the result regardless of the number of sheets.
        months_df = (
            filter_month_sheets(sheets.select("sheet_name").distinct())
            .select("month_key")
            .distinct()
        )
        months = sorted(row.month_key for row in months_df.collect())
        if not months:
            return []
        # Overwriting a partition deletes its marker, so a remaining marker means the upload had no rows for that month.
        existing_months = (
            month
            for month in months
            if files.exists(spark, f"{path}/{PARTITION}={month}")
        )
        markers = {
            month: f"{path}/{PARTITION}={month}/_superseded"
            for month in existing_months
        }
        for marker in markers.values():
            files.touch(spark, marker)
        self.store.replace_partitions(
            TABLE,
            _enable_concurrent_writers(unpivot_results(get_latest_month_rows(sheets))),
            [PARTITION],
        )
        self.store.empty_partitions(
            TABLE,
            [PARTITION],
            (month for month in markers if files.exists(spark, markers[month])),
        )
        log.info("Replaced the months %s in %s", ", ".join(months), path)
        return months
