"""A two-stage incremental pipeline in which each table consumes only the new rows of its upstream table."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boothplan.models.staging import stage_table
from boothplan.sources.schemas import RAW_SCHEMAS
from boothplan.sources.store import Store
from boothplan.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    get_last_commit_time,
    run_stream,
)

log = logging.getLogger(__name__)

SOURCE_TABLE = "facility_actuals"
BASE_TABLE = "results_base"
MART_TABLE = "results_mart"
MART_COLUMNS = ("source_sheet_name", "facility_name", "event_date", "actual_value")


@dataclass(frozen=True)
class IncrementalChain:
    """Streams result rows into a staged base table, and from there into a narrow mart table."""

    source: Store
    target: Store

    def run(self, settings: StreamSettings = AVAILABLE_NOW) -> list[StreamingQuery]:
        """Run both stages, each with half the allowed lag. Spark's file sink commits each batch exactly once."""
        stage_settings = replace(settings, lag_seconds=settings.lag_seconds / 2)

        def run_stage(table: str, df: DataFrame) -> StreamingQuery:
            writer = df.writeStream.format("parquet").option(
                "path", self.target.path(table)
            )
            return run_stream(writer, self.target, table, stage_settings)

        base_query = run_stage(
            BASE_TABLE,
            stage_table(
                SOURCE_TABLE, self.source.stream(SOURCE_TABLE, settings.files_per_batch)
            ),
        )
        base_df = self.target.spark.readStream.schema(
            RAW_SCHEMAS[SOURCE_TABLE]
        ).parquet(self.target.path(BASE_TABLE))
        mart_query = run_stage(MART_TABLE, base_df.select(*MART_COLUMNS))
        for table, refreshed_at in self.last_refreshes().items():
            log.info("%s was last refreshed at %s", table, refreshed_at)
        return [base_query, mart_query]

    def last_refreshes(self) -> dict[str, datetime | None]:
        """Return each table's last commit time, or None if it has no commits."""
        return {
            table: get_last_commit_time(self.target, table)
            for table in (BASE_TABLE, MART_TABLE)
        }

    def read(self) -> DataFrame:
        """Read the mart table."""
        return self.target.read(MART_TABLE, RAW_SCHEMAS[SOURCE_TABLE]).select(
            *MART_COLUMNS
        )
