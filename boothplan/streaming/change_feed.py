"""A chain of two tables that follows inserted, changed and deleted result rows.

A change is a result row with ``copies``: how many were inserted, or deleted if negative. A changed row is one of each.
Each batch of the base stage writes the net copies of the rows that it touched, under the batch's number and an id that
stands for the whole row, and the mart follows those writes alone. A batch that is written twice counts once. A row's
copies are the sum over its batches, and sums do not depend on order: a delete that overtakes its insert is a debt that
the insert settles. Neither stage holds any state, so a refresh costs what its changes do, however large the tables are.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from boothplan.models.actuals import event_hash
from boothplan.models.staging import stage
from boothplan.operators.compare import changes_between, row_hashes
from boothplan.session import shuffle_partitions
from boothplan.sources.schemas import RAW_SCHEMAS, RESULT_COLUMNS
from boothplan.sources.store import Store
from boothplan.sources.upserts import UpsertTable
from boothplan.streaming.chain import MART_COLUMNS
from boothplan.streaming.runner import (
    CATCH_UP,
    StreamSettings,
    last_refresh,
    run_stream,
)

log = logging.getLogger(__name__)

FEED_TABLE = "result_changes"
BASE_TABLE = "current_results"
MART_TABLE = "current_results_mart"

_ROW_ID = ("id_high", "id_low")
_KEYS = (*_ROW_ID, "batch")
_KEY_SCHEMA = "id_high bigint, id_low bigint, batch bigint"
_MART_SCHEMA = "source_sheet_name string, facility_name string, event_date date, actual_value bigint, copies bigint"
_COPIES_AT_ONCE = 1 << 16


def append_changes(old: DataFrame, new: DataFrame, feed: Store) -> None:
    """Add to a feed the inserts and deletes that turn one version of the results into the next."""
    changes = changes_between(old.select(*RESULT_COLUMNS), new.select(*RESULT_COLUMNS))
    changes.write.parquet(feed.path(FEED_TABLE), mode="append")


def net_changes(changes: DataFrame) -> DataFrame:
    """Add up the ``copies`` of the result rows that are equal in all other columns. Those that cancel out go."""
    events = changes.withColumn("_event", event_hash()).repartition(
        shuffle_partitions(changes.sparkSession), "_event"
    )
    totals = events.groupBy(events.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return totals.filter("copies != 0").drop("_event")


def _each_copy(batches: DataFrame) -> DataFrame:
    """Each row as often as it has copies in all batches, unfolded in two steps so that no list of them grows large."""
    totals = batches.groupBy(batches.drop("batch", "copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    portions = totals.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(copies, 1, -{_COPIES_AT_ONCE})) AS due"
    )
    rows = portions.selectExpr(
        "*", f"explode(array_repeat(0, int(least(due, {_COPIES_AT_ONCE})))) AS copy"
    )
    return rows.drop(*_ROW_ID, "copies", "due", "copy")


@dataclass(frozen=True)
class ChangeFeedChain:
    """The source's table ``result_changes`` flows into a staged base table, and from there into a narrow mart."""

    source: Store
    target: Store

    @property
    def _base(self) -> UpsertTable:
        return UpsertTable(
            self.target,
            BASE_TABLE,
            f"{_KEY_SCHEMA}, {RAW_SCHEMAS[FEED_TABLE]}",
            _KEYS,
            _ROW_ID,
        )

    @property
    def _mart(self) -> UpsertTable:
        return UpsertTable(
            self.target, MART_TABLE, f"{_KEY_SCHEMA}, {_MART_SCHEMA}", _KEYS, _ROW_ID
        )

    def run_base(self, settings: StreamSettings = CATCH_UP) -> StreamingQuery:
        """Start or resume the first stage alone."""

        def write(changes: DataFrame, batch_id: int) -> None:
            row_id = (
                half.alias(name)
                for half, name in zip(row_hashes(RESULT_COLUMNS), _ROW_ID)
            )
            batch = lit(batch_id).cast("bigint").alias("batch")
            self._base.upsert(
                net_changes(changes).select(*row_id, batch, "*"), batch_id
            )

        feed = stage(
            "facility_actuals", self.source.stream(FEED_TABLE, settings.files_per_batch)
        )
        return run_stream(
            feed.writeStream.foreachBatch(write), self.target, BASE_TABLE, settings
        )

    def run_mart(self, settings: StreamSettings = CATCH_UP) -> StreamingQuery:
        """Start or resume the second stage alone. Rows keep their id, so a debt never cancels a lookalike."""
        rows = self._base.changes(settings.files_per_batch).select(
            *_KEYS, *MART_COLUMNS, "copies", "version"
        )
        return run_stream(
            rows.writeStream.foreachBatch(self._mart.upsert),
            self.target,
            MART_TABLE,
            settings,
        )

    def run(self, settings: StreamSettings = CATCH_UP) -> list[StreamingQuery]:
        """Run both stages, each with half the lag."""
        per_stage = replace(settings, lag_seconds=settings.lag_seconds / 2)
        stages = [self.run_base(per_stage), self.run_mart(per_stage)]
        for table, moment in self.last_refreshes().items():
            log.info("%s was last refreshed at %s", table, moment)
        return stages

    def last_refreshes(self) -> dict[str, datetime | None]:
        """When each table last took in changes; None if it never did."""
        return {
            table: last_refresh(self.target, table)
            for table in (BASE_TABLE, MART_TABLE)
        }

    def read_base(self) -> DataFrame:
        """The base table: every result row that has been inserted more often than deleted, with its name trimmed."""
        return _each_copy(self._base.read())

    def read(self) -> DataFrame:
        """The mart table, with one row per row of the base table."""
        return _each_copy(self._mart.read())
