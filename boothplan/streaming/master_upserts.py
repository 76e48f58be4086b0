"""Streaming upserts into the facility table from master sheet rows, which may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from boothplan.operators.joins import hint_shuffle_hash
from boothplan.sources.master_sheets import apply_layouts, get_data_rows, sheet_layouts
from boothplan.sources.schemas import FACILITY_COLUMNS
from boothplan.sources.specs import FACILITY_MASTER
from boothplan.sources.store import Store
from boothplan.sources.versions import VersionedTable
from boothplan.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream

TABLE = "facilities"
CHANGES_TABLE = "facility_changes"
LAYOUTS_TABLE = "facility_sheet_layouts"
PENDING_ROWS_TABLE = "facility_rows_waiting"
_ATTRIBUTE_COLUMNS = FACILITY_COLUMNS[1:]
_VERSION_COLUMNS = ("uploaded_at", "sheet_id", "row_no")
_CHANGES_SCHEMA = f"""facility_code bigint, {", ".join(f"{name} string" for name in _ATTRIBUTE_COLUMNS)},
    uploaded_at timestamp_ntz, sheet_id bigint, row_no bigint, batch_id bigint"""
_LAYOUTS_SCHEMA = "sheet_id bigint, positions array<bigint>, batch_id bigint"


def upsert(facilities_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the latest uploaded row per facility code, falling back to the stored row. Idempotent.

    ``was_stored`` flags codes from the initial master, and ``batch_id`` is the last batch that contained the code.
    """
    # Stored rows have no upload time and nulls sort first, so any uploaded row takes precedence.
    latest_record = F.max(struct(*_VERSION_COLUMNS, *_ATTRIBUTE_COLUMNS))
    return (
        facilities_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy("facility_code")
        .agg(
            latest_record.alias("newest"),
            bool_or("was_stored").alias("was_stored"),
            F.max("batch_id").alias("batch_id"),
        )
        .select("facility_code", "newest.*", "was_stored", "batch_id")
    )


@dataclass(frozen=True)
class MasterUpsertStream:
    """Upserts master sheet rows into a table initialized from the source's facility master.

    Rows that arrive before their sheet's header are buffered in a table. Each batch appends to a change log, which
    is compacted into the facility table once it has as many uncompacted rows as the table has rows. This keeps the
    total rewrite cost proportional to the input.
    """

    source: Store
    target: Store

    def run(self, settings: StreamSettings = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the stream."""
        sheets_df = self.source.stream("master_sheets", settings.files_per_batch)
        facility_sheets_df = sheets_df.filter(
            col("sheet_name") == FACILITY_MASTER.sheet_name
        )
        return run_stream(
            facility_sheets_df.writeStream.foreachBatch(self.apply),
            self.target,
            TABLE,
            settings,
        )

    def _append(self, name: str, df: DataFrame, batch_id: int) -> None:
        self.target.replace_partitions(
            name, df.withColumn("batch_id", lit(batch_id)), ["batch_id"]
        )

    def _folded_and_pending(self) -> tuple[DataFrame, DataFrame]:
        table = VersionedTable(self.target, TABLE)
        if table.version() is None:
            master_df = self.source.read("facility_master")
            compacted_df = master_df.selectExpr(
                *FACILITY_COLUMNS, "true AS was_stored", "-1L AS batch_id"
            )
        else:
            compacted_df = table.read()
        last_compacted_batch_id = compacted_df.selectExpr(
            "coalesce(max(batch_id), -1)"
        ).first()[0]
        return compacted_df, self.target.read_or_empty(
            CHANGES_TABLE, _CHANGES_SCHEMA
        ).filter(col("batch_id") > last_compacted_batch_id)

    def apply(self, sheets_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Each write builds on the output of earlier batches, so retries are idempotent."""
        table = VersionedTable(self.target, TABLE)
        buffer_table = VersionedTable(self.target, PENDING_ROWS_TABLE)
        self._append(LAYOUTS_TABLE, sheet_layouts(sheets_df, FACILITY_MASTER), batch_id)
        layouts_df = self.target.read_or_empty(LAYOUTS_TABLE, _LAYOUTS_SCHEMA).drop(
            "batch_id"
        )
        rows_df = get_data_rows(sheets_df, FACILITY_MASTER)
        if batch_id > 0:
            rows_df = rows_df.unionByName(buffer_table.read(batch_id - 1))
        buffer_table.write(
            rows_df.join(hint_shuffle_hash(layouts_df), "sheet_id", "left_anti"),
            batch_id,
        )
        changes_df = apply_layouts(rows_df, layouts_df, FACILITY_MASTER).filter(
            isnotnull("facility_code")
        )
        self._append(
            CHANGES_TABLE,
            changes_df.select(*FACILITY_COLUMNS, *_VERSION_COLUMNS),
            batch_id,
        )
        compacted_df, pending_df = self._folded_and_pending()
        if table.version() is None or pending_df.count() >= compacted_df.count():
            table.write(upsert(compacted_df, pending_df))

    def read(self) -> DataFrame:
        """Read the facilities, each with its ``origin``: ``stored``, ``updated`` or ``inserted``."""
        origin = (
            when(isnull("sheet_id"), "stored")
            .when(col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return upsert(*self._folded_and_pending()).select(
            *FACILITY_COLUMNS, origin.alias("origin")
        )
