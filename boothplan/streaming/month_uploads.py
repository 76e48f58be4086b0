"""Streaming updates to the long-format results table from month sheet rows, which may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from boothplan.operators.small import broadcast_if_small, collect_small
from boothplan.sources.result_sheets import unpivot_results, filter_month_sheets
from boothplan.sources.schemas import RAW_SCHEMAS, RESULT_COLUMNS
from boothplan.sources.store import Store
from boothplan.sources.versions import VersionedTable
from boothplan.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream

TABLE = "facility_actuals"
PARTITION_COLUMNS = ("month_key", "batch_id")


@dataclass(frozen=True)
class MonthUploadStream:
    """Overwrites a month on a newer upload, appends further rows of the same upload, and ignores older uploads."""

    source: Store
    target: Store

    def run(self, settings: StreamSettings = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the stream."""
        sheets_df = self.source.stream("result_sheets", settings.files_per_batch)
        return run_stream(
            sheets_df.writeStream.foreachBatch(self.apply), self.target, TABLE, settings
        )

    def apply(self, sheets_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. It is compared with upload times from earlier batches, so retries are idempotent."""
        upload_times = VersionedTable(self.target, "month_upload_times")
        rows_df = filter_month_sheets(sheets_df)
        uploads_df = rows_df.selectExpr(
            "month_key", "uploaded_at", "NULL AS known_upload"
        )
        if batch_id > 0:
            previous_df = upload_times.read(batch_id - 1)
            uploads_df = uploads_df.unionByName(
                previous_df.selectExpr(
                    "month_key", "uploaded_at", "uploaded_at AS known_upload"
                )
            )
        per_month_df = uploads_df.groupBy("month_key").agg(
            F.max("uploaded_at").alias("uploaded_at"),
            expr("max(uploaded_at) > max(known_upload) AS is_replaced"),
        )
        latest_df = upload_times.write(per_month_df, batch_id)
        replaced_months = collect_small(
            latest_df.filter("is_replaced"), "replaced months"
        )
        self.target.empty_partitions(
            TABLE, PARTITION_COLUMNS, (month.month_key for month in replaced_months)
        )
        current_df = rows_df.join(
            broadcast_if_small(latest_df), ["month_key", "uploaded_at"], "left_semi"
        )
        results_df = unpivot_results(current_df, keep=["month_key"]).withColumn(
            "batch_id", lit(batch_id)
        )
        self.target.replace_partitions(TABLE, results_df, PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Read the results from the latest upload of each month."""
        return self.target.read_or_empty(TABLE, RAW_SCHEMAS[TABLE]).select(
            *RESULT_COLUMNS
        )
