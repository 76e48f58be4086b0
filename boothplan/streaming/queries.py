"""Entry points that run a stream over all available input in a raw table directory and return its output table.

When called again with the same ``target``, a stream resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from boothplan.sources.store import Store
from boothplan.streaming.chain import IncrementalChain
from boothplan.streaming.master_upserts import MasterUpsertStream
from boothplan.streaming.month_uploads import MonthUploadStream
from boothplan.streaming.results import DailyResultStream, TargetStream


def _run_available_now(
    stream_cls: type, spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    stream = stream_cls(Store(spark, source), Store.for_output(spark, target, "stream"))
    stream.run()
    return stream.read()


def stream_incremental_chain(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream new result rows through a base table into a mart table."""
    return _run_available_now(IncrementalChain, spark, source, target)


def stream_month_uploads(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the long-format results table from new month sheets."""
    return _run_available_now(MonthUploadStream, spark, source, target)


def stream_master_upserts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert new facility master sheets into the facility table."""
    return _run_available_now(MasterUpsertStream, spark, source, target)


def stream_daily_actuals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the deduplicated daily results per facility from new result rows."""
    return _run_available_now(DailyResultStream, spark, source, target)


def stream_planning_targets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update averages, benchmarks and targets from new result rows."""
    return _run_available_now(TargetStream, spark, source, target)
