"""Trigger and checkpoint configuration for running streaming queries."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boothplan.sources import files
from boothplan.sources.store import Store

CHECKPOINT_FOLDER = "stream_progress"


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and batch size settings for a stream.

    Attributes:
        keep_running: Whether to wait for more input instead of stopping once all available input is processed.
        lag_seconds: Maximum time the tables may lag behind their input while the stream is running.
        files_per_batch: Maximum number of input files per micro-batch. Defaults to all available files.
    """

    keep_running: bool = False
    lag_seconds: float = 60.0
    files_per_batch: int | None = None


AVAILABLE_NOW = StreamSettings()


def get_checkpoint_path(target: Store, name: str) -> str:
    """Return a stream's checkpoint path. It is stored with the tables, since neither is usable without the other."""
    return f"{target.root}/{CHECKPOINT_FOLDER}/{name}"


def get_last_commit_time(target: Store, name: str) -> datetime | None:
    """Return the time of the last batch in a stream's commit log, or None if it has no commits."""
    commits = files.glob_entries(
        target.spark, f"{get_checkpoint_path(target, name)}/commits/[0-9]*"
    )
    return max(
        (datetime.fromtimestamp(entry.modified_ms / 1000, UTC) for entry in commits),
        default=None,
    )


def run_stream(
    writer: DataStreamWriter, target: Store, name: str, settings: StreamSettings
) -> StreamingQuery:
    """Start or resume a stream. Unless ``keep_running`` is set, block until all available input is processed."""
    writer = writer.option("checkpointLocation", get_checkpoint_path(target, name))
    if settings.keep_running:
        # Trigger at half the allowed lag, leaving the other half to process the batch.
        return writer.trigger(
            processingTime=f"{settings.lag_seconds / 2:.3f} seconds"
        ).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
