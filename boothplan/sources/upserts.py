"""Keyed tables that a stream updates incrementally by upserting only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from boothplan.operators.small import create_small_dataframe
from boothplan.session import get_parquet_codec
from boothplan.sources import files
from boothplan.sources.store import Store
from boothplan.sources.versions import VersionedTable

MAX_PENDING_BATCHES = 512
_BATCH_PREFIX = "batch_"
_COMPACTED_PREFIX = "_folded_"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with the given ``schema``, deduplicated on ``keys`` by keeping the highest ``version``.

    Each batch is appended to a change log, so replayed or out-of-order batches are safe. The log is compacted into a
    snapshot once its pending batches have as many rows as the snapshot, which bounds write amplification, or once
    there are ``MAX_PENDING_BATCHES`` of them. The log is retained, so another stream can consume it. A reader that
    groups by a subset of the keys saves a shuffle if ``spread_by`` repartitions the rows by that subset.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str]
    spread_by: Sequence[str] = ()

    @property
    def _log(self) -> str:
        return f"{self.store.root}/{self.name}.log"

    @property
    def _versioned_schema(self) -> str:
        return f"{self.schema}, version bigint"

    def _numbers(self, prefix: str) -> list[int]:
        entries = files.glob_entries(self.store.spark, f"{self._log}/{prefix}*")
        return [int(entry.name.removeprefix(prefix)) for entry in entries]

    def _pending(self) -> list[int]:
        last_compacted_id = max(self._numbers(_COMPACTED_PREFIX), default=-1)
        return sorted(
            batch_id
            for batch_id in self._numbers(_BATCH_PREFIX)
            if batch_id > last_compacted_id
        )

    def _logged(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.store.spark.read.schema(self._versioned_schema)
        return reader.parquet(
            *(f"{self._log}/{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids)
        )

    def _folded(self) -> DataFrame:
        snapshots = VersionedTable(self.store, self.name)
        return (
            create_small_dataframe(self.store.spark, [], self._versioned_schema)
            if snapshots.version() is None
            else snapshots.read()
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(desc("version"))
        df = df.repartition(*self.spread_by) if self.spread_by else df
        return (
            df.withColumn("_age", row_number().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _is_due(self, pending_ids: list[int]) -> bool:
        """Check whether to compact the log. If the snapshot is missing or empty, the first batch is the baseline."""
        if len(pending_ids) < 2 or len(pending_ids) >= MAX_PENDING_BATCHES:
            return len(pending_ids) >= MAX_PENDING_BATCHES
        if snapshot_row_count := self._folded().count():
            return self._logged(pending_ids).count() >= snapshot_row_count
        return (
            self._logged(pending_ids[1:]).count()
            >= self._logged(pending_ids[:1]).count()
        )

    def exists(self) -> bool:
        """Check whether the table has a snapshot or a change log."""
        return VersionedTable(
            self.store, self.name
        ).version() is not None or files.exists(self.store.spark, self._log)

    def start(self, df: DataFrame) -> None:
        """Write a new table's initial snapshot, with ``version`` -1 so that any batch takes precedence."""
        VersionedTable(self.store, self.name).write(
            df.withColumn("version", lit(-1).cast("bigint"))
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key and version. If there is no ``version`` column, ``batch_id`` is used."""
        if "version" not in df.columns:
            df = df.withColumn("version", lit(batch_id).cast("bigint"))
        writer = df.write.option("compression", get_parquet_codec(self.store.spark))
        writer.parquet(f"{self._log}/{_BATCH_PREFIX}{batch_id}", mode="append")
        if self._is_due(pending_ids := self._pending()):
            VersionedTable(self.store, self.name).write(
                self._latest(self._folded().unionByName(self._logged(pending_ids)))
            )
            files.touch(
                self.store.spark, f"{self._log}/{_COMPACTED_PREFIX}{pending_ids[-1]}"
            )

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the latest row per key. ``condition`` is pushed down to the scans, so it must use immutable columns."""
        pending_ids = self._pending()
        df = self._folded().unionByName(self._logged(pending_ids))
        df = df if condition is None else df.filter(condition)
        return (self._latest(df) if pending_ids else df).drop("version")

    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the change log as a stream of rows, including their ``version``."""
        reader = self.store.spark.readStream.schema(self._versioned_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{self._log}/{_BATCH_PREFIX}*")
