"""Incremental reconciliation of stored tables, with cost proportional to the data written since the last run.

Digests are additive and data files are immutable, so each file's digest is cached and a partition's digest is the sum
over its current files. This adds a persistent level on top of the digest tree in ``operators.digests``: partitions with
matching sums are treated as equal without a scan, regardless of how their rows are distributed across files.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from boothplan.functions import quoted
from boothplan.functions.numbers import WIDE_INTEGER
from boothplan.operators.compare import normalize, row_hashes
from boothplan.operators.digests import compare_by_digests
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import collect_small
from boothplan.scratch import materialize
from boothplan.sources.files import literal_pattern
from boothplan.sources.store import Store

log = logging.getLogger(__name__)

FILES_AT_ONCE = 20_000

# Include size and modification time to detect files that were overwritten at the same path.
_FILE_METADATA_EXPR = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
_ENTRY_SCHEMA = f"""file struct<file_path: string, file_size: bigint, file_modification_time: timestamp>,
    folder string, rows bigint, sum_1 {WIDE_INTEGER}, sum_2 {WIDE_INTEGER}"""


@dataclass(frozen=True)
class TableLayout:
    """A stored table's ``name``, the ``schema`` of the columns to compare, and its partition columns."""

    name: str
    schema: str
    partition_by: Sequence[str] = ()

    def folder(self) -> Column:
        """Return each row's partition path, such as ``month_key=202604``, or an empty string if unpartitioned."""
        path_segments = (
            concat_ws("=", lit(name), col(quoted(name)).cast("string"))
            for name in self.partition_by
        )
        return concat_ws("/", *path_segments)

    def read(self, store: Store, paths: Sequence[str] = ()) -> DataFrame:
        """Read and normalize the table from ``store``, or only the files in ``paths`` if given."""
        reader = store.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", store.path(self.name))
        df = reader.parquet(*map(literal_pattern, paths or [store.path(self.name)]))
        return normalize(
            df, [name for name in df.columns if name not in self.partition_by]
        )


@dataclass(frozen=True)
class DigestLedger:
    """A cache of per-file digests, kept in a dedicated store. Supports only one writer per table at a time.

    The cache is append-only and its entries are independent, so an interrupted run keeps those it has already written.
    """

    store: Store

    def _name(self, layout: TableLayout) -> str:
        """Return the cache table name. It includes a schema hash because digests are only valid for the same columns."""
        schema_signature = " ".join([*layout.schema.split(), *layout.partition_by])
        return f"{layout.name}_{hashlib.sha256(schema_signature.encode()).hexdigest()[:12]}"

    def _entries(self, layout: TableLayout) -> DataFrame:
        return self.store.read_or_empty(self._name(layout), _ENTRY_SCHEMA)

    def _enter(self, layout: TableLayout, table: Store, paths: Sequence[str]) -> None:
        df = layout.read(table, paths)
        hashes = enumerate(row_hashes(df.columns), 1)
        hash_sums = (
            F.sum(row_hash.cast(WIDE_INTEGER)).alias(f"sum_{index}")
            for index, row_hash in hashes
        )
        digests = df.groupBy(
            expr(_FILE_METADATA_EXPR), layout.folder().alias("folder")
        ).agg(count("*").alias("rows"), *hash_sums)
        digests.write.parquet(self.store.path(self._name(layout)), mode="append")
        log.info(
            "Took the digests of %d files of %s", len(paths), table.path(layout.name)
        )

    def digests(self, layout: TableLayout, table: Store) -> DataFrame:
        """Return the row count (``rows``) and both hash sums per partition (``folder``). Only uncached files are read."""
        file_reader = table.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        current_files = file_reader.load(
            literal_pattern(table.path(layout.name))
        ).selectExpr(_FILE_METADATA_EXPR)
        uncached_files = current_files.join(
            hint_shuffle_hash(self._entries(layout)), "file", "left_anti"
        ).select("file.file_path")
        for paths in batched(
            (unquote(row.file_path) for row in uncached_files.toLocalIterator()),
            FILES_AT_ONCE,
        ):
            self._enter(layout, table, paths)
        entries = (
            self._entries(layout)
            .join(hint_shuffle_hash(current_files), "file", "left_semi")
            .dropDuplicates(["file"])
        )
        sums = (F.sum(name).alias(name) for name in ("rows", "sum_1", "sum_2"))
        # Materialize because Spark treats two scans of the cache in one plan as identical, even if it grew between them.
        return materialize(entries.groupBy("folder").agg(*sums), "folder-digests")

    def reconcile(self, layout: TableLayout, left: Store, right: Store) -> DataFrame:
        """Return the ``summarize_matches`` counts for each partition (``folder``) with rows in either version of a table.

        Only partitions that exist on both sides with different digests are scanned to count unmatched rows.
        """
        left_digests, right_digests = (
            self.digests(layout, table).selectExpr(
                "folder", f"struct(rows, sum_1, sum_2) AS {side}_digest"
            )
            for side, table in {"left": left, "right": right}.items()
        )
        partitions = left_digests.join(right_digests, "folder", "full")
        mismatched_partitions = collect_small(
            partitions.filter("left_digest != right_digest").select("folder"),
            "differing partitions",
        )
        counts = partitions.selectExpr(
            "folder",
            "zeroifnull(left_digest.rows) AS left_rows",
            "zeroifnull(right_digest.rows) AS right_rows",
            "if(right_digest IS NULL, 0L, left_rows) AS matched",
        )
        if mismatched_partitions:
            partition_filter = layout.folder().isin(
                *(row.folder for row in mismatched_partitions)
            )
            sides = (
                layout.read(table).filter(partition_filter) for table in (left, right)
            )
            row_counts = compare_by_digests(
                *sides, counts_only=True, counted_by=layout.partition_by
            ).tallies
            matched_adjustment = expr("least(right_count - left_count, 0) AS matched")
            counts = counts.unionByName(
                row_counts.select(layout.folder().alias("folder"), matched_adjustment),
                True,
            )
        return (
            counts.groupBy("folder")
            .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
            .selectExpr(
                "*",
                "left_rows - matched AS left_only",
                "right_rows - matched AS right_only",
            )
            .selectExpr("*", "left_only + right_only = 0 AS is_equal")
        )
