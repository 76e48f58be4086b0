"""Persistent search index that is built incrementally from segments, for example one per crawl.

Shards store raw counts and BM25 weights are computed at query time, so a new segment updates every score without
reading or rewriting existing segments. A manifest lists the active segments. It is committed only after a segment has
been written to a new subfolder, so an interrupted write leaves the index unchanged and running queries keep their files.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    xxhash64,
)

from boothplan.concurrency import map_concurrently
from boothplan.errors import MissingInputError
from boothplan.llm.inverted_index import SHARD_BYTES, Postings, iter_shards
from boothplan.llm.ranked_search import SHARD_SCHEMA, SearchIndex
from boothplan.operators.joins import hint_shuffle_hash, materialize_lookup
from boothplan.operators.small import collect_small, create_small_dataframe, small_copy
from boothplan.scratch import materialize
from boothplan.session import add_package_to_worker_path
from boothplan.sources.store import Store
from boothplan.sources.versions import VersionedTable

_MANIFEST_SCHEMA = "name string, subfolder string, documents long, terms long"


class Segment(NamedTuple):
    """Manifest entry: the shard location, the number of ``documents`` with at least one term, and total ``terms``."""

    subfolder: str
    documents: int
    terms: int


def _remove_deleted_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Remove the documents listed in each shard's ``gone`` column, along with any terms left without postings."""
    for shard in iter_shards(batches):
        doc_mask = pc.invert(
            pc.is_in(shard["doc_ids"].values, shard["gone"].values)
        ).to_numpy(zero_copy_only=False)
        if not doc_mask.any():
            continue
        sizes, doc_indices, counts = Postings.read(shard)
        posting_mask = doc_mask[doc_indices]
        sizes = np.bincount(
            np.arange(len(sizes)).repeat(sizes)[posting_mask], minlength=len(sizes)
        )
        postings = Postings(
            sizes[sizes > 0],
            (doc_mask.cumsum() - 1)[doc_indices[posting_mask]],
            counts[posting_mask],
        )
        list_columns = {
            name: pa.ListArray.from_arrays(
                [0, mask.sum()], shard[name].values.filter(mask)
            )
            for name, mask in {
                "doc_ids": doc_mask,
                "lengths": doc_mask,
                "terms": sizes > 0,
            }.items()
        }
        yield pa.record_batch(list_columns | postings.columns())


def _delete_from_shards(shards: DataFrame, doc_ids: DataFrame) -> DataFrame | None:
    """Return the shards without the given documents, or None if none match. The match check reads only the ids."""
    # Shards with the same key share a delete list. This is harmless, since every listed id must be deleted anyway.
    keyed = shards.withColumn("key", xxhash64("doc_ids"))
    matched_ids = keyed.select(
        "key", explode(array_distinct("doc_ids")).alias("doc_id")
    ).join(doc_ids, "doc_id")
    deletes = materialize(
        matched_ids.groupBy("key").agg(collect_set("doc_id").alias("gone")),
        "removed-documents",
    )
    if deletes.isEmpty():
        return None
    joined = keyed.join(
        (
            hint_shuffle_hash(deletes)
            if small_copy(deletes) is None
            else broadcast(deletes)
        ),
        "key",
        "left",
    )
    return joined.withColumn("gone", expr("ifnull(gone, array())")).mapInArrow(
        _remove_deleted_documents, SHARD_SCHEMA
    )


def _new_subfolder() -> str:
    return f"segment-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SegmentedIndex:
    """Segmented index backed by a store. Supports only one writer at a time. Segment files are never deleted."""

    store: Store

    @property
    def _manifest(self) -> VersionedTable:
        return VersionedTable(self.store, "manifest")

    def segments(self) -> dict[str, Segment]:
        """Return the active segments, keyed by name."""
        rows = (
            []
            if self._manifest.version() is None
            else collect_small(self._manifest.read(), "segments")
        )
        return {name: Segment(*fields) for name, *fields in rows}

    def _switch_to(self, segments: dict[str, Segment]) -> None:
        rows = ((name, *segment) for name, segment in segments.items())
        self._manifest.write(
            create_small_dataframe(self.store.spark, rows, _MANIFEST_SCHEMA).coalesce(1)
        )

    def put(self, name: str, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        """Index documents as a segment, replacing any segment of the same name so that reruns are idempotent."""
        subfolder = _new_subfolder()
        index = SearchIndex.build(docs, shard_bytes, self.store.path(subfolder))
        self._switch_to(
            self.segments() | {name: Segment(subfolder, index.documents, index.terms)}
        )

    def drop(self, name: str) -> None:
        """Drop a segment, excluding its documents from subsequent search results and corpus statistics."""
        segments = self.segments()
        if segments.pop(name, None) is None:
            raise MissingInputError(
                f"The index in {self.store.root} has no segment '{name}'."
            )
        self._switch_to(segments)

    def remove(self, docs: DataFrame) -> None:
        """Delete every indexed row whose id appears in ``docs.doc_id``, such as documents rejected by a filter.

        Subsequent searches rank as if those documents had never been indexed. No text is read, and only the affected
        segments are rewritten. Null, duplicate and unknown ids have no effect, and other columns are ignored.
        """
        spark = self.store.spark
        segments = self.segments()
        add_package_to_worker_path(spark)
        doc_ids = materialize_lookup(
            docs.select(col("doc_id").cast("long")).distinct(), "removed-ids"
        )

        def rewrite_segment(segment: Segment) -> Segment:
            if (shards := _delete_from_shards(self._shards(segment), doc_ids)) is None:
                return segment
            subfolder = _new_subfolder()
            index = SearchIndex.store(shards, self.store.path(subfolder))
            return Segment(subfolder, index.documents, index.terms)

        self._switch_to(
            dict(
                zip(
                    segments,
                    map_concurrently(spark, rewrite_segment, segments.values()),
                )
            )
        )

    def _shards(self, *segments: Segment) -> DataFrame:
        paths = (self.store.path(segment.subfolder) for segment in segments)
        return self.store.spark.read.schema(SHARD_SCHEMA).parquet(*paths)

    def open(self) -> SearchIndex:
        """Open the active segments as one index that ranks like a full rebuild. With no segments, it is empty."""
        segments = self.segments().values()
        return SearchIndex(
            self._shards(*segments),
            sum(segment.documents for segment in segments),
            sum(segment.terms for segment in segments),
        )
