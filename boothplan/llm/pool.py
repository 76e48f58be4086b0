"""The pool of documents that are not yet fully packed, stored as one row per shard like the index."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, struct

from boothplan.llm.inverted_index import iter_shards, write_shards
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import MAX_BROADCAST_BYTES

# Document record: ordinal in the corpus, shard and row in the index, remaining token count and distinct term count.
DOCUMENT_DTYPE = np.dtype(
    [
        ("number", "<i8"),
        ("shard", "<i8"),
        ("row", "<i4"),
        ("rest", "<i4"),
        ("term_count", "<i4"),
    ]
)
DOCUMENT_SCHEMA = "number long, shard long, row int, rest int, term_count int"
_POOL_SCHEMA = "shard long, unused binary"


def to_document_records(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert Arrow rows with the ``DOCUMENT_DTYPE`` columns to a NumPy structured array."""
    return np.rec.fromarrays(
        [rows[name].to_numpy() for name in DOCUMENT_DTYPE.names], DOCUMENT_DTYPE
    ).view(DOCUMENT_DTYPE, np.ndarray)


def to_record_batch(documents: np.ndarray) -> pa.RecordBatch:
    """Convert document records to an Arrow batch. The inverse of :func:`to_document_records`."""
    return pa.record_batch(
        {name: np.ascontiguousarray(documents[name]) for name in DOCUMENT_DTYPE.names}
    )


def get_unused_documents(shard: dict[str, pa.Scalar]) -> np.ndarray:
    """Return a shard's unused documents, sorted by row."""
    return np.frombuffer(shard["unused"].as_buffer(), DOCUMENT_DTYPE)


def _broadcast_or_repartition(df: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else hint_shuffle_hash(df)


def join_rows_to_shards(
    shards: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Group ``rows`` by shard and join their numeric ``columns`` to ``shards`` as the array of structs ``listed``.

    ``row_count`` is an upper bound on the total number of rows, used to choose the join strategy.
    """
    rows_by_shard = rows.groupBy("shard").agg(
        collect_list(struct(*columns)).alias("listed")
    )
    return shards.join(
        _broadcast_or_repartition(rows_by_shard, 8 * len(columns) * row_count),
        "shard",
        how,
    )


def get_joined_columns(shard: dict[str, pa.Scalar]) -> list[np.ndarray]:
    """Return the columns that :func:`join_rows_to_shards` attached to a shard, as NumPy arrays."""
    return [column.to_numpy() for column in shard["listed"].values.flatten()]


def _build_pool_row(documents: np.ndarray) -> dict[str, list]:
    return {"shard": documents["shard"][:1].tolist(), "unused": [documents.tobytes()]}


@dataclass(frozen=True)
class Pool:
    """A materialized ``table`` of unused documents, one row per non-empty shard, and their total count, ``size``."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, documents: DataFrame, size: int) -> "Pool":
        """Build a pool from a DataFrame of ``size`` rows with the ``DOCUMENT_DTYPE`` columns."""

        def serialize_shard(rows: pa.Table) -> pa.Table:
            return pa.table(_build_pool_row(to_document_records(rows.sort_by("row"))))

        return cls(
            write_shards(
                documents.groupBy("shard").applyInArrow(serialize_shard, _POOL_SCHEMA),
                "unused",
            ),
            size,
        )

    def first(self, count: int) -> DataFrame:
        """Return the first ``count`` documents ordered by ``number``, one per row."""

        def limit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_docs = np.zeros(0, DOCUMENT_DTYPE)
            for shard in iter_shards(batches):
                first_docs = np.concatenate([first_docs, get_unused_documents(shard)])
                first_docs = first_docs[np.argsort(first_docs["number"])[:count]]
            yield to_record_batch(first_docs)

        return (
            self.table.mapInArrow(limit_partition, DOCUMENT_SCHEMA)
            .orderBy("number")
            .limit(count)
        )

    def beside(self, shards: DataFrame) -> DataFrame:
        """Inner join ``shards`` to their unused documents, which :func:`get_unused_documents` can then read."""
        return shards.join(
            _broadcast_or_repartition(self.table, DOCUMENT_DTYPE.itemsize * self.size),
            "shard",
        )

    def without(self, runs: DataFrame, run_count: int, exhausted_count: int) -> "Pool":
        """Return a new pool with each run's ``length`` tokens removed from the document at its ``shard`` and ``row``."""

        def consume_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_shards(batches):
                unused = get_unused_documents(shard).copy()
                if shard["listed"].is_valid:
                    rows, lengths = get_joined_columns(shard)
                    np.subtract.at(
                        unused["rest"], np.searchsorted(unused["row"], rows), lengths
                    )
                if unused["rest"].any():
                    yield pa.record_batch(_build_pool_row(unused[unused["rest"] > 0]))

        joined = join_rows_to_shards(
            self.table, runs, ["row", "length"], run_count, "left"
        )
        return Pool(
            write_shards(joined.mapInArrow(consume_tokens, _POOL_SCHEMA), "unused"),
            self.size - exhausted_count,
        )
