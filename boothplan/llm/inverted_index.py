"""Sharded inverted indexes. Each shard is built by the task that reads its documents, so no text is shuffled."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boothplan.llm.batches import run_offsets
from boothplan.scratch import new_scratch_path

SHARD_BYTES = 8 << 20
ROW_BITS = 16
ROW_MASK = (1 << ROW_BITS) - 1
POSTINGS_SCHEMA = "sizes array<int>, rows binary, counts binary"

# Each shard is a single row of several megabytes. By default, Parquet only checks the row group size after 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(SHARD_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``shard_bytes`` of ``text``, whose row numbers fit into ``ROW_BITS``."""
    buffered = []
    remaining_bytes = shard_bytes
    row_overhead = (shard_bytes >> ROW_BITS) + 1
    for batch in batches:
        while len(batch):
            cumulative_bytes = (
                pc.binary_length(batch["text"]).to_numpy() + np.int64(row_overhead)
            ).cumsum()
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered = [*buffered, batch[:num_rows]]
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], shard_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def write_shards(
    shards: DataFrame, scratch_name: str, path: str | None = None
) -> DataFrame:
    """Write one row per shard to ``path`` or a new scratch path, and read the result back.

    Row groups are kept small so that readers hold only a few shards in memory at a time.
    """
    path = path or new_scratch_path(shards.sparkSession, scratch_name)
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Iterate over the rows of a shard table as dicts, without copying the data."""
    return (
        dict(zip(batch.schema.names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )


def pack_uints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers using the narrowest little-endian dtype that fits all of them."""
    return values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    ).tobytes()


def unpack_uints(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    """Deserialize the ``count`` integers written by :func:`pack_uints`."""
    buffer = packed.as_buffer()
    return np.frombuffer(buffer, f"<u{len(buffer) // count if count else 1}")


class Postings(NamedTuple):
    """Concatenated posting lists, one per term: list ``sizes``, ascending ``rows``, and term frequency ``counts``."""

    sizes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, rows: np.ndarray) -> "Postings":
        """Build posting lists from (term, row) occurrences. Term ids must be contiguous from 0."""
        keys = np.sort(terms.astype(np.int64) << ROW_BITS | rows)
        offsets = run_offsets(keys)
        distinct_keys = keys[offsets[:-1]]
        return cls(
            np.bincount(distinct_keys >> ROW_BITS),
            distinct_keys & ROW_MASK,
            np.diff(offsets),
        )

    @classmethod
    def read(cls, shard: dict[str, pa.Scalar]) -> "Postings":
        """Decode the postings of a stored shard."""
        sizes = shard["sizes"].values.to_numpy().astype(np.int64)
        deltas, counts = (
            unpack_uints(shard[name], sizes.sum()) for name in ("rows", "counts")
        )
        return cls(sizes, deltas.cumsum(dtype=np.uint16), counts)

    def columns(self) -> dict[str, list]:
        """Encode as ``POSTINGS_SCHEMA`` columns. Rows are delta-encoded with wraparound, which compresses well."""
        deltas = np.diff(self.rows.astype(np.uint16), prepend=np.uint16(0))
        sizes = self.sizes.astype(np.int32)
        return {
            "sizes": [sizes],
            "rows": [pack_uints(deltas)],
            "counts": [pack_uints(self.counts)],
        }
