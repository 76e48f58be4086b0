"""Range-partition a table into shards of near-equal byte size using histogram sort (Kalé and Krishnan, 1993).

Each pass computes the exact bytes and rows below a set of probe keys. The next pass refines the histogram wherever
no probe was close enough to a target boundary. These passes read only keys and sizes; full rows are shuffled once,
at the end. No sampling is involved, and all row-level work uses Spark SQL expressions.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from boothplan.functions import constant_array, quoted
from boothplan.llm.texts import text_or_empty
from boothplan.scratch import materialize

ROW_OVERHEAD_BYTES = 16
_KEY_BITS = 64
_ID_BITS = 20
# Each pass collects at most this many histogram buckets, or 16 per boundary if that is more.
_COUNTS_PER_PASS = 1 << 12


class Splitter(NamedTuple):
    """A boundary key, with the cumulative bytes and row count of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


def _count_keys_at_most(sorted_keys: Sequence[int], key: Column) -> Column:
    """Count the keys less than or equal to ``key`` using binary search over an array literal."""
    keys = constant_array(sorted_keys, "long")
    strides = constant_array(
        (1 << bit for bit in reversed(range(len(sorted_keys).bit_length()))), "int"
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(keys, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )


def _refine_key_ranges(
    sizes: DataFrame, starts: Sequence[Splitter], bits: int, finer_bits: int
) -> list[tuple[Splitter, Splitter]]:
    """Subdivide the ``bits``-bit key range at each start and return the bounds of the non-empty buckets."""
    if bits < _KEY_BITS:
        range_start = shiftleft(shiftright("key", bits), bits)
        keys = [start.key for start in starts]
        sizes = sizes.filter(
            get(constant_array(keys, "long"), _count_keys_at_most(keys, col("key")) - 1)
            == range_start
        )
    histogram = (
        sizes.groupBy(shiftright("key", finer_bits))
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    buckets = []
    pending_starts = list(reversed(starts))
    end = starts[0]
    for bucket, size, row_count in sorted(histogram):
        while pending_starts and pending_starts[-1].key <= bucket << finer_bits:
            end = pending_starts.pop()
        start = end._replace(key=bucket << finer_bits)
        end = Splitter(
            bucket + 1 << finer_bits,
            start.bytes_below + size,
            start.rows_below + row_count,
        )
        buckets.append((start, end))
    return buckets


def find_splitters(
    sizes: DataFrame, targets: Sequence[float], slack: float
) -> list[Splitter]:
    """For each ascending target, find a splitter whose cumulative bytes are within ``slack`` of it.

    ``sizes`` must have a long ``key`` and a ``size`` column, and the targets must lie within its total size. If a
    single key is so skewed that no splitter is close enough, the nearer boundary of that key is used.
    """
    splitters: dict[float, Splitter] = {}
    starts = {Splitter(-(1 << _KEY_BITS - 1), 0, 0)}
    bits = _KEY_BITS
    while pending_targets := [target for target in targets if target not in splitters]:
        finer_bits = max(
            0, bits - max(4, int(math.log2(_COUNTS_PER_PASS / len(starts))))
        )
        buckets = _refine_key_ranges(sizes, sorted(starts), bits, finer_bits)
        starts, bits = set(), finer_bits
        for target in pending_targets:
            bounds = buckets[
                bisect_left(buckets, target, key=lambda bucket: bucket[1].bytes_below)
            ]
            error, nearest = min(
                (abs(bound.bytes_below - target), bound) for bound in bounds
            )
            if (
                error <= slack
                or bits == 0
                or bounds[1].rows_below - bounds[0].rows_below == 1
            ):
                splitters[target] = nearest
            else:
                starts.add(bounds[0])
    return sorted(splitters[target] for target in targets)


def assign_shards(
    rows: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    *,
    ties: Sequence[Column] = (),
    tolerance: float = 0.002,
    task_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns that order the rows by the long ``key``, then by ``ties``.

    Shard sizes are balanced within ``tolerance`` as far as key skew allows, since rows with the same key are never
    split. Slots are consecutive from 0 within each shard. A shard larger than ``task_bytes`` is sorted by several
    tasks, each taking its slot offset from the histogram counts. Existing ``shard`` and ``slot`` columns are replaced.
    Null keys and sizes are treated as 0, and if the total size is 0, all rows go to shard 0.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = zeroifnull(key).cast("long").alias("key")
    size = zeroifnull(size).cast("long").alias("size")
    sizes = materialize(rows.select(key, size), "shard-keys")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    partitions_per_shard = max(1, math.ceil(total_bytes / num_shards / task_bytes))
    targets = [
        total_bytes * i / (num_shards * partitions_per_shard)
        for i in range(1, num_shards * partitions_per_shard)
        if total_bytes
    ]
    splitters = find_splitters(
        sizes,
        targets,
        total_bytes / num_shards * min(tolerance, 0.5 / partitions_per_shard) / 2,
    )

    boundary_keys = [
        splitter.key for splitter in splitters if splitter.key < 1 << _KEY_BITS - 1
    ]
    rows_below = constant_array(
        [0, *(splitter.rows_below for splitter in splitters)], "long"
    )
    partition_id = col("part")
    slot_offset = get(rows_below, partition_id) - get(
        rows_below, partition_id - partition_id % partitions_per_shard
    )
    payload = struct(*map(quoted, rows.drop("shard", "slot").columns)).alias("row")
    return (
        rows.select(payload, struct(key, *ties).alias("order"))
        .withColumn("part", _count_keys_at_most(boundary_keys, col("order.key")))
        .repartitionById(num_shards * partitions_per_shard, "part")
        .select(
            "row.*",
            floor(partition_id / partitions_per_shard).cast("int").alias("shard"),
            (
                slot_offset
                + row_number().over(Window.partitionBy("part").orderBy("order"))
                - 1
            ).alias("slot"),
        )
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus the fixed per-row overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def document_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent: ``text`` hash high, ``doc_id`` hash low."""
    text_hash_prefix = shiftleft(
        shiftright(xxhash64(text_or_empty()), _ID_BITS), _ID_BITS
    )
    return text_hash_prefix + pmod(xxhash64("doc_id"), lit(1 << _ID_BITS))


def shard_documents(
    docs: DataFrame, num_shards: int, columns: Sequence[Column] = (), **options
) -> DataFrame:
    """Return ``columns`` (all by default) with each document's size-balanced ``shard`` and its ``slot`` in that shard.

    Identical texts share a shard unless their combined size exceeds the tolerance, in which case a boundary may
    split them. Null text is sized as an empty string, and a text larger than a shard leaves other shards empty.
    Rows with the same id and text, including null ids, share a shard and get consecutive slots. Empty input produces
    empty output. ``options`` are passed to :func:`assign_shards`.
    """
    payload = struct(
        *(columns or map(quoted, docs.drop("shard", "slot").columns))
    ).alias("carried")
    keyed = docs.select(
        payload, document_key().alias("key"), document_size().alias("size"), "doc_id"
    )
    sharded = assign_shards(
        keyed, col("key"), col("size"), num_shards, ties=[col("doc_id")], **options
    )
    return sharded.select("carried.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. A shard's files, sorted by name, are in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
