"""Skew-aware joins, cross joins and date range joins, each implemented as an equi-join or without a join."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    datediff,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from boothplan.functions import constant_array, quoted
from boothplan.operators.small import MAX_SMALL_ROWS, broadcast_if_small, small_copy
from boothplan.scratch import materialize
from boothplan.session import get_shuffle_partitions

MAX_INLINED_MEMBERS = 1_000
MIN_SALTS = 8
_SLOTS_PER_TASK = 16
# Date bin widths grow by a factor of 2 ** _BIN_STEP_BITS, which is also roughly the most bins that a range can span.
_BIN_STEP_BITS = 5


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Mark ``lookup`` as the build side of a shuffle hash join. Use on the smaller side when both grow with the data.

    This prevents either side from being broadcast. Spark would otherwise decide from size estimates, which are far
    too low for well-compressed files and for unpivoted rows.
    """
    return lookup.hint("shuffle_hash")


def materialize_lookup(lookup: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup of fixed-width rows. Hint a broadcast if its row count is small, else a shuffle hash join."""
    materialized_df = materialize(lookup, label)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_SMALL_ROWS
        else hint_shuffle_hash(materialized_df)
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group aggregates to each row using null-safe key equality.

    This replaces a window function, which would send a skewed group to a single task. The null-safe condition
    also gives each side its own shuffle, which adaptive query execution (AQE) needs in order to split a hot key.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(
        aggregates.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts per key. The square root balances skew reduction against lookup replication."""
    return max(MIN_SALTS, math.isqrt(get_shuffle_partitions(spark)))


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Run a salted inner or left join that spreads each key's rows across tasks by a hash of ``spread_by``.

    The lookup is replicated once per salt, so it should be much smaller than ``rows``. AQE further splits any
    partitions that are still too large.
    """
    return _join_with_salts(
        rows, lookup, key, how, spread_by, lit(salt_count(rows.sparkSession))
    )


def join_adaptive_salted(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Like :func:`join_salted`, but scale each key's salt count by its row count relative to the average task size.

    Non-skewed keys are not replicated, so the lookup may be as large as ``rows``. Key sizes come from a histogram
    of hashed keys, which takes an extra pass over ``rows``: materialize it first if it is expensive to compute.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = num_partitions * _SLOTS_PER_TASK
    bucket = pmod(xxhash64(key), lit(num_buckets)).cast("int")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_partition = max(1, sum(bucket_sizes.values()) / num_partitions)
    salt_counts = constant_array(
        (
            math.ceil(bucket_sizes.get(bucket_id, 1) / rows_per_partition)
            for bucket_id in range(num_buckets)
        ),
        "int",
    )
    return _join_with_salts(rows, lookup, key, how, spread_by, get(salt_counts, bucket))


def _join_with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    num_salts: Column,
) -> DataFrame:
    # Hashing the partition ID spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(*spread_by, spark_partition_id()), num_salts)
    )
    return _join_replicated_lookup(salted_df, lookup, key, how, num_salts)


def _join_replicated_lookup(
    salted_df: DataFrame, lookup: DataFrame, key: str, how: str, num_salts: Column
) -> DataFrame:
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        hint_shuffle_hash(replicated_lookup), [key, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Join on a skewed key, using a broadcast join if the lookup's measured size is small, else a salted join."""
    if small_copy(lookup) is None:
        return join_salted(rows, lookup, key, how, spread_by)
    return rows.join(broadcast_if_small(lookup), key, how)


def join_distinct(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Column
) -> DataFrame:
    """Deduplicate ``rows`` and join as in :func:`join_lookup`. Both steps share one shuffle, whatever the lookup size.

    ``spread_by`` must be a hash that is identical for duplicate rows.
    """
    if small_copy(lookup) is not None:
        deduplicated_df = (
            rows.withColumn("_salt", spread_by)
            .repartition("_salt")
            .distinct()
            .drop("_salt")
        )
        return join_lookup(deduplicated_df, lookup, key, how, spread_by=())
    num_salts = lit(salt_count(rows.sparkSession))
    salted_df = rows.withColumn("_salt", pmod(spread_by, num_salts)).repartition(
        key, "_salt"
    )
    return _join_replicated_lookup(salted_df.distinct(), lookup, key, how, num_salts)


def cross_join_small(
    rows: DataFrame, axis: DataFrame, max_inlined: int = MAX_INLINED_MEMBERS
) -> DataFrame:
    """Cross join ``rows`` with a small dimension, such as the periods or date flags.

    ``axis`` is inlined as a literal array and exploded in each task, avoiding a shuffle. If it has more than
    ``max_inlined`` rows, it is hashed into blocks and equi-joined on the block ID instead.
    """
    axis_rows = axis.select(to_json(struct("*"))).limit(max_inlined + 1).collect()
    if len(axis_rows) <= max_inlined:
        axis_json = "[" + ",".join(row[0] for row in axis_rows) + "]"
        return rows.select(
            "*", inline(from_json(lit(axis_json), ArrayType(axis.schema)))
        )
    num_blocks = get_shuffle_partitions(rows.sparkSession)
    replicated_rows = rows.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    bucketed_axis = axis.withColumn(
        "_block", pmod(F.hash(*axis.columns), lit(num_blocks))
    )
    return replicated_rows.join(bucketed_axis, "_block").drop("_block")


def join_date_ranges(
    rows: DataFrame, date_column: str, ranges: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each row to every range that contains its ``date_column``, bounds inclusive. Ranges may overlap.

    Dates are binned at widths of 1, 32, 1,024 days and so on. Each range uses the narrowest width at which it spans
    at most 33 bins, and each row probes its own bin at every width in use. This turns a nested loop join into a hash
    join, and a range that ends in the year 9999 costs no more than a one-month range.
    """

    def get_bin_id(column_name: str) -> Column:
        return call_function("shiftright", unix_date(column_name), col("_width_bits"))

    bin_level = floor(log2(greatest(datediff(end, start), lit(1))) / _BIN_STEP_BITS)
    binned_ranges = (
        ranges.filter(col(start) <= col(end))
        .withColumn("_width_bits", (bin_level * _BIN_STEP_BITS).cast("int"))
        .withColumn("_bin", explode(sequence(get_bin_id(start), get_bin_id(end))))
    )
    small_ranges = small_copy(binned_ranges)
    widths_df = (
        binned_ranges.select("_width_bits").distinct()
        if small_ranges is None
        else small_ranges.select("_width_bits")
    )
    widths = constant_array(sorted({row[0] for row in widths_df.collect()}), "int")
    probes = rows.withColumn("_width_bits", explode(widths)).withColumn(
        "_bin", get_bin_id(date_column)
    )
    candidates = probes.join(broadcast_if_small(binned_ranges), ["_width_bits", "_bin"])
    return candidates.filter(col(date_column).between(col(start), col(end))).drop(
        "_width_bits", "_bin"
    )
