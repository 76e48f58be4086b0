"""Count the tokens in a corpus, and sum per-token values from a lookup table for each text.

A model's token table grows with the corpus, so it stays a DataFrame. Its most frequent tokens, up to a byte limit,
are broadcast and resolve most lookups map-side. Only rare tokens are shuffled to join the rest of the table, and
because they are rare they create no hot keys. The sums do not depend on the frequency cutoff.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from boothplan.llm.batches import (
    sizes_to_offsets,
    chunk_texts,
    to_list_array,
    apply_text_udf,
    hash_tokens,
)
from boothplan.llm.texts import text_or_empty
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import MAX_BROADCAST_BYTES
from boothplan.scratch import materialize
from boothplan.session import add_package_to_worker_path

_MAX_BUFFERED_COUNTS = 1_000_000
_COUNT_CHUNK_BYTES = 1 << 20
_BUCKETS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Tokenizer:
    """Split each text in a batch into a non-empty list of tokens of Spark type ``long`` or ``string``."""

    split: Callable[[pa.Array], pa.ListArray]
    token_type: str


@dataclass(frozen=True)
class TokenTable:
    """Materialized ``rows`` with a ``token``, its corpus frequency ``uses``, and any double columns to sum."""

    tokenizer: Tokenizer
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the value columns to sum."""
        return [name for name in self.rows.columns if name not in ("token", "uses")]


def _count_tokens_by_chunk(
    batch: pa.RecordBatch, tokenizer: Tokenizer
) -> Iterator[pa.Table]:
    """Yield token counts per chunk, separately for training and non-training texts."""
    for is_training in (True, False):
        texts = batch["text"].filter(pc.equal(batch["learn"], is_training))
        for rows in chunk_texts(texts, _COUNT_CHUNK_BYTES):
            tokens = pa.table({"token": tokenizer.split(texts[rows]).flatten()})
            token_counts = tokens.group_by("token", use_threads=False).aggregate(
                [([], "count_all")]
            )
            frequencies = token_counts["count_all"].to_numpy()
            yield pa.table(
                {
                    "token": token_counts["token"],
                    "uses": frequencies,
                    "count": frequencies * is_training,
                }
            )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, training_filter: Column
) -> DataFrame:
    """Count each distinct ``token`` in all texts (``uses``) and in those matching ``training_filter`` (``count``)."""
    add_package_to_worker_path(docs.sparkSession)

    def merge_counts(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        by_token = pa.concat_tables(buffer).group_by("token", use_threads=False)
        sums = by_token.aggregate([("uses", "sum"), ("count", "sum")])
        return sums.rename_columns(
            {"uses_sum": "uses", "count_sum": "count"}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in (
            counts
            for batch in batches
            for counts in _count_tokens_by_chunk(batch, tokenizer)
        ):
            buffer.append(counts)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    texts = docs.select(
        text_or_empty().alias("text"),
        coalesce(training_filter, lit(False)).alias("learn"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"token {tokenizer.token_type}, uses long, count long"
    )
    totals = partial_counts.groupBy("token").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )
    return materialize(totals, "token-counts")


def _broadcast_frequency_cutoff(table: TokenTable, max_bytes: int) -> int:
    """Return the lowest bucketed ``uses`` cutoff such that the rows above it fit in ``max_bytes``."""
    token_bytes = (
        octet_length("token") if table.tokenizer.token_type == "string" else lit(0)
    )
    buckets = table.rows.groupBy(floor(log2("uses") * _BUCKETS_PER_DOUBLING)).agg(
        F.max("uses").alias("uses"),
        F.sum(token_bytes + 8 * (1 + len(table.values))).alias("size"),
    )
    for bucket in sorted(buckets.collect(), reverse=True):
        max_bytes -= bucket["size"]
        if max_bytes < 0:
            return bucket["uses"]
    return 0


class _FrequentTokenLookup:
    """A linear-probing hash table over a token table's broadcast rows, with vectorized lookups."""

    def __init__(self, rows: pa.Table, value_columns: Sequence[str]):
        rows = rows.sort_by([("uses", "descending")])
        self._tokens = rows["token"].combine_chunks()
        self._slot_bits = len(rows).bit_length() + 2
        # Append a 0 to each value column as the default for missing tokens (index -1).
        self._values = {
            name: np.append(rows[name].to_numpy(), 0.0) for name in value_columns
        }

    def _home_slots(self, tokens: pa.Array) -> np.ndarray:
        return (hash_tokens(tokens) >> 64 - self._slot_bits).view(np.int64)

    @cached_property
    def _row_in_slot(self) -> np.ndarray:
        home_slots = self._home_slots(self._tokens)
        ranks = np.arange(len(self._tokens))
        slot_order = np.argsort(home_slots, kind="stable")
        hash_table = np.full((1 << self._slot_bits) + len(home_slots), -1, np.int32)
        hash_table[np.maximum.accumulate(home_slots[slot_order] - ranks) + ranks] = (
            slot_order
        )
        return hash_table

    def _rows_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the row index of each token, or -1 if it is missing."""
        slots = self._home_slots(tokens)
        rows = np.empty(len(tokens), np.int64)
        pending = np.arange(len(tokens))
        while len(pending):
            rows[pending] = candidates = self._row_in_slot.take(slots)
            is_collision = pc.not_equal(
                self._tokens.take(pa.array(candidates, mask=candidates < 0)), tokens
            )
            collisions = pc.indices_nonzero(is_collision).to_numpy().view(np.int64)
            tokens = tokens.take(collisions)
            slots = slots[collisions] + 1
            pending = pending[collisions]
        return rows

    def sums(self, token_lists: pa.ListArray) -> pa.StructArray:
        tokens = token_lists.flatten()
        offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
        row_indices = self._rows_of(tokens)
        sums = [
            np.add.reduceat(values[row_indices], offsets[:-1])
            for values in self._values.values()
        ]
        misses = np.flatnonzero(row_indices < 0)
        rare_tokens = to_list_array(
            tokens.take(misses), np.diff(np.searchsorted(misses, offsets))
        )
        return pa.StructArray.from_arrays([*sums, rare_tokens], [*self._values, "rare"])


def _sum_frequent_tokens(table: TokenTable, frequent_tokens: DataFrame) -> Column:
    """Return a struct column with each text's sums over its frequent tokens and a list of its ``rare`` tokens."""
    lookup = frequent_tokens.sparkSession.sparkContext.broadcast(
        _FrequentTokenLookup(frequent_tokens.toArrow(), table.values)
    )
    tokenize = table.tokenizer.split
    fields = [
        *(f"{name} double" for name in table.values),
        f"rare array<{table.tokenizer.token_type}>",
    ]
    return apply_text_udf(
        lambda texts: lookup.value.sums(tokenize(texts)), ", ".join(fields), "text"
    )


def sum_over_tokens(
    docs: DataFrame,
    tables: Sequence[TokenTable],
    keep_columns: Sequence[Column],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``keep_columns`` for each row, plus each table's value columns summed over the text's tokens.

    The texts are scanned once for all tables. Tokens missing from a table contribute 0.
    """
    cutoffs = [_broadcast_frequency_cutoff(table, broadcast_bytes) for table in tables]
    frequent_sums = [
        _sum_frequent_tokens(table, table.rows.filter(col("uses") > cutoff)).alias(
            f"part_{index}"
        )
        for index, (table, cutoff) in enumerate(zip(tables, cutoffs))
    ]
    # Materialize the row IDs before anything depends on them, so a task retry cannot change them.
    with_row_ids = docs.select(
        struct(*keep_columns).alias("kept"), *frequent_sums
    ).withColumn("row", monotonically_increasing_id())
    result = partial_sums = materialize(with_row_ids, "partial-sums")
    totals = []
    for index, (table, cutoff) in enumerate(zip(tables, cutoffs)):
        rare_sums = (
            partial_sums.select("row", explode(f"part_{index}.rare").alias("token"))
            .join(hint_shuffle_hash(table.rows.filter(col("uses") <= cutoff)), "token")
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in table.values))
        )
        result = result.join(hint_shuffle_hash(rare_sums), "row", "left")
        totals += [
            (col(f"part_{index}.{name}") + zeroifnull(name)).alias(name)
            for name in table.values
        ]
    return result.select("kept.*", *totals)
