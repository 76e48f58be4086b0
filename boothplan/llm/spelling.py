"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Two such words match before their first differing position and again after the edit, so if that position lies in a given
range, they share the prefix and suffix outside it. For each half of the range, Spark uses that prefix and suffix as a
blocking key, recursively splits the range of oversized blocks, and searches each block with ``bit_slices``. Every
matching pair is found in exactly one block, so pairs are counted per block and never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from boothplan.llm.batches import run_offsets
from boothplan.llm.bit_slices import find_near_matches_in_blocks
from boothplan.llm.texts import lower_ascii, text_or_empty
from boothplan.operators.graphs import resolve_chain_ends
from boothplan.operators.joins import hint_shuffle_hash, materialize_lookup
from boothplan.operators.reshape import union_all
from boothplan.scratch import materialize
from boothplan.session import add_package_to_worker_path

LETTER = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
BLOCK_WORDS = 512

_BLOCK_KEYS = ("length", "edit_from", "edit_to", "block")
_NEIGHBOUR_SCHEMA = "word string, n_near long, nearest string, nearest_n long"


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` Latin letters, with A-Z lowercased.

    Null and empty texts produce no words, long texts are not truncated, duplicate rows produce duplicate words, and
    other columns are ignored.
    """
    # Lowercase the text first. Lowercasing each word would be re-evaluated in every filter the optimizer pushes down.
    tokens = regexp_extract_all(
        lower_ascii(text_or_empty()), lit(f"{LETTER}{{{min_length},}}"), 0
    )
    return docs.select("doc_id", explode(tokens).alias("word"))


def build_vocabulary(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each non-null ``word`` that meets ``min_length`` (in code points) and ``min_count``, with its count ``n``."""
    counts = (
        words.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def _split_edit_ranges(entries: DataFrame) -> DataFrame:
    """Emit one row per half of each entry's edit range, hashing the prefix and suffix outside it into ``block``."""
    midpoint = "int((edit_from + edit_to) div 2)"
    return entries.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, edit_from, {midpoint}, {midpoint}, edit_to) AS (edit_from, edit_to)",
    ).withColumn(
        "block",
        expr(
            "xxhash64(length, edit_from, edit_to, left(word, edit_from), right(word, length - edit_to))"
        ),
    )


def _in_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Assign words to blocks. ``length`` is that of the shorter word in a pair, so each word is emitted for two lengths.

    Only a block with a single-position edit range can exceed ``block_words``, and the alphabet bounds its size.
    """
    entries = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    entries = entries.filter("length >= 0").selectExpr(
        "*", "0 AS edit_from", "length + 1 AS edit_to"
    )
    finalized = []
    while True:
        entries = _split_edit_ranges(entries)
        block_sizes = entries.filter("edit_to - edit_from > 1").groupBy("block").count()
        oversized_blocks = materialize_lookup(
            block_sizes.filter(col("count") > block_words).select("block"),
            "crowded-blocks",
        )
        if oversized_blocks.isEmpty():
            return union_all([*finalized, entries])
        finalized.append(entries.join(oversized_blocks, "block", "left_anti"))
        entries = materialize(
            entries.join(oversized_blocks, "block", "left_semi"), "crowded-words"
        )


def _group_boundaries(batch: pa.RecordBatch, keys: tuple[str, ...]) -> np.ndarray:
    return np.unique(
        np.concatenate([run_offsets(batch[key].to_numpy()) for key in keys])
    )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that each batch has a single ``length`` and no block spans two batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_block_start = _group_boundaries(batch, _BLOCK_KEYS)[-2]
        bounds, carryover = _group_boundaries(batch[:last_block_start], ("length",)), [
            batch[last_block_start:]
        ]
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))
    yield from carryover


def _drop_singleton_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop single-entry blocks. Their words need no comparison, however long they are."""
    block_sizes = np.diff(_group_boundaries(batch, _BLOCK_KEYS))
    return batch.filter((block_sizes > 1).repeat(block_sizes))


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, map(_drop_singleton_blocks, _rebatch_by_block(batches))):
        words = batch["word"]
        edit_range = (batch["edit_from"].to_numpy(), batch["edit_to"].to_numpy())
        counts, first_matches = find_near_matches_in_blocks(
            words,
            batch["length"][0].as_py(),
            _group_boundaries(batch, _BLOCK_KEYS),
            *edit_range,
        )
        matched_indices = np.flatnonzero(counts)
        nearest = {
            "nearest": words.take(first_matches[matched_indices]),
            "nearest_n": batch["n"].take(first_matches[matched_indices]),
        }
        yield pa.record_batch(
            {
                "word": words.take(matched_indices),
                "n_near": counts[matched_indices],
                **nearest,
            }
        )


def find_edit_neighbours(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """For each word with neighbours at edit distance 1, return their count ``n_near`` and the most frequent, ``nearest``.

    Frequency ties are broken by code point order. ``block_words`` does not affect the result.
    """
    add_package_to_worker_path(vocabulary.sparkSession)
    block_matches = (
        _in_blocks(vocabulary, block_words)
        .repartition("block")
        .sortWithinPartitions(*_BLOCK_KEYS, desc("n"), "word")
        .mapInArrow(_search_blocks, _NEIGHBOUR_SCHEMA)
    )
    best_match = F.min(struct(-col("nearest_n"), "nearest", "nearest_n"))
    totals = block_matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_match.alias("best")
    )
    return totals.select("word", "n_near", "best.nearest", "best.nearest_n")


def group_variants(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to a vocabulary of distinct ``word`` values with counts ``n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the most frequent
    neighbour (ties broken by code point order) if it occurs at least ``dominance`` times as often as the word, and null
    otherwise. ``root`` is the end of the chain of forms, or the word itself if it has no form. Words may be of any length
    and script. An empty vocabulary produces no rows, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could run in circles."
        )
    vocabulary = materialize(
        vocabulary.select("word", col("n").cast("long")), "vocabulary"
    )
    has_form = col("nearest_n") >= dominance * col("n")
    forms = vocabulary.join(
        hint_shuffle_hash(find_edit_neighbours(vocabulary, block_words)), "word", "left"
    ).select(
        "word",
        when(has_form, col("nearest")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(has_form, col("nearest_n")).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    roots = resolve_chain_ends(
        forms.filter("form IS NOT NULL").selectExpr("word AS node", "form AS successor")
    )
    with_roots = forms.join(
        hint_shuffle_hash(roots.withColumnRenamed("node", "word")), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(chain_end, word) AS root", "n", "n_near", "form_n"
    )
