"""Benchmark contamination detection using spaced seeds, which tolerates word substitutions.

Based on Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov et al., "Multiseed Lossless Filtration" (2005). A mask
selects positions from a short run of words, and the hash of the selected words is a seed. Documents and benchmark
items that share a seed are then compared word by word around it. All matching uses Spark SQL expressions.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    stack,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from boothplan.functions import bind_once
from boothplan.llm.texts import row_key, text_or_empty, exclude_rows
from boothplan.operators.joins import join_adaptive_salted, hint_shuffle_hash
from boothplan.operators.small import create_small_dataframe
from boothplan.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of 64-bit blocks (one per row) in the Bloom filter, regardless of benchmark size.
_FILTER_BLOCKS = 1 << 20
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han blocks.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{M}}\p{{N}}]"


def _mask_offsets(mask: str) -> list[int]:
    """Return the word offsets that a mask selects."""
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


def _is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Check that, for any substituted positions, some mask fits in the window and selects only unchanged words."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    mismatch_sets = combinations(range(window), substitutions)
    return all(
        any(placement.isdisjoint(mismatches) for placement in placements)
        for mismatches in mismatch_sets
    )


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Shorter items must match in full, with at most the same mismatch rate. Items with fewer than ``min_words`` words
    are too short to indicate leakage. The masks must be lossless, so seeding prunes candidates without false negatives.
    """

    masks: tuple[str, ...] = ("1110111", "111010011")
    window: int = 13
    substitutions: int = 2
    min_words: int = 5

    def __post_init__(self):
        if not _is_lossless(self.masks, self.window, self.substitutions):
            raise ValueError(
                f"The masks miss an overlap in which {self.substitutions} words are replaced."
            )

    def tolerated(self, num_words: int) -> int:
        """Return the number of mismatches allowed in ``num_words`` aligned words."""
        return num_words * self.substitutions // self.window

    def masks_for(self, num_words: int) -> tuple[str, ...]:
        """Return the configured masks if they are lossless for ``num_words`` aligned words, else a shorter lossless mask."""
        flank = "1" * ((num_words - 1) // 3)
        gapped = (f"{flank}0{flank}",) if flank and self.tolerated(num_words) else ()
        contiguous = ("1" * (num_words // (self.tolerated(num_words) + 1)),)
        return next(
            masks
            for masks in (self.masks, gapped, contiguous)
            if _is_lossless(masks, num_words, self.tolerated(num_words))
        )


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _explode_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return one row per text, ``mask`` and position (``place``), with its ``seed`` and the text's hashed ``words``."""
    position = col("place")
    word_hashes = col("words")

    def build_seed_columns(mask_index: int, mask: str) -> tuple[Column, Column]:
        selected_words = (
            get(word_hashes, position + offset) for offset in _mask_offsets(mask)
        )
        return lit(mask_index), when(
            position + len(mask) <= size(word_hashes),
            xxhash64(lit(mask_index), *selected_words),
        )

    seed_columns = (
        column
        for indexed_mask in enumerate(masks)
        for column in build_seed_columns(*indexed_mask)
    )
    return (
        texts.withColumn(
            "words", transform(_tokenize_words(), lambda word: xxhash64(word))
        )
        .drop("text")
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select("*", stack(lit(len(masks)), *seed_columns).alias("mask", "seed"))
        .filter("seed IS NOT NULL")
    )


def _context_words(window: int, max_lookback: int) -> Column:
    """Return the words of all windows starting up to ``max_lookback`` before a seed, null-padded outside the text."""
    positions = sequence(col("place") - max_lookback, col("place") + window - 1)
    return transform(positions, lambda position: get("words", position))


def _apply_bloom_filter(rows: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Keep rows whose seed may be in ``benchmark_seeds``, using a blocked Bloom filter to drop the rest before any shuffle."""
    block = pmod("seed", lit(_FILTER_BLOCKS)).alias("block")
    bits = reduce(
        Column.bitwiseOR,
        (
            expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
            for shift in (32, 40, 48)
        ),
    )
    bloom = benchmark_seeds.groupBy(block).agg(bit_or(bits).alias("set_bits"))
    return (
        rows.select("*", block)
        .join(broadcast(bloom), "block")
        .filter(col("set_bits").bitwiseAND(bits) == bits)
    )


def _max_matching_words(window: int, max_lookback: int) -> Column:
    """Return the maximum number of words that match between ``found`` and ``expected`` in any single window."""

    def count_max_matches(matches: Column) -> Column:
        windows = (
            F.slice(matches, start + 1, window) for start in range(max_lookback + 1)
        )
        return array_max(
            array(
                *(
                    size(F.filter(window_matches, lambda is_match: is_match))
                    for window_matches in windows
                )
            )
        )

    return bind_once(
        zip_with("found", "expected", lambda left, right: left == right),
        count_max_matches,
    )


def find_too_short_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the benchmark rows with too few words to search for, including null and empty texts."""
    return benchmark.filter(size(_tokenize_words()) < max(seeds.min_words, 1))


def _collect_span_lengths(items: DataFrame, seeds: SpacedSeeds) -> list[int]:
    """Collect the distinct overlap lengths, in words, of the items. Log a warning if any items are too short."""
    counts = dict(items.groupBy("span").count().collect())
    spans = [span for span in counts if span >= max(seeds.min_words, 1)]
    if num_skipped := sum(counts.values()) - sum(map(counts.get, spans)):
        log.warning(
            "%d benchmark items have fewer than %d words and are not searched for",
            num_skipped,
            seeds.min_words,
        )
    return spans or [seeds.window]


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return ``row_key``, ``item_id`` and ``matched_words`` for each document with a verified overlap."""
    items = benchmark.select(
        "item_id",
        "text",
        least(size(_tokenize_words()), lit(seeds.window)).alias("span"),
    )
    masks_by_span = {
        span: seeds.masks_for(span) for span in _collect_span_lengths(items, seeds)
    }
    masks = sorted(set().union(*masks_by_span.values()))
    context_args = seeds.window, seeds.window - min(map(len, masks))
    match_rules = [
        (span, masks.index(m), span - seeds.tolerated(span))
        for span, span_masks in masks_by_span.items()
        for m in span_masks
    ]
    items = (
        _explode_seeds(items, masks)
        .join(
            broadcast(
                create_small_dataframe(
                    docs.sparkSession, match_rules, "span int, mask int, needed int"
                )
            ),
            ["span", "mask"],
        )
        .groupBy("seed", _context_words(*context_args).alias("expected"), "needed")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = materialize(items, "benchmark-seeds")
    candidates = _apply_bloom_filter(
        _explode_seeds(docs.select(row_key(docs).alias("row_key"), "text"), masks),
        items,
    )
    hits = materialize(
        candidates.select(
            "row_key", "seed", _context_words(*context_args).alias("found")
        ),
        "seed-hits",
    )
    return (
        join_adaptive_salted(hits, items, "seed", "inner", ["row_key"])
        .withColumn("matched_words", _max_matching_words(*context_args))
        .filter("matched_words >= needed")
        .groupBy("row_key")
        .agg(
            F.min("item_id").alias("item_id"),
            F.max("matched_words").alias("matched_words"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, smallest overlapping ``item_id`` and maximum ``matched_words``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are alphanumeric runs, compared case-insensitively;
    in scripts without spaces, each character is a word. Positions past the end of either text count as mismatches.
    Items shorter than ``seeds.min_words`` are skipped with a warning; :func:`find_too_short_items` lists them.

    Null and empty texts on either side never match, and clean documents have 0 matched words. Rows with a null or
    duplicate id are each evaluated on their own text. An empty benchmark marks all documents clean, empty ``docs``
    gives an empty result, and other columns are ignored.
    """
    keys = docs.select(row_key(docs).alias("row_key"))
    return keys.join(
        hint_shuffle_hash(_find_overlaps(docs, benchmark, seeds)), "row_key", "left"
    ).select(
        "row_key.doc_id",
        isnotnull("matched_words").alias("contaminated"),
        "item_id",
        zeroifnull("matched_words").alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, returning the rest unchanged with all their columns."""
    return exclude_rows(docs, _find_overlaps(docs, benchmark, seeds))
