"""Exact text metrics and the quality rules built on them, as row-level Spark SQL expressions that need no shuffle.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A, excluding the English-specific ones.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from boothplan.functions import bind_once
from boothplan.llm.rule_cascade import Rules, apply_cascade
from boothplan.llm.texts import WORD_PATTERN, text_or_empty, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MEAN_WORD_LENGTHS = (2, 15)
MAX_SYMBOLS_PER_WORD = 0.1
MAX_EXCLAMATIONS_PER_WORD = 0.25
MAX_DUPLICATE_LINE_SHARE = 0.6
MAX_UPPERCASE_SHARE = 0.5
MAX_DIGIT_SHARE = 0.5
MAX_BULLET_LINE_SHARE = 0.9
MAX_ELLIPSIS_LINE_SHARE = 0.3

_SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\v\f\r"
_NGRAM_SIZE = 3


def _count_ascii(text: Column, characters: str) -> Column:
    """Count occurrences of the given ASCII characters. Literal replacement is faster than a regex."""
    stripped = text
    for character in characters:
        stripped = replace(stripped, lit(character))
    return octet_length(text) - octet_length(stripped)


def _count_matching(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def filter_sorted(sorted_values: Column) -> Column:
        def keep_adjacent_duplicates(keys: Column) -> Column:
            return F.filter(
                sorted_values,
                lambda _, i: keys[i].isin(get(keys, i - 1), get(keys, i + 1)),
            )

        return bind_once(transform(sorted_values, key), keep_adjacent_duplicates)

    return bind_once(sort_array(values), filter_sorted)


def _count_words_in_repeated_ngrams(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are tagged with their position and sorted by hash. Only the few with matching hashes are then sorted by
    their text to rule out collisions.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [all_words[position + offset] for offset in range(_NGRAM_SIZE)]

    def to_tagged_ngram(tagged_hash: Column) -> Column:
        position = tagged_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        return concat_ws(" ", *get_ngram(position), position.cast("string"))

    def get_word_positions(ngram: Column) -> Column:
        return bind_once(
            substring_index(ngram, " ", -1).cast("int"),
            lambda i: sequence(i, i + _NGRAM_SIZE - 1),
        )

    starts = sequence(lit(0), size(all_words) - _NGRAM_SIZE)
    tagged_hashes = transform(
        starts,
        lambda position: shiftleft(xxhash64(*get_ngram(position)), 32) + position,
    )
    candidates = transform(
        _filter_duplicates_by_key(tagged_hashes, lambda x: shiftright(x, 32)),
        to_tagged_ngram,
    )
    repeated_ngrams = _filter_duplicates_by_key(
        candidates, lambda ngram: substring_index(ngram, " ", _NGRAM_SIZE)
    )
    covered_positions = array_distinct(
        flatten(transform(repeated_ngrams, get_word_positions))
    )
    return when(size(all_words) > _NGRAM_SIZE, size(covered_positions)).otherwise(0)


def compute_text_metrics(text: Column, all_words: Column) -> dict[str, Column]:
    """Compute the five count metrics from a non-null text and its words.

    ``n_words`` counts words, ``word_chars`` the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by
    a trigram that occurs more than once.
    """
    metrics = {
        "n_words": size(all_words),
        "word_chars": length(text) - _count_ascii(text, _WHITE_SPACE),
        "n_symbols": _count_matching(text, _SYMBOLS),
        "n_dup_lines": bind_once(
            _split_nonblank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": bind_once(all_words, _count_words_in_repeated_ngrams),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def base_rules(metrics: Mapping[str, Column]) -> Rules:
    """Return the baseline rules for any corpus, which reject texts that are too short or mostly repetitive."""
    return {
        "too_short": metrics["n_words"] < MIN_WORDS,
        "repetitive": 100 * metrics["n_repeat_words"]
        > MAX_REPEAT_PERCENT * metrics["n_words"],
    }


def standard_rules(metrics: Mapping[str, Column] | None = None) -> Rules:
    """Return all rules for the ``text`` column. Without precomputed ``metrics``, each computes only what it needs."""
    text = text_or_empty()
    metrics = metrics or compute_text_metrics(text, words(text))
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    n_lines = size(_split_nonblank_lines(text))
    min_mean_length, max_mean_length = MEAN_WORD_LENGTHS

    def exceeds_line_share(count: Column, max_share: float) -> Column:
        return bind_once(count, lambda n: (n > 0) & (n > max_share * n_lines))

    n_bullets = regexp_count(concat(lit("\n"), text), lit(r"\n[ \t]*+[-*•]"))
    n_ellipses = regexp_count(
        replace(text, lit("..."), lit("…")), lit(r"…[ \t\r]*+(?:\n|\z)")
    )
    return {
        **base_rules(metrics),
        "odd_word_length": ~word_chars.between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
        "symbols": metrics["n_symbols"] > MAX_SYMBOLS_PER_WORD * n_words,
        "exclamations": _count_ascii(text, "!") > MAX_EXCLAMATIONS_PER_WORD * n_words,
        "capitals": _count_matching(text, r"\p{Lu}") > MAX_UPPERCASE_SHARE * word_chars,
        "digits": _count_matching(text, "0-9") > MAX_DIGIT_SHARE * word_chars,
        "duplicate_lines": exceeds_line_share(
            metrics["n_dup_lines"], MAX_DUPLICATE_LINE_SHARE
        ),
        "bullet_lines": exceeds_line_share(n_bullets, MAX_BULLET_LINE_SHARE),
        "ellipsis_lines": exceeds_line_share(n_ellipses, MAX_ELLIPSIS_LINE_SHARE),
    }


def build_quality_report(docs: DataFrame, sample_rows: int = 2_000) -> DataFrame:
    """Return ``doc_id``, the five metrics, ``base_failed``, ``rejected_by`` and ``kept`` for each document.

    To filter without the report, pass :func:`standard_rules` to ``apply_cascade``, which also skips the expensive
    metrics for documents that are already rejected. A null or empty text gets zero for every metric and is rejected
    as too short. The cost per text is O(n log n) in its word count. Rows with a null or duplicate id are reported
    like any other, empty input produces an empty report, and other columns are ignored.
    """
    tokenized = docs.select(
        "doc_id", text_or_empty().alias("text"), words("text").alias("words")
    )
    metrics = compute_text_metrics(col("text"), col("words"))
    metric_columns = {name: col(name) for name in metrics}
    too_short, repetitive = base_rules(metric_columns).values()
    evaluated = apply_cascade(
        tokenized.withColumns(metrics), standard_rules(metric_columns), sample_rows
    )
    return evaluated.select(
        "doc_id",
        *metrics,
        (too_short | repetitive).alias("base_failed"),
        "rejected_by",
        "kept",
    )
