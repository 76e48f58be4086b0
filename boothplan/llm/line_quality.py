"""Document quality scoring with a linear-chain CRF that labels every line good or bad.

Features describe the surface form of a line and its adjacent lines, never their vocabulary, so one model works for
all languages that separate words with spaces. A document's score is the expected fraction of its bytes that are in
good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, posexplode, xxhash64

from boothplan.functions import ColumnOrName
from boothplan.llm import batches
from boothplan.llm.batches import (
    TextBytes,
    list_array_to_matrix,
    to_list_array,
    matrix_to_list_array,
    apply_text_udf,
    find_true_runs,
)
from boothplan.llm.chain_crf import ChainCrf
from boothplan.llm.texts import sample_labelled_documents

MIN_SCORE = 0.3

# Whitespace, uppercase, digits, punctuation, emphasis, separators and markup. All other bytes share an eighth class.
_BYTE_CLASSES = (
    batches.WHITE_SPACE,
    batches.UPPERCASE,
    batches.DIGITS,
    b".,;:",
    b"!?",
    b"|/\\_=~",
    b"#*$%&<>{}[]@^+",
)
_BYTE_TO_CLASS = np.select(
    [batches.make_byte_mask(members) for members in _BYTE_CLASSES], range(7), 7
).astype(np.uint8)
_SPACE, _CAPITAL = 0, 1
_NUM_LINE_FEATURES = 13
_HASH_BITS = 36
_LINES_PER_RUN = 2


def _is_duplicate_in_group(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag each element whose hash already occurred earlier in the same group."""
    keys = groups << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


@dataclass(frozen=True)
class Lines:
    """The non-blank lines in a batch of texts, each with its source row, non-whitespace byte count and features."""

    rows: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @property
    def opens(self) -> np.ndarray:
        """Boolean mask marking the first line of each text."""
        return np.diff(self.rows, prepend=-1) != 0

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract per-line features. Ratios are square-root transformed to separate small values from zero."""
        text_bytes = TextBytes(texts)
        classes = _BYTE_TO_CLASS.take(text_bytes.data)
        starts, ends = find_true_runs(classes != _SPACE)
        word_offsets = np.unique(
            np.append(
                0, np.searchsorted(starts, np.flatnonzero(text_bytes.data == ord("\n")))
            )
        )
        first_words = word_offsets[:-1]
        last_words = word_offsets[1:] - 1
        word_counts = np.diff(word_offsets)
        word_to_line = np.repeat(np.arange(len(word_counts)), word_counts)
        sizes = np.add.reduceat(ends - starts, first_words)
        rows = text_bytes.text_of(starts[first_words])
        hashes = text_bytes.hashes(starts, ends)

        class_bins = (
            np.repeat(8 * np.arange(len(word_counts)), sizes)
            + classes[classes != _SPACE]
        )
        class_ratios = (
            np.bincount(class_bins, minlength=8 * len(word_counts)).reshape(-1, 8)[
                :, 1:7
            ]
            / sizes[:, None]
        )
        repeats_previous_word = hashes == np.roll(hashes, 1)
        repeats_previous_word[first_words] = False
        features = [
            *np.sqrt(class_ratios.T),
            np.sqrt(
                np.bincount(word_to_line, repeats_previous_word, len(word_counts))
                / word_counts
            ),
            np.bincount(
                word_to_line,
                _is_duplicate_in_group(word_to_line, hashes),
                len(word_counts),
            )
            / word_counts,
            np.log(word_counts / 30) / 4,
            np.log(sizes / word_counts / 5),
            classes[starts[first_words]] == _CAPITAL,
            text_bytes.data[ends[last_words] - 1] == ord("."),
            _is_duplicate_in_group(
                rows, text_bytes.hashes(starts[first_words], ends[last_words])
            ),
        ]
        return cls(rows, sizes, np.column_stack(features))


def add_neighbour_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Extend line features with deltas to the previous and next line, first/last line flags and a bias term."""
    is_last = np.roll(is_first, -1)
    prev_delta = np.where(is_first[:, None], 0, np.roll(features, 1, axis=0) - features)
    next_delta = np.where(is_last[:, None], 0, np.roll(features, -1, axis=0) - features)
    return np.column_stack(
        [
            4 * features,
            prev_delta,
            next_delta,
            is_first,
            is_last,
            np.ones(len(features)),
        ]
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 50_000,
) -> ChainCrf:
    """Train on the ``quality`` column of ``labels``, sampling at most ``max_documents`` and ``max_lines``.

    Lines inherit the label of their document. Single-label sequences would teach the model that labels never change,
    so documents are split into short runs of lines, and about half of the runs are appended to the preceding run in
    the sample. Without any labelled lines, the model predicts 0.5 for every line.
    """

    def extract_line_features(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        return to_list_array(
            matrix_to_list_array(lines.features),
            np.bincount(lines.rows, minlength=len(texts)),
        )

    sample = (
        sample_labelled_documents(docs, labels, "quality", max_documents)
        .select(
            xxhash64("draw", "text").alias("draw"),
            "label",
            posexplode(
                apply_text_udf(extract_line_features, "array<array<double>>", "text")
            ).alias("line", "features"),
        )
        .withColumn("draw", xxhash64("draw", floor(col("line") / _LINES_PER_RUN)))
        .orderBy("draw", "line")
        .limit(max_lines)
        .toArrow()
    )
    is_first = (sample["line"].to_numpy() % _LINES_PER_RUN == 0) & (
        sample["draw"].to_numpy() % 2 == 0
    )
    is_first[:1] = True
    features = add_neighbour_features(
        list_array_to_matrix(sample["features"], _NUM_LINE_FEATURES), is_first
    )
    return ChainCrf.fit(features, is_first, sample["label"].to_numpy())


def _predict_line_quality(texts: pa.Array, model: ChainCrf) -> tuple[Lines, np.ndarray]:
    lines = Lines.of(texts)
    return lines, model.marginals(
        add_neighbour_features(lines.features, lines.opens), lines.opens
    )


def line_scores(model: ChainCrf, text: ColumnOrName = "text") -> Column:
    """Return the probability that each non-blank line is good, as an array in line order."""

    def score_batch(texts: pa.Array) -> pa.Array:
        lines, good_probs = _predict_line_quality(texts, model)
        return to_list_array(good_probs, np.bincount(lines.rows, minlength=len(texts)))

    return apply_text_udf(score_batch, "array<double>", text)


def quality_score(model: ChainCrf, text: ColumnOrName = "text") -> Column:
    """Return the length-weighted mean of :func:`line_scores`, from 0 to 1.

    The score depends only on the text, so duplicates score the same and other columns are ignored. Null, empty and
    blank texts score 0. A text of n lines takes O(n log n) time, and empty input returns no scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines, good_probs = _predict_line_quality(texts, model)
        good_bytes = np.bincount(lines.rows, lines.sizes * good_probs, len(texts))
        return pa.array(
            good_bytes / np.maximum(np.bincount(lines.rows, lines.sizes, len(texts)), 1)
        )

    return apply_text_udf(score_batch, "double", text)


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged and including duplicates. Blank texts are dropped."""
    return docs.filter(quality_score(model) >= min_score)
