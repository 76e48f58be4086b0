"""Count tokens for a unigram tokenizer (Kudo, 2018) without materializing the token sequence.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi recursion then tracks only the best
score and its token count at each position, so no backtracking is needed. The rules match the unigram encoders of
SentencePiece and ``tokenizers``: ties go to the longest final piece, and an unknown character scores 10 below the
lowest-scoring piece. With byte fallback, an unknown character counts as one token per UTF-8 byte; without it,
consecutive unknown characters count as one token. Scores are summed in double precision, as in ``tokenizers``.
"""

import re
import sys
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from boothplan.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    chunk_texts,
    apply_text_udf,
    expand_ranges,
    find_true_runs,
    array_from_buffer,
)

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Texts are processed in large chunks so that most words repeat. The distinct words are processed in small chunks.
_TEXT_CHUNK_BYTES = 8 << 20
_WORD_CHUNK_BYTES = 64 << 10
# The lowest code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def _argsort_by_depth(depths: np.ndarray) -> np.ndarray:
    """Return a stable argsort by depth. Casting to the narrowest dtype gives a linear-time sort for short words."""
    return np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )


class UnigramCounter:
    """Count tokens using a SentencePiece model's pieces, scores and normalization. Lookup tables are built lazily."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> dict[str, float]:
        """Map each non-special piece to its score, with ``SPACE_MARK`` replaced by a plain space."""
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(piece_id).replace(
                SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in regular_ids
        }

    @cached_property
    def _matcher(self) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
        """The automaton for multi-character pieces, with their lengths and scores."""
        multi_char_pieces = {
            piece: score for piece, score in self._pieces.items() if len(piece) > 1
        }
        automaton = ahocorasick.Automaton()
        for index, piece in enumerate(multi_char_pieces):
            automaton.add_word(piece, index)
        automaton.make_automaton()
        return (
            automaton,
            np.fromiter(map(len, multi_char_pieces), np.int64),
            np.fromiter(multi_char_pieces.values(), np.float64),
        )

    @cached_property
    def _unknown_score(self) -> float:
        return min(self._pieces.values()) - UNKNOWN_PENALTY

    @cached_property
    def _character_scores(self) -> np.ndarray:
        """Single-character scores, indexed by code point. Every position has one, so no search is needed."""
        scores = np.full(sys.maxunicode + 1, self._unknown_score)
        single_char_scores = {
            ord(piece): score
            for piece, score in self._pieces.items()
            if len(piece) == 1
        }
        scores[list(single_char_scores)] = list(single_char_scores.values())
        return scores

    @cached_property
    def _has_byte_pieces(self) -> bool:
        return any(map(self._processor.is_byte, range(len(self._processor))))

    @cached_property
    def _pieces_span_words(self) -> bool:
        return (
            any(re.search("[^ ] ", piece) for piece in self._pieces)
            or " " not in self._pieces
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count. If no piece spans words, each distinct word is segmented only once."""
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        text_bytes = TextBytes(pa.array(normalized, pa.string()), terminator=b"")
        is_boundary = np.zeros(len(text_bytes.data) + 1, bool)
        is_boundary[find_true_runs(text_bytes.data == ord(" "))[0]] = (
            not self._pieces_span_words
        )
        is_boundary[text_bytes.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = array_from_buffer(
            text_bytes.data, word_offsets, pa.string()
        ).dictionary_encode()
        distinct_words = words.dictionary
        counts = np.concatenate(
            [
                self._viterbi(distinct_words[chunk])
                for chunk in chunk_texts(distinct_words, _WORD_CHUNK_BYTES)
            ]
        )
        return pa.array(
            np.diff(
                sizes_to_offsets(counts[words.indices.to_numpy()])[
                    np.searchsorted(word_offsets, text_bytes.bounds)
                ]
            )
        )

    def _matches(
        self, chars: str, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end position, length and score of each multi-character match within a word, sorted by depth."""
        automaton, lengths, scores = self._matcher
        matches = chain.from_iterable(automaton.iter(chars) if len(automaton) else ())
        match_ends, piece_indices = np.fromiter(matches, np.int64).reshape(-1, 2).T
        within_word = np.flatnonzero(lengths[piece_indices] <= depths[match_ends] + 1)
        within_word = within_word[_argsort_by_depth(depths[match_ends[within_word]])]
        return (
            match_ends[within_word],
            lengths[piece_indices[within_word]],
            scores[piece_indices[within_word]],
        )

    def _viterbi(self, words: pa.Array) -> np.ndarray:
        """Return the token counts of non-empty words. Each vectorized step advances all words by one character."""
        chars = TextBytes(words, terminator=b"").data.tobytes().decode()
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        word_lengths = pc.utf8_length(words).to_numpy()
        depths = expand_ranges(np.zeros_like(word_lengths), word_lengths)
        char_scores = self._character_scores[code_points]
        match_ends, match_lengths, match_scores = self._matches(chars, depths)
        is_unknown = char_scores == self._unknown_score
        extra_bytes = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points, side="right"
        ) * (is_unknown & self._has_byte_pieces)
        is_fusable = is_unknown & (not self._has_byte_pieces)

        # Allocate one state after each character, plus an initial state before each word.
        states = (
            np.arange(len(chars)) + np.repeat(np.arange(len(words)), word_lengths) + 1
        )
        best_scores = np.zeros(len(chars) + len(words))
        counts, last_length, in_unknown_run = (
            np.zeros(len(best_scores), dtype) for dtype in (int, int, bool)
        )
        chars_by_depth = _argsort_by_depth(depths)
        end_states = states[match_ends]
        char_offsets = sizes_to_offsets(np.bincount(depths)).tolist()
        match_offsets = np.searchsorted(
            depths[match_ends], np.arange(len(char_offsets))
        ).tolist()
        for char_range, match_range in zip(
            pairwise(char_offsets), pairwise(match_offsets)
        ):
            positions = chars_by_depth[slice(*char_range)]
            matches = slice(*match_range)
            current = states[positions]
            path_scores = (
                best_scores[end_states[matches] - match_lengths[matches]]
                + match_scores[matches]
            )
            best_scores[current], last_length[current] = (
                best_scores[current - 1] + char_scores[positions],
                1,
            )
            np.maximum.at(best_scores, end_states[matches], path_scores)
            np.maximum.at(
                last_length,
                end_states[matches],
                match_lengths[matches]
                * (path_scores == best_scores[end_states[matches]]),
            )
            is_single_char = last_length[current] == 1
            in_unknown_run[current] = is_single_char & is_fusable[positions]
            added_tokens = (
                1
                + is_single_char * extra_bytes[positions]
                - (in_unknown_run[current] & in_unknown_run[current - 1])
            )
            counts[current] = counts[current - last_length[current]] + added_tokens
        return counts[states[np.cumsum(word_lengths) - 1]]


def count_pieces(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, using a SentencePiece model file. Requires no shuffle.

    The file's pieces and scores are interpreted as a unigram model. For other model types, the result is the token
    count of the highest-scoring segmentation over the vocabulary, which may differ from the model's own encoder.

    Null and empty texts have 0 tokens, and no BOS or EOS token is added. Time and memory are linear in text length,
    but the work is vectorized across words, so a long run without spaces is about 20 times slower per byte than prose.
    Rows with null or duplicate IDs are each counted, empty input returns no rows, and other columns are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        UnigramCounter(Path(model_path).read_bytes())
    )
    counts = apply_text_udf(
        lambda texts: counter.value.count(texts), "long", "text", _TEXT_CHUNK_BYTES
    )
    return docs.select("doc_id", counts.alias("n_tokens"))
