"""Find words at edit distance 1, comparing 64 at a time with a bit-sliced positional index.

The index holds one bitset over the words for each position and character. Scanning a word character by character
then takes a few ANDs and ORs per machine word, as in Wu and Manber, "Fast Text Searching Allowing Errors" (1992), but
with one bit per vocabulary word instead of per pattern character. One bitset tracks the words that match exactly so
far. On their first mismatch, words move to three one-error bitsets (substitution, insertion and deletion), which
continue matching against the slices for the same, next and previous position respectively.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boothplan.llm.batches import sizes_to_offsets, expand_ranges

_LANE_BITS = 64
_ALL_ONES = ~np.uint64(0)


def _encode_char_matrix(words: pa.Array, width: int) -> np.ndarray:
    """Encode words as a matrix with a row per position and a column per word. Character ids start at 1; 0 is padding."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    char_ids = np.zeros((len(words), width), np.int32)
    char_ids[np.arange(width) < lengths[:, None]] = (
        np.unique(code_points, return_inverse=True)[1] + 1
    )
    return np.ascontiguousarray(char_ids.T)


def _build_bit_slices(char_ids: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a bitset per character, marking the words that have that character at a single position."""
    lanes, bits = np.divmod(
        np.arange(len(char_ids), dtype=np.uint64), np.uint64(_LANE_BITS)
    )
    slices = np.zeros((alphabet_size, lanes[-1] + 1), np.uint64)
    np.add.at(slices, (char_ids, lanes), np.uint64(1) << bits)
    return slices


def _mask_from_bit(start_bit: np.ndarray) -> np.ndarray:
    """Return lane masks with all bits set from ``start_bit`` upward. ``start_bit`` may be negative or past the lane."""
    return np.where(
        start_bit < _LANE_BITS,
        _ALL_ONES << start_bit.clip(0, _LANE_BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def find_near_matches_in_blocks(
    words: pa.Array,
    length: int,
    block_offsets: np.ndarray,
    edit_start: np.ndarray,
    edit_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's near-match count within its block and the first match's index, or ``len(words)`` if none.

    Words have ``length`` or ``length + 1`` code points, and blocks are contiguous. Two words are a near match if
    they differ by one inserted, deleted or substituted code point, the shorter has exactly ``length`` code points,
    and their first mismatch is at a position in ``[edit_start, edit_end)``.
    """
    char_ids = _encode_char_matrix(words, length + 3)
    alphabet_size = char_ids.max() + 1
    block_sizes = np.diff(block_offsets)
    starts = block_offsets[:-1].repeat(block_sizes)
    ends = block_offsets[1:].repeat(block_sizes)
    # Each word scans only the lanes that overlap its block. The bitsets below have one entry per such (word, lane).
    lane_counts = (ends - 1) // _LANE_BITS - starts // _LANE_BITS + 1
    word_ids = np.arange(len(words)).repeat(lane_counts)
    lanes = expand_ranges(starts // _LANE_BITS, lane_counts)
    exact = _mask_from_bit(starts[word_ids] - _LANE_BITS * lanes) & ~_mask_from_bit(
        ends[word_ids] - _LANE_BITS * lanes
    )
    substituted = inserted = deleted = np.zeros_like(exact)

    prev_slices = curr_slices = _build_bit_slices(char_ids[0], alphabet_size)
    for pos in range(length + 2):
        next_slices = _build_bit_slices(char_ids[pos + 1], alphabet_size)
        indices = char_ids[pos][word_ids] * curr_slices.shape[1] + lanes
        char_matches = curr_slices.take(indices)
        first_mismatch = np.where(
            ((edit_start <= pos) & (pos < edit_end))[word_ids], exact & ~char_matches, 0
        )
        substituted = substituted & char_matches | first_mismatch
        inserted = (inserted | first_mismatch) & next_slices.take(indices)
        deleted = deleted & prev_slices.take(indices) | first_mismatch
        exact = exact & char_matches
        prev_slices = curr_slices
        curr_slices = next_slices

    is_short = _build_bit_slices(char_ids[length], alphabet_size)[0]
    matches = substituted & is_short[lanes] | inserted | deleted
    word_offsets = sizes_to_offsets(lane_counts)[:-1]
    first_match = np.where(
        matches > 0,
        _LANE_BITS * lanes + np.bitwise_count(~matches & matches - np.uint64(1)),
        len(words),
    )
    return np.add.reduceat(
        np.bitwise_count(matches), word_offsets, dtype=np.int64
    ), np.minimum.reduceat(first_match, word_offsets)
