"""Vectorized helpers for processing Arrow text batches in chunks within a task, without per-byte loops."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from boothplan.functions import ColumnOrName
from boothplan.session import add_package_to_worker_path

# Small enough for a chunk's intermediate arrays to fit in the per-core CPU cache.
CHUNK_BYTES = 256 << 10

_PREFIX_MASKS = (np.tri(17, 16, -1, np.uint8) * 0xFF).view("<u8")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def translate_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a table of 256 one-byte values, without upcasting each byte to an index."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


DIGITS = b"0123456789"
UPPERCASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(128, 256))
_IS_ALPHANUMERIC = make_byte_mask(DIGITS + UPPERCASE + UPPERCASE.lower() + NON_ASCII)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose sizes sum to about ``target_size``. Empty input yields one slice."""
    splits = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    return map(slice, [0, *splits.tolist()], [*splits.tolist(), len(sizes)])


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``chunk_bytes``, keeping texts whole. Empty input yields one slice."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, replacing null texts with empty strings first."""
    add_package_to_worker_path(SparkSession.active())

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk].fill_null(""))
                for chunk in chunk_texts(texts, chunk_bytes)
            ]
        )

    return apply_in_chunks(text)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    sizes.cumsum(out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    sizes = np.diff(run_offsets(values))
    return expand_ranges(np.zeros_like(sizes), sizes)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert a list array to a matrix; the inverse of :func:`matrix_to_list_array`."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and ``offsets`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mixed(pairs: np.ndarray) -> np.ndarray:
    """Hash each pair of unsigned 64-bit integers."""
    hashes = pairs[:, 0] * _FIRST_MIX
    hashes ^= hashes >> 32
    hashes += pairs[:, 1]
    hashes *= _SECOND_MIX
    return hashes ^ hashes >> 32


class TextBytes:
    """A contiguous UTF-8 buffer of texts, each followed by ``terminator`` so that no run crosses a text boundary."""

    def __init__(self, texts: pa.Array, terminator: bytes = b"\n"):
        texts = texts.cast(pa.binary())
        if terminator:
            texts = pc.binary_join_element_wise(
                texts, pa.scalar(b"", pa.binary()), pa.scalar(terminator, pa.binary())
            )
        _, offset_buf, data_buf = texts.buffers()
        offsets = np.frombuffer(
            offset_buf or bytes(4), np.int32, len(texts) + 1, 4 * texts.offset
        ).astype(np.int64)
        self.data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text(positions))

    def not_ascii_signs(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII letters or digits, or part of a non-ASCII character."""
        return translate_bytes(_IS_ALPHANUMERIC, self.data)

    def alphanumeric(self) -> np.ndarray:
        """Return a mask of alphanumeric bytes, including all non-ASCII bytes outside the main punctuation blocks."""
        mask = self.not_ascii_signs()
        lead_indices = np.flatnonzero(
            (self.data == 0xC2) | (self.data == 0xE2) | (self.data == 0xE3)
        )
        latin_punct = lead_indices[self.data[lead_indices] == 0xC2]
        general_and_cjk_punct = lead_indices[
            (self.data[lead_indices] != 0xC2) & (self.data[lead_indices + 1] == 0x80)
        ]
        mask[latin_punct[:, None] + np.arange(2)] = False
        mask[general_and_cjk_punct[:, None] + np.arange(3)] = False
        return mask

    def heads(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the first 16 bytes of each span, zero-padded, as two unsigned 64-bit integers."""
        padded = np.append(self.data, np.zeros(16, np.uint8))
        sliding_windows = np.ndarray(len(self.data) + 1, "V16", padded, strides=(1,))
        return sliding_windows[starts].view("<u8").reshape(-1, 2) & _PREFIX_MASKS.take(
            sizes, axis=0, mode="clip"
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full span by summing the hashes of its 16-byte blocks, salted by offset."""
        sizes = ends - starts
        hashes = mixed(self.heads(starts, sizes))
        long_spans = np.flatnonzero(sizes > 16)
        tail_counts = (sizes[long_spans] - 1) >> 4
        offsets = 16 * expand_ranges(np.ones_like(tail_counts), tail_counts)
        span_ids = long_spans.repeat(tail_counts)
        tail_blocks = self.heads(starts[span_ids] + offsets, sizes[span_ids] - offsets)
        np.add.at(
            hashes,
            span_ids,
            mixed(tail_blocks + offsets.view(np.uint64)[:, None] * _GOLDEN),
        )
        return hashes


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each integer or string token. Only the high bits are reliably well mixed."""
    if pa.types.is_int64(tokens.type):
        return tokens.to_numpy().view(np.uint64) * _GOLDEN
    token_bytes = TextBytes(tokens, terminator=b"")
    return token_bytes.hashes(token_bytes.bounds[:-1], token_bytes.bounds[1:])
