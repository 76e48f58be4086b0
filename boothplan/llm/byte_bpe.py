"""Batch tokenization that matches the ``tokenizers`` library and is several times faster for byte-level BPE.

Words repeat, so their token ids are cached. Only cache misses are encoded, by ``tiktoken`` with the same vocabulary.
Anything this fast path does not support falls back to ``tokenizers``, and both paths produce the same ids.
"""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from boothplan.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    chunk_texts,
    mixed,
    expand_ranges,
    array_from_buffer,
)

# The pattern that byte-level BPE uses to split text before applying merges.
_PRE_TOKENIZER_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_SEPARATOR = "\0"
_CACHE_BITS = 21
# Very long runs of whitespace overflow the stack of tiktoken's regex engine.
_FALLBACK_PATTERN = r"\x00|[\s\v\x{85}\p{Z}]{100}"


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes represent themselves; the rest use code points from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for BPE with the standard byte-level pre-tokenizer, no normalizer, and 16-bit ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_standard = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    if model["type"] != "BPE" or definition["normalizer"] or not is_standard:
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids) and max(model["vocab"].values()) < 1 << 16


def _find_word_boundaries(text: TextBytes) -> np.ndarray:
    """Return byte offsets that no token spans.

    These fall between texts, before a space or newline that follows a visible character, and after a single newline
    between visible characters.
    """
    data = text.data
    is_boundary = np.zeros(len(text.data) + 1, bool)
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    after_visible = is_visible_ascii[1:-1] | is_two_byte_lead[:-2]
    is_newline = data[2:] == ord("\n")
    is_boundary[2:-1] = after_visible & (is_newline | (data[2:] == ord(" ")))
    is_boundary[3:-1] |= (after_visible & is_newline)[:-1] & (
        is_visible_ascii | is_two_byte_lead
    )[3:]
    is_boundary[text.bounds] = True
    return np.flatnonzero(is_boundary)


class _WordEncoder:
    """Encodes text word by word, storing short words in a direct-mapped cache keyed by their full bytes.

    Each slot has four 64-bit lanes: two for the word and two for 16-bit token ids. The last 16 bits hold the id count.
    """

    def __init__(self, ranks: dict[bytes, int]):
        special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
        self._engine = tiktoken.Encoding(
            "words",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._cache = np.zeros((1 << _CACHE_BITS, 4), np.uint64)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts, using one ``tiktoken`` call with a separator after each word."""
        delimited = TextBytes(words, _SEPARATOR.encode()).data.tobytes().decode()
        ids = self._engine.encode_to_numpy(delimited, allowed_special="all")
        is_separator = ids == self._engine.max_token_value
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        text = TextBytes(texts, terminator=b"")
        word_offsets = _find_word_boundaries(text)
        word_sizes = np.diff(word_offsets)
        keys = text.heads(word_offsets[:-1], word_sizes)
        slots = (mixed(keys) >> 64 - _CACHE_BITS).view(np.int64)
        entries = self._cache.take(slots, axis=0)
        fields = entries.view(np.uint16)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (word_sizes > 16)
        )
        new_ids, new_counts = self._merge(
            array_from_buffer(text.data, word_offsets, pa.string()).take(misses)
        )

        id_starts = np.arange(8, fields.size, 16)
        id_counts = fields[:, -1].astype(np.int64)
        id_starts[misses], id_counts[misses] = (
            fields.size + sizes_to_offsets(new_counts)[:-1],
            new_counts,
        )
        id_buffer = np.concatenate(
            [fields.ravel(), new_ids.astype(np.uint16), np.zeros(8, np.uint16)]
        )
        cacheable = misses[(word_sizes[misses] <= 16) & (new_counts < 8)]
        cache_values = sliding_window_view(id_buffer, 8)[id_starts[cacheable]]
        cache_values[:, -1] = id_counts[cacheable]
        self._cache[slots[cacheable]] = np.hstack(
            [keys.take(cacheable, axis=0), cache_values.view(np.uint64)]
        )

        ids = id_buffer[expand_ranges(id_starts, id_counts)]
        text_offsets = sizes_to_offsets(id_counts)[
            np.searchsorted(word_offsets, text.bounds)
        ]
        return [ids[start:end] for start, end in pairwise(text_offsets)]


class BatchEncoder:
    """Encodes batches of texts using a ``tokenizers`` JSON definition. The underlying encoders are built lazily."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _unusual(self) -> str:
        added_tokens = (
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        )
        return "|".join(
            [_FALLBACK_PATTERN, *(rf"\Q{token}\E" for token in added_tokens)]
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _shortcut(self) -> _WordEncoder | None:
        config = json.loads(self._definition)
        symbol_to_byte = _build_symbol_to_byte_map()
        if not _is_plain_byte_level(config):
            return None
        added_tokens = {token["content"] for token in config["added_tokens"]}
        ranks = (
            (token, rank)
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        )
        return _WordEncoder(
            {
                token.translate(symbol_to_byte).encode("latin-1"): rank
                for token, rank in ranks
            }
        )

    def _encode_one(self, text: pa.Scalar) -> np.ndarray:
        return np.array(
            self._general.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if self._shortcut is None:
            return list(map(self._encode_one, texts))
        needs_fallback = pc.match_substring_regex(texts, self._unusual)
        fast_path_texts = pc.if_else(needs_fallback, "", texts)
        ids = [
            doc_ids
            for rows in chunk_texts(fast_path_texts)
            for doc_ids in self._shortcut.encode(fast_path_texts[rows])
        ]
        for row in pc.indices_nonzero(needs_fallback).to_pylist():
            ids[row] = self._encode_one(texts[row])
        return ids
