"""Candidate segment generation and hashed segment-level features for PII detection.

An entity spans at most ``MAX_TOKENS`` tokens within one line. Every entity the model is trained on contains or
closely follows a trigger: a digit, an at sign, a cue word or an access key prefix. Gating can therefore skip segments
with no nearby trigger, which make up nearly all of a corpus.
"""

import re
import zlib
from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np

from boothplan.llm.batches import sizes_to_offsets
from boothplan.llm.pii_patterns import extract_digits, is_card, is_ip

MAX_TOKENS = 8
FEATURE_BITS = 16

# Context words that typically precede each PII type, or a non-sensitive number.
CUES = {
    "secret": (
        "password",
        "passwd",
        "passphrase",
        "pwd",
        "secret",
        "token",
        "api_key",
        "access_key",
        "bearer",
    ),
    "name": ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sra"),
    "introduction": ("name", "surname", "named", "dear", "signed", "regards", "author"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "ssn": ("ssn",),
    "harmless": ("version", "order", "invoice", "page", "isbn", "commit", "build"),
}
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk-", "xoxb-", "AIza")
# Credential cues usually appear as a substring of an identifier, as in DB_PASSWORD or clientSecret.
_SECRET_CUE_PATTERN = "|".join(CUES["secret"]).replace("_", "[-_]?")
TRIGGER_PATTERN = (
    rf"(?i)[0-9@]|[\[(]at[\])]|{_SECRET_CUE_PATTERN}|\b(?:{'|'.join(CUES['name'] + CUES['introduction'])})\b"
    rf"|\b(?-i:{'|'.join(KEY_PREFIXES)})"
)

_TOKEN_PATTERN = re.compile(r"[\[(](?i:at|dot)[\])]|\+?\w++(?:[-.@%+/]\w++)*+|\S")
_WORD_TO_CUE_ID = {
    word: cue_id for cue_id, words in enumerate(CUES.values(), 1) for word in words
}
_MAX_CUE_DISTANCE = 3
# Like punctuation, these words are skipped when looking back for a cue.
_LINKING_VERBS = ("is", "was")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TokenFeatures(NamedTuple):
    """Token-level attributes used to build segment features. ``kind`` and ``shape`` are hashed."""

    kind: int
    shape: int
    digits: int
    letters: int
    cue: int
    hides_cue: bool
    is_trigger: bool
    can_start: bool
    can_end: bool


def _classify_token(token: str) -> str:
    if token.startswith(KEY_PREFIXES) and len(token) >= 20:
        return "key"
    if token.isalpha():
        if (
            len(token) >= 12
            and token.isascii()
            and len(re.findall("[a-z][A-Z]", token)) > 2
        ):
            return "code"
        return (
            "upper" if token.isupper() else "title" if token[0].isupper() else "lower"
        )
    if len(token) == 1 and not token.isdigit() or token[0] in "[(":
        return token.lower().strip("[()]") or token
    if "@" in token:
        return "address" if "." in token.rpartition("@")[2] else "handle"
    if not any(map(str.isalpha, token)):
        return (
            "ip"
            if is_ip(token)
            else (
                "dial"
                if token[0] == "+"
                else "number" if token.isdigit() else "numbers"
            )
        )
    return (
        "dotted"
        if "." in token
        else "code" if extract_digits(token) and len(token) >= 6 else "compound"
    )


@lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> _TokenFeatures:
    kind = _classify_token(token)
    letter_count = sum(map(str.isalpha, token))
    shape = (
        kind if letter_count or kind in ("ip", "dial") else re.sub("[0-9]", "0", token)
    )
    is_word = token[-1].isalnum()
    return _TokenFeatures(
        zlib.crc32(kind.encode()),
        zlib.crc32(shape.encode()),
        len(extract_digits(token)),
        letter_count,
        _WORD_TO_CUE_ID.get(
            (
                "secret"
                if re.search(_SECRET_CUE_PATTERN, token.lower())
                else token.lower()
            ),
            0,
        ),
        is_word and token not in _LINKING_VERBS,
        bool(re.search(TRIGGER_PATTERN, token)),
        is_word or token == "(",
        is_word,
    )


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine several values into one hash per segment. The first argument must be an array."""
    return reduce(
        lambda acc, part: (acc ^ acc >> 29) * _HASH_MULTIPLIER + part,
        map(np.uint64, parts),
    )


class CandidateSegments:
    """Candidate segments and their hashed ``features``, sorted by end position.

    Each segment spans ``sizes`` tokens starting at token index ``firsts``. Token indices are global across lines,
    while ``starts`` and ``ends`` are code point offsets within the segment's line. If ``gated`` is false, segments
    with no nearby trigger are included too.
    """

    def __init__(self, lines: Sequence[str], gated: bool = True):
        matches = [list(_TOKEN_PATTERN.finditer(line)) for line in lines]
        self.line_bounds = sizes_to_offsets(np.array(list(map(len, matches)), np.int64))
        rows = (
            (*match.span(), *_extract_token_features(match[0]))
            for line in matches
            for match in line
        )
        starts, ends, *fields = np.fromiter(
            rows, np.dtype((np.int64, 2 + len(_TokenFeatures._fields)))
        ).T
        tokens = _TokenFeatures(*fields)
        line_ids = np.repeat(np.arange(len(lines)), np.diff(self.line_bounds))

        last_indices, extents = np.nonzero(
            self._candidates(tokens, self.line_bounds[line_ids], gated)
        )
        self.firsts = last_indices - extents
        self.sizes = extents + 1
        self.lines = line_ids[last_indices]
        self.starts = starts[self.firsts]
        self.ends = ends[last_indices]
        adjacent_to_next = np.roll(starts, -1) == ends
        self.features = self._features(lines, tokens, adjacent_to_next)

    @staticmethod
    def _candidates(
        tokens: _TokenFeatures, line_starts: np.ndarray, gated: bool
    ) -> np.ndarray:
        """Return a boolean mask of valid segments, indexed by last token and segment length minus one."""
        trigger_cumsum = sizes_to_offsets(tokens.is_trigger | (not gated))
        mask = np.zeros((len(line_starts), MAX_TOKENS), bool)
        for extent in range(MAX_TOKENS):
            starts = np.arange(len(line_starts)) - extent
            has_trigger = (
                trigger_cumsum[1:]
                > trigger_cumsum[np.maximum(starts - _MAX_CUE_DISTANCE, line_starts)]
            )
            has_valid_bounds = tokens.can_end & tokens.can_start[np.maximum(starts, 0)]
            mask[:, extent] = (starts >= line_starts) & has_trigger & has_valid_bounds
        return mask

    def _features(
        self, lines: Sequence[str], tokens: _TokenFeatures, adjacent_to_next: np.ndarray
    ) -> np.ndarray:
        starts = self.firsts
        stops = self.firsts + self.sizes

        def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            in_line = (indices >= self.line_bounds[self.lines]) & (
                indices < self.line_bounds[self.lines + 1]
            )
            return np.where(in_line, values.take(indices, mode="clip"), 0)

        def sum_segments(values: np.ndarray) -> np.ndarray:
            prefix_sums = sizes_to_offsets(values)
            return prefix_sums[stops] - prefix_sums[starts]

        def hash_segments(values: np.ndarray) -> np.ndarray:
            return _combine_hashes(
                *(
                    gather(values, starts + i) * (i < self.sizes)
                    for i in range(MAX_TOKENS)
                )
            )

        cue = np.zeros(len(starts), np.int64)
        for distance in range(_MAX_CUE_DISTANCE, 0, -1):
            cue = np.where(
                gather(tokens.hides_cue, starts - distance),
                gather(tokens.cue, starts - distance),
                cue,
            )
        digit_counts = np.minimum(sum_segments(tokens.digits), 20)
        word_counts = sum_segments(tokens.letters > 0)
        is_valid_card = np.zeros(len(starts), bool)
        for index in np.flatnonzero((digit_counts >= 14) & (word_counts == 0)):
            is_valid_card[index] = is_card(
                lines[self.lines[index]][self.starts[index] : self.ends[index]]
            )
        kind_hashes = hash_segments(tokens.kind)
        shape_hashes = hash_segments(tokens.shape)
        prev_kind = gather(tokens.kind, starts - 1)
        next_kind = gather(tokens.kind, stops)
        templates = [
            (np.zeros_like(cue),),
            (kind_hashes,),
            (shape_hashes, is_valid_card),
            (kind_hashes, cue),
            (kind_hashes, cue, prev_kind),
            (shape_hashes, cue),
            (digit_counts, word_counts > 0, cue),
            (is_valid_card, self.sizes),
            (digit_counts, word_counts > 0, tokens.kind[starts]),
            (tokens.kind[starts], prev_kind, gather(adjacent_to_next, starts - 1)),
            (
                tokens.kind[stops - 1],
                next_kind,
                gather(adjacent_to_next, stops - 1) & (next_kind > 0),
            ),
        ]
        feature_ids = [
            _combine_hashes(*parts, i, 0) >> 64 - FEATURE_BITS
            for i, parts in enumerate(templates)
        ]
        return np.column_stack(feature_ids).astype(np.int32)
