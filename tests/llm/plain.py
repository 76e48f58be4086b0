"""Naive pure-Python reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall(text or "")


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def cluster_by_hamming_distance(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Cluster fingerprints by brute-force pairwise Hamming distance."""
    ids = np.array(list(fingerprints))
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return components(fingerprints, ids[np.argwhere(adjacency)].tolist())


def _iter_bit_contexts(text: str | None, depth: int):
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index], int(
                bits[bit_index]
            )


class ReferenceCtwModel:
    """Context-tree weighting (CTW), computed directly from its definition.

    A bit's probability is the ratio of the root's weight with that bit to the root's weight without it.
    """

    def __init__(self, texts: list[str | None], depth: int):
        self.depth, self.seen = depth, defaultdict(tuple)
        for text in texts:
            for bit_prefix, context, bit in _iter_bit_contexts(text, depth):
                self.seen[bit_prefix] += ((context, bit),)

    @staticmethod
    @cache
    def weight(observations: tuple[tuple[bytes, int], ...]) -> float:
        kt_estimate = 1.0
        counts = [0, 0]
        children = defaultdict(tuple)
        for context, bit in observations:
            kt_estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
            counts[bit] += 1
            if context:
                children[context[-1]] += ((context[:-1], bit),)
        return (
            (kt_estimate + math.prod(map(ReferenceCtwModel.weight, children.values())))
            / 2
            if children
            else kt_estimate
        )

    def log10_probability(self, text: str | None) -> float:
        return sum(
            math.log10(
                self.weight((*self.seen[bit_prefix], (context, bit)))
                / self.weight(self.seen[bit_prefix])
            )
            for bit_prefix, context, bit in _iter_bit_contexts(text, self.depth)
        )


def max_window_overlap(
    text: str | None, item: str | None, window_size: int = 13
) -> int:
    """Return the maximum number of position-wise word matches between any two windows of ``window_size`` words."""
    text_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    return max(
        (
            sum(
                a == b
                for a, b in zip(
                    text_tokens[text_start : text_start + window_size],
                    item_tokens[item_start : item_start + window_size],
                )
            )
            for text_start in range(len(text_tokens))
            for item_start in range(len(item_tokens))
            if text_tokens[text_start] == item_tokens[item_start]
        ),
        default=0,
    )


def _is_valid_match(pii_type: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if pii_type == "ip":
        return all(float(octet) <= 255 for octet in match.split("."))
    if pii_type == "card":
        luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19 and (luhn_doubled_sum + sum(digits[::-2])) % 10 == 0
        )
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_pattern_matches(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in _PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_match(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
