"""Test spelling variant grouping against a brute-force pairwise edit distance reference."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boothplan.llm import spelling
from boothplan.llm.bit_slices import find_near_matches_in_blocks
from boothplan.llm.spelling import extract_words, group_variants, build_vocabulary
from boothplan.operators.small import create_small_dataframe
from tests.comparison import assert_rows, edit_distance
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture
def vocabulary(spark):
    return lambda counts: create_small_dataframe(
        spark, counts.items(), "word string, n long"
    )


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    forms = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 5), st.randoms(use_true_random=False))
def test_finds_words_at_edit_distance_one_within_each_block(length, rng):
    all_words = [
        "".join(letters)
        for size in (length, length + 1)
        for letters in product("a\0𠮷", repeat=size)
    ]
    blocks = [
        rng.sample(all_words, min(rng.choice([1, 5, 64, 90]), len(all_words)))
        for _ in range(3)
    ]
    words = sum(blocks, [])
    bounds = np.cumsum([0, *map(len, blocks)])
    full_range = np.zeros(len(words), int), np.full(len(words), length + 1)
    counts, first_matches = find_near_matches_in_blocks(
        pa.array(words), length, bounds, *full_range
    )
    for start, block in zip(bounds, blocks):
        for index, word in enumerate(block, start):
            is_match = [
                min(len(word), len(other)) == length and edit_distance(word, other) == 1
                for other in block
            ]
            assert counts[index] == sum(is_match)
            assert first_matches[index] == (
                start + is_match.index(True) if any(is_match) else len(words)
            )


def test_applies_dominance_ratio_breaks_ties_by_word_and_resolves_roots(vocabulary):
    counts = {
        "colour": 125,
        "color": 25,
        "kolor": 5,
        "kolr": 1,
        "colours": 26,
        "bat": 2,
        "cat": 10,
        "Äat": 10,
    }
    expected = [
        ("colour", None, "colour", 125, 2, None),
        ("color", "colour", "colour", 25, 2, 125),
        ("kolor", "color", "colour", 5, 2, 25),
        ("kolr", "kolor", "colour", 1, 1, 5),
        ("colours", None, "colours", 26, 1, None),
        ("bat", "cat", "cat", 2, 2, 10),
        ("cat", None, "cat", 10, 2, None),
        ("Äat", None, "Äat", 10, 2, None),
    ]
    assert_rows(group_variants(vocabulary(counts)), expected)


@pytest.mark.parametrize("block_words", [512, 3])
def test_counts_each_pair_once_regardless_of_block_size(spark, block_words):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("aabé", k=rng.randrange(9))): 5 ** rng.randrange(5)
        for _ in range(1500)
    }
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    words_df = create_small_dataframe(session, counts.items(), "word string, n long")
    assert_rows(
        group_variants(words_df, block_words=block_words),
        reference_spelling_groups(counts),
    )


def test_common_prefix_does_not_skew_block_sizes(vocabulary):
    counts = {
        "commonbeginning" + "".join(letters): 5
        for letters in product("abcdef", repeat=5)
    }
    block_sizes_df = (
        spelling._in_blocks(vocabulary(counts), block_words=100)
        .groupBy("block")
        .count()
    )
    assert block_sizes_df.selectExpr("max(count)").first()[0] <= 100
    assert_rows(
        group_variants(vocabulary(counts), block_words=100).groupBy("n_near").count(),
        [(25, 6**5)],
    )


def test_compares_long_words_without_truncation(vocabulary):
    long_word = "xy" * 10_000
    counts = {
        long_word: 50,
        long_word[:-1]: 5,
        long_word[:-2] + "zz": 5,
        "z" + long_word[1:]: 5,
    }
    assert_rows(group_variants(vocabulary(counts)), reference_spelling_groups(counts))


def test_huge_word_without_neighbors_is_its_own_root(vocabulary):
    grouped_df = group_variants(
        vocabulary({"acgt" * 250_000: 5, "banana": 50, "bananas": 5})
    )
    assert_rows(
        grouped_df.selectExpr("length(word)", "length(root)", "n_near"),
        [(10**6, 10**6, 0), (6, 6, 1), (7, 6, 1)],
    )


def test_handles_edge_case_rows_and_empty_input(odd):
    texts = [(text or "").encode().lower().decode() for _, text in EDGE_CASE_ROWS]
    counts = Counter(
        word
        for text in texts
        for word in re.findall("[a-zÀ-ÿ]+", text)
        if len(word) >= 6
    )
    frequent_counts = {word: n for word, n in counts.items() if n >= 5}
    assert_rows(build_vocabulary(extract_words(odd), min_count=1), list(counts.items()))
    extra_columns_df = build_vocabulary(extract_words(odd)).selectExpr(
        "*", "'mine' AS form", "'mine' AS length"
    )
    assert_rows(
        group_variants(extra_columns_df), reference_spelling_groups(frequent_counts)
    )
    assert group_variants(build_vocabulary(extract_words(odd.limit(0)))).isEmpty()


def test_rejects_dominance_that_allows_cycles(vocabulary):
    with pytest.raises(ValueError, match="circles"):
        group_variants(vocabulary({}), dominance=1)
