"""Tests for ranked search, checked against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boothplan.errors import MissingInputError
from boothplan.llm import queries
from boothplan.llm.interval_search import (
    ImpactPostingLists,
    RangeMaxTable,
    WeightedQueries,
)
from boothplan.llm.ranked_search import SearchIndex, compute_length_norms
from boothplan.llm.search_segments import SegmentedIndex
from boothplan.operators.small import create_small_dataframe
from boothplan.sources.versions import VersionedTable
from boothplan.sql_statements import SqlStatements
from tests.comparison import assert_matches_sql, assert_rows, list_data_files
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS


@pytest.fixture
def items(spark):
    return lambda rows: create_small_dataframe(spark, rows, "item_id long, text string")


def terms_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_ranking(
    docs: list[tuple], query_rows: list[tuple], top_k: int = 10
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := terms_of(text))
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in term_freqs)

    def compute_score(tf: Counter, terms: list[bytes]) -> int:
        length_norm = 25 + 75 * tf.total() * len(term_freqs) // total_terms
        idfs = (
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for idf, term in zip(idfs, terms)
        )

    def get_top_hits(text: str | None) -> list[tuple]:
        hits = [
            (doc_id, score)
            for doc_id, tf in term_freqs
            if (score := compute_score(tf, terms_of(text)))
        ]
        return sorted(hits, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[:top_k]

    return [
        (item_id, rank, *hit)
        for item_id, text in query_rows
        for rank, hit in enumerate(get_top_hits(text), 1)
    ]


def make_impact_lists(matrix: np.ndarray) -> ImpactPostingLists:
    """Build one posting list per matrix row, treating -1 as no posting."""
    return ImpactPostingLists(
        (matrix >= 0).sum(axis=1),
        np.nonzero(matrix >= 0)[1],
        matrix[matrix >= 0],
        matrix.shape[1],
    )


def test_sample_ranking_matches_sql(spark, sample):
    assert_matches_sql(
        queries.ranked_search(spark, sample),
        sample,
        SqlStatements().standalone("ranked_search"),
    )


@given(
    st.lists(
        st.lists(st.integers(0, 50), min_size=1, max_size=20), min_size=1, max_size=5
    )
)
@settings(deadline=None, database=None)
def test_range_max_table_returns_maximum_of_every_range(lists):
    lists = sorted(lists, key=len, reverse=True)
    values = np.concatenate(lists)
    sizes = np.array(list(map(len, lists)))
    spans = [
        (end - size + first, end - size + last + 1)
        for end, size in zip(sizes.cumsum(), sizes)
        for last in range(size)
        for first in range(last + 1)
    ]
    assert RangeMaxTable(values, sizes).of(*np.array(spans).T).tolist() == [
        values[start:stop].max() for start, stop in spans
    ]


@pytest.mark.parametrize("seed", range(20))
def test_interval_search_returns_top_k_with_score_thresholds_and_ties(seed):
    rng = np.random.default_rng(seed)
    matrix = np.where(
        rng.random((8, 300)) < rng.random((8, 1)), rng.integers(0, 4, (8, 300)), -1
    )
    matrix = matrix[np.argsort(-(matrix >= 0).sum(axis=1))]
    weights = rng.integers(0, 3, (12, 8)) * (rng.random((12, 1)) < 0.8)
    min_scores = rng.integers(1, 15, 12)
    weighted_queries = WeightedQueries(
        (weights > 0).sum(axis=1), np.nonzero(weights)[1], weights[weights > 0]
    )
    scores = weights @ np.maximum(matrix, 0)
    expected = [
        (query, scores[query, row], row)
        for query in range(12)
        for row in np.argsort(-scores[query], kind="stable")[:5]
        if scores[query, row] >= min_scores[query]
    ]
    assert (
        list(zip(*make_impact_lists(matrix).best(weighted_queries, 5, min_scores)))
        == expected
    )


@pytest.mark.parametrize("spread", [1, 1000])
def test_interval_search_prunes_most_rows_even_when_all_are_duplicates(spread):
    posting_lists = make_impact_lists(
        1 + np.random.default_rng(0).integers(0, spread, (1, 1 << 16)).repeat(2, axis=0)
    )
    hits = posting_lists.best(
        WeightedQueries(np.array([2]), np.array([0, 1]), np.array([3, 4])),
        10,
        np.array([1]),
    )
    assert len(hits.rows) == 10 and posting_lists.rows_scored < 1000


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(8 << 20, 4 << 20), (900, 1500)]
)
def test_ranking_is_independent_of_shard_and_block_size(
    documents, items, shard_bytes, block_bytes
):
    rng = random.Random(2)
    texts = [
        "-".join(
            f"W{int(rng.paretovariate(0.5)) % 60}" for _ in range(rng.randrange(25))
        )
        for _ in range(440)
    ]
    docs = [(rng.randrange(-50, 5000), texts[n if n % 3 else 1]) for n in range(400)]
    query_rows = list(enumerate([*texts[400:], texts[1]]))
    hits_df = SearchIndex.build(documents(docs).repartition(3), shard_bytes).search(
        items(query_rows), 7, block_bytes
    )
    assert_rows(hits_df, reference_ranking(docs, query_rows, 7))


def test_shard_of_many_short_texts_is_split_before_row_numbers_overflow(spark, items):
    docs = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS doc_id", "if(id % 9999 = 6, 'a b', 'a') AS text"
    )
    query_rows = [(n, "b a" if n % 2 else "a") for n in range(40)]
    expected = [
        (n + offset, *hit)
        for n, *hit in reference_ranking(docs.collect(), query_rows[:2])
        for offset in range(0, 40, 2)
    ]
    assert_rows(SearchIndex.build(docs).search(items(query_rows)), expected)


def test_length_norms_do_not_overflow_for_long_text_in_huge_corpus():
    assert compute_length_norms(
        np.array([0, 400, 10**7]), 5 * 10**10, 2 * 10**13
    ).tolist() == [25, 100, 1_875_025]


def test_segmented_index_matches_single_index_after_add_replace_and_drop(
    documents, items, target
):
    early_docs = [(1, "a b"), (5, "a"), (6, None)]
    late_docs = [(2, "a"), (3, "b b c")]
    corrected_docs = [(2, "c"), (4, "a c d")]
    index = SegmentedIndex(target)
    query_rows = [(0, "a"), (1, "b c")]
    assert index.open().search(items(query_rows)).isEmpty()
    index.put("early", documents(early_docs))
    early_files = list_data_files(target.path(index.segments()["early"].subfolder))
    index.put("late", documents(late_docs))
    old_snapshot = index.open()
    index.put("late", documents(corrected_docs))
    index.put("empty", documents([]))
    assert_rows(
        index.open().search(items(query_rows)),
        reference_ranking(early_docs + corrected_docs, query_rows),
    )
    assert (
        list_data_files(target.path(index.segments()["early"].subfolder)) == early_files
    )
    index.drop("early")
    assert_rows(
        index.open().search(items(query_rows)),
        reference_ranking(corrected_docs, query_rows),
    )
    assert_rows(
        old_snapshot.search(items(query_rows)),
        reference_ranking(early_docs + late_docs, query_rows),
    )
    with pytest.raises(MissingInputError, match="no segment 'early'"):
        index.drop("early")


def test_removed_documents_do_not_affect_scores(spark, documents, items, target):
    rng = random.Random(3)
    index = SegmentedIndex(target)
    texts = [
        " ".join(
            f"w{int(rng.paretovariate(0.4)) % 200}" for _ in range(rng.randrange(20))
        )
        for _ in range(330)
    ]
    segments = {
        "thinned": [
            *enumerate(texts[:300]),
            (3, texts[7]),
            (None, texts[8]),
            (6, None),
        ],
        "spared": [(1000, texts[9])],
        "emptied": [(2000, texts[10])],
    }
    for name, docs in segments.items():
        index.put(name, documents(docs), shard_bytes=900)
    segments_before = index.segments()
    removed_ids = {*range(0, 300, 3), *range(100, 200), 2000}
    query_rows = list(enumerate(texts[300:]))
    index.remove(
        create_small_dataframe(
            spark, zip([*removed_ids, 3, None, 5000]), "doc_id int"
        ).selectExpr("*", "'mine' AS key")
    )
    remaining_docs = [
        doc for docs in segments.values() for doc in docs if doc[0] not in removed_ids
    ]
    assert_rows(
        index.open().search(items(query_rows)),
        reference_ranking(remaining_docs, query_rows),
    )
    assert [
        name for name in segments if index.segments()[name] == segments_before[name]
    ] == ["spared"]


def test_failure_before_manifest_commit_leaves_index_unchanged(
    documents, items, target, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    index = SegmentedIndex(target)
    index.put("crawl", documents([(1, "a")]))
    monkeypatch.setattr(VersionedTable, "write", raise_interrupted)
    with pytest.raises(InterruptedError):
        index.put("crawl", documents([(2, "a")]))
    assert_rows(
        index.open().search(items([(0, "a")])),
        reference_ranking([(1, "a")], [(0, "a")]),
    )


def test_search_handles_edge_case_and_empty_documents_and_queries(odd, items):
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "two two ONE unknown"),
        (None, "É a"),
        (None, "é"),
        (20, "unknown"),
    ]
    index = SearchIndex.build(odd)
    queries_with_extra_columns = items(query_rows).selectExpr(
        "*", "'mine' AS query", "'mine' AS terms", "'mine' AS doc_id"
    )
    assert_rows(
        index.search(queries_with_extra_columns),
        reference_ranking(EDGE_CASE_ROWS, query_rows),
    )
    assert index.search(items([])).isEmpty()
    assert SearchIndex.build(odd.limit(0)).search(items(query_rows)).isEmpty()
    assert (
        SearchIndex.build(odd.filter("text IS NULL"))
        .search(items(query_rows))
        .isEmpty()
    )
