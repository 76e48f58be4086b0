"""Tests that top-k retrieval for seed documents matches brute force while doing less work. All weights are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from boothplan.llm import retrieval
from boothplan.llm.batches import to_list_array
from boothplan.llm.bm25 import Queries, WeightedLists
from boothplan.llm.inverted_index import Postings
from boothplan.llm.pool import DOCUMENT_DTYPE, to_record_batch
from boothplan.llm.retrieval import SeedBlock, decode_document_numbers

NUM_SEEDS = 50


def make_weighted_lists(weights: np.ndarray) -> WeightedLists:
    """Build weighted posting lists from a document-term weight matrix."""
    terms, rows = np.nonzero(weights.T)
    return WeightedLists(
        *np.unique(terms, return_counts=True), rows, weights[rows, terms]
    )


def make_term_lists(weights: np.ndarray) -> pa.ListArray:
    return to_list_array(np.nonzero(weights)[1], np.count_nonzero(weights, axis=1))


def search(
    weights: np.ndarray, unused_mask: np.ndarray, rows_per_shard: int, depth: int
) -> list[list[int]]:
    """Return the top `depth` unused documents for each of the first NUM_SEEDS documents, highest score first."""
    documents = np.zeros(len(weights), DOCUMENT_DTYPE)
    documents["number"] = np.arange(len(weights))
    documents["shard"], documents["row"] = np.divmod(
        documents["number"], rows_per_shard
    )
    seeds = to_record_batch(documents[:NUM_SEEDS]).append_column(
        "terms", make_term_lists(weights[:NUM_SEEDS])
    )
    block = SeedBlock(**next(retrieval._serialize_seed_block([seeds])).to_pylist()[0])
    shards = []
    for shard in np.unique(documents["shard"][unused_mask]):
        shard_mask = documents["shard"] == shard
        terms, *posting_arrays = make_weighted_lists(weights[shard_mask])
        columns = {
            "terms": [terms.astype("<i8").tobytes()],
            "unused": [documents[shard_mask & unused_mask].tobytes()],
        }
        shards.append(pa.record_batch(columns | Postings(*posting_arrays).columns()))
    result = retrieval._search_shards(iter(shards), block, depth)
    rankings = decode_document_numbers(np.sort(result.hits)[:, ::-1], block.seeds)
    assert sorted(result.documents["number"].tolist()) == np.unique(rankings).tolist()
    return rankings.tolist()


def brute_force_top_k(
    weights: np.ndarray, unused_mask: np.ndarray, depth: int
) -> list[list[int]]:
    doc_numbers = np.flatnonzero(unused_mask)
    scores = (weights[:NUM_SEEDS] > 0) @ weights[doc_numbers].T
    return [
        doc_numbers[np.lexsort((doc_numbers ^ seed, -seed_scores))[:depth]].tolist()
        for seed, seed_scores in enumerate(scores)
    ]


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    """Generate weights for 3,000 documents over common and rare terms, including duplicate and empty documents."""
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 30_000, (3000, 700)) * (
        rng.random((3000, 700)) < 3 / np.arange(7, 707)
    )
    matrix[::40], matrix[3::500] = matrix[7], 0
    return matrix


@pytest.mark.parametrize("rows_at_once", [1, 400, 10_000])
@pytest.mark.parametrize("depth", [1, 30, 2000])
def test_hits_and_tie_breaks_match_brute_force_regardless_of_shard_batching(
    weights, monkeypatch, rows_at_once, depth
):
    monkeypatch.setattr(retrieval, "_ROWS_AT_ONCE", rows_at_once)
    unused_mask = np.arange(len(weights)) % 3 > 0
    assert search(weights, unused_mask, 130, depth) == brute_force_top_k(
        weights, unused_mask, depth
    )


def test_prunes_most_candidates_before_ranking(weights, monkeypatch):
    candidate_counts = []
    original_largest = retrieval._largest
    unused_mask = np.ones(len(weights), bool)
    monkeypatch.setattr(
        retrieval,
        "_largest",
        lambda top_hits, hits: candidate_counts.append(hits.size)
        or original_largest(top_hits, hits),
    )
    assert search(weights, unused_mask, 500, 10) == brute_force_top_k(
        weights, unused_mask, 10
    )
    assert sum(candidate_counts) < NUM_SEEDS * len(weights) / 10


def test_shards_with_few_unused_documents_are_scored_in_one_batch(weights, monkeypatch):
    batch_sizes = []
    original_scores = WeightedLists.scores
    unused_mask = np.arange(len(weights)) % 10 == 0
    monkeypatch.setattr(
        WeightedLists,
        "scores",
        lambda *args: batch_sizes.append(args[-1]) or original_scores(*args),
    )
    assert search(weights, unused_mask, 100, 10) == brute_force_top_k(
        weights, unused_mask, 10
    )
    assert batch_sizes == [300]


def test_scores_beyond_single_precision_are_exact():
    weights = np.random.default_rng(0).integers(20_000, 30_000, (20, 2000))
    score_batches = make_weighted_lists(weights).scores(
        Queries.of(make_term_lists(weights[:2])), len(weights)
    )
    assert (
        np.vstack([scores for _, scores in score_batches]).tolist()
        == [weights.sum(axis=1).tolist()] * 2
    )
