"""Tests for SimHash fingerprints against a reference implementation, and for clusters against all-pairs comparison."""

import random

import pytest

from boothplan.llm import queries
from boothplan.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    cluster_near_duplicates,
)
from boothplan.operators.small import create_small_dataframe
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def test_sample_clusters_match_all_pairs_comparison(spark, sample, sample_texts):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in sample_texts.items()
    }
    clusters = plain.cluster_by_hamming_distance(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.simhash_classes(spark, sample), expected)


def test_chain_of_small_edits_is_clustered_transitively(documents):
    words = generate_text("chain", 1500).split()
    texts = {}
    for step in range(150):
        words[7 * step] = "edited"
        texts[step * 37 % 150] = " ".join(words)
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    clusters = plain.cluster_by_hamming_distance(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[cluster_id]).bit_count() > 6
        for doc_id, cluster_id in clusters.items()
    )
    assert_rows(
        cluster_near_duplicates(documents(texts.items())).drop("fingerprint"),
        list(clusters.items()),
    )


@pytest.mark.parametrize(
    ("max_distance", "segments", "cell_size"),
    [(3, 2, 256), (3, 2, 3), (3, 4, 20), (5, 2, 256)],
)
def test_hamming_edges_give_exact_components_without_emitting_all_pairs(
    spark, max_distance, segments, cell_size
):
    rng = random.Random(0)

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = [0, 2**63, 2**64 - 1]
    for _ in range(400):
        values.append(flip_random_bits(values[-1], rng.randint(1, 7)))
    values += [
        flip_random_bits(values[9], rng.randint(0, 5), range(40, 51))
        for _ in range(600)
    ]
    signed_values = {value - (value >> 63 << 64) for value in values}
    edges = build_hamming_edges(
        create_small_dataframe(spark, zip(signed_values), "fingerprint long"),
        max_distance,
        segments,
        cell_size,
    ).collect()
    assert plain.components(signed_values, edges) == plain.cluster_by_hamming_distance(
        {value: value for value in signed_values}, max_distance
    )
    assert len(edges) < 8 * len(signed_values)


def test_every_edge_case_row_is_assigned_a_cluster(odd):
    cluster_ids = [0, 0, 0, 3, 4, 4, 6, 7, 8, 9, 10, 11, 11, 11, 11, None, 0, -(2**63)]
    fingerprints = [
        value - (value >> 63 << 64)
        for value in (plain.simhash(text) for _, text in EDGE_CASE_ROWS)
    ]
    doc_ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows(
        cluster_near_duplicates(odd),
        list(zip(doc_ids, fingerprints, cluster_ids, strict=True)),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    expected = [
        (*EDGE_CASE_ROWS[index], "mine")
        for index in (0, 3, 4, 6, 7, 8, 9, 10, 11, 13, 15, 17)
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "row_key"), expected)


def test_empty_input_returns_no_clusters(odd):
    assert cluster_near_duplicates(odd.limit(0)).isEmpty()
