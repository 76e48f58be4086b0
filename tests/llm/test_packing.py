"""Tests that sequence packing preserves every token ID and fills windows in reference BM25 ranking order."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boothplan.llm import bm25, pool, queries, retrieval
from boothplan.llm.batches import to_list_array
from boothplan.llm.bm25 import Queries, WeightedLists, count_terms
from boothplan.llm.byte_bpe import BatchEncoder
from boothplan.llm.packing import assemble_sequences, fill_windows, pack_by_retrieval
from tests.comparison import collect_row_counts
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return tokenizer_dir / queries.PACKING_TOKENIZER


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path) -> BatchEncoder:
    return BatchEncoder(path.read_text("utf-8"))


def sequence_lengths(chunks) -> list[int]:
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


FRAGMENTS = [
    *" \n\t\u00a0\u0085\u3000\x1c'é7.",
    "  ",
    "'s",
    "the",
    " sixteenletters",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == list(map(ids_of, texts))


def test_batch_encoder_matches_tokenizer_on_first_two_unicode_planes(encoder, ids_of):
    characters = [
        chr(code_point) for code_point in (*range(1, 0xD800), *range(0xE000, 0x20000))
    ]
    texts = [
        "".join(f"{character}'s " for character in batch)
        for batch in batched(characters, 500)
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_batch_encoder_falls_back_for_unusual_texts_and_tokenizers(
    encoder, ids_of, tokenizer_dir
):
    texts = [" " * 5000 + "a", "a\0b", "Plain words"]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )
    word_bpe_json = (tokenizer_dir / "word_bpe_49k.json").read_text("utf-8")
    expected = (
        Tokenizer.from_str(word_bpe_json).encode(texts[2], add_special_tokens=False).ids
    )
    assert BatchEncoder(word_bpe_json).encode(pa.array(texts))[2].tolist() == expected


def test_each_sample_token_is_packed_exactly_once(spark, sample, sample_texts, ids_of):
    chunks = queries.retrieval_packing(spark, sample).collect()
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    packed_counts = Counter()
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert set(sequence_lengths(chunks)[:-1]) == {1024}


def reference_bm25_scores(texts: list[str]) -> np.ndarray:
    """Return BM25 scores, scaled by 1024, of each text (column) for the distinct terms of every other text (row)."""
    corpus = [Counter(re.findall("[a-z0-9]+", text.lower())) for text in texts]
    doc_freqs = Counter(term for tf in corpus for term in tf)
    mean_length = np.mean([tf.total() for tf in corpus])

    def term_weight(term: str, tf: Counter) -> int:
        idf = max(
            0.0,
            math.log((len(corpus) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)),
        )
        return round(
            1024
            * idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    weights = [{term: term_weight(term, tf) for term in tf} for tf in corpus]
    scores = np.array(
        [
            [sum(map(row.get, row.keys() & seed.keys())) for row in weights]
            for seed in corpus
        ]
    )
    return scores - np.diag(scores.diagonal())


def reference_packing_runs(
    scores: np.ndarray, remaining: list[int], window: int, seeds: list[int]
) -> list[tuple[int, int]]:
    """Return (document, length) token runs from greedily filling each seed's window with the top-scoring unused documents."""
    runs = []
    for seed in filter(remaining.__getitem__, seeds):
        capacity = -remaining[seed] % window
        runs.append((seed, remaining[seed]))
        remaining[seed] = 0
        while capacity > 0 and any(remaining):
            best_doc = min(
                filter(remaining.__getitem__, range(len(remaining))),
                key=lambda row: (-scores[seed, row], row ^ seed),
            )
            length = (
                min(remaining[best_doc], capacity)
                + max(remaining[best_doc] - capacity, 0) // window * window
            )
            runs.append((best_doc, length))
            remaining[best_doc], capacity = (
                remaining[best_doc] - length,
                capacity - length,
            )
    return runs


def get_token_doc_ids(chunks) -> list[int]:
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    return [chunk.doc_id for chunk in sorted_chunks for _ in range(chunk.length)]


@pytest.fixture(scope="module")
def word_soup() -> list[str]:
    """Generate texts of widely varying length over a skewed vocabulary, including duplicates and empty strings."""
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(2, 1.2)) for _ in range(240)]
    texts = [
        ", ".join(f"W{int(rng.paretovariate(0.3)) % 900}" for _ in range(length))
        for length in lengths
    ]
    return [texts[7] if n % 9 == 0 else text for n, text in enumerate(texts)]


def test_edge_case_rows_round_trip_through_packing(odd, path, ids_of):
    chunks_df = pack_by_retrieval(
        odd, path, window=64, end_id=70_000, shard_bytes=100_000
    )
    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks_df.collect()
        for indexed_token in enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
    )
    tokenized_docs = [
        (doc_id, [*ids_of(text), 70_000]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    *full_sizes, last_size = (
        len(sequence.token_ids)
        for sequence in sorted(assemble_sequences(chunks_df).collect())
    )
    assert (
        set(full_sizes) == {4 * 64}
        and sum(full_sizes) + last_size == 4 * packed_tokens.total()
    )
    assert pack_by_retrieval(odd.limit(0), path).isEmpty()


@pytest.mark.parametrize("dense_terms", [0, 20, 1000])
def test_bm25_scores_use_corpus_wide_statistics(word_soup, monkeypatch, dense_terms):
    monkeypatch.setattr(bm25, "_DENSE_TERMS", dense_terms)
    monkeypatch.setattr(bm25, "_SCORES_AT_ONCE", 1000)
    terms, postings = count_terms(pa.array(word_soup))
    posting_lists = WeightedLists.of(
        terms,
        postings,
        postings.sizes,
        len(word_soup),
        postings.counts.sum() / len(word_soup),
    )
    seeds = np.arange(100)
    rows = np.arange(239, 100, -2)
    score_batches = posting_lists.among(rows).scores(
        Queries.of(to_list_array(*posting_lists.terms_of(seeds))), len(rows)
    )
    assert (
        np.vstack([scores for _, scores in score_batches]).tolist()
        == reference_bm25_scores(word_soup)[seeds][:, rows].tolist()
    )


def test_fill_windows_fills_seed_window_and_leaves_overflow_unused():
    def get_runs(is_exhaustive: bool) -> list[tuple]:
        rankings = np.array([[0, 3, 4, 1], [4, 3, 2, 1], [0, 1, 3, 4]])
        remaining = np.array([24, 1, 7, 2, 17])
        return list(
            fill_windows(np.array([0, 2, 1]), rankings, remaining, 10, is_exhaustive)
        )

    assert get_runs(False) == [
        (0, 24, 24, True),
        (3, 2, 2, False),
        (4, 17, 14, False),
        (2, 7, 7, True),
        (4, 3, 3, False),
    ]
    assert get_runs(True) == [*get_runs(False), (1, 1, 1, True)]


def test_sharded_packing_matches_greedy_reference_order(
    documents, path, word_soup, ids_of, monkeypatch
):
    monkeypatch.setattr(pool, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(retrieval, "_RANKINGS_PER_MERGE", 2)
    chunks_df = pack_by_retrieval(
        documents(enumerate(word_soup)).repartition(7), path, window=48, shard_bytes=900
    )
    runs = reference_packing_runs(
        reference_bm25_scores(word_soup),
        [len(ids_of(text)) + 1 for text in word_soup],
        48,
        list(range(240)),
    )
    assert get_token_doc_ids(chunks_df.collect()) == [
        doc_id for doc_id, length in runs for _ in range(length)
    ]


def test_small_blocks_defer_seeds_but_still_select_top_unused_documents(
    documents, path, word_soup, ids_of
):
    docs = documents(enumerate(word_soup))
    lengths = [len(ids_of(text)) + 1 for text in word_soup]
    chunks = pack_by_retrieval(
        docs, path, window=48, shard_bytes=3000, block_seeds=150, block_hits=1500
    ).collect()
    token_doc_ids = get_token_doc_ids(chunks)
    scores = reference_bm25_scores(word_soup)
    seeds = []
    while len(
        expected := [
            n
            for n, size in reference_packing_runs(scores, [*lengths], 48, seeds)
            for _ in range(size)
        ]
    ) < len(token_doc_ids):
        assert expected == token_doc_ids[: len(expected)]
        seeds.append(token_doc_ids[len(expected)])
    assert expected == token_doc_ids and seeds != sorted(seeds)
    assert set(sequence_lengths(chunks)[:-1]) == {48}


def test_same_topic_documents_are_packed_together_across_shards(documents, path):
    rows = [
        (
            n,
            f"{generate_text(n, 6)} "
            + " ".join(f"topic{n % 20}term{k}" for k in range(5)),
        )
        for n in range(400)
    ]
    sequences = assemble_sequences(
        pack_by_retrieval(documents(rows), path, window=128, shard_bytes=2_000)
    ).collect()
    assert (
        np.mean(
            [
                doc_id % 20 == doc_ids[0] % 20
                for _, _, doc_ids, _ in sequences
                for doc_id in doc_ids[1:]
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                len({doc_id % 20 for doc_id in sequence.doc_ids})
                for sequence in sequences
            ]
        )
        < 1.3
    )


def test_packing_of_duplicates_is_independent_of_partitioning(documents, path):
    docs = documents(
        (n, generate_text(n if n % 3 else "copy", 30)) for n in range(2500)
    )
    baseline = collect_row_counts(pack_by_retrieval(docs, path))
    assert (
        collect_row_counts(
            pack_by_retrieval(docs.repartition(5), path, shard_bytes=30_000)
        )
        == baseline
    )


def test_many_duplicate_rows_are_packed_in_bounded_blocks(documents, path):
    chunks = pack_by_retrieval(
        documents([(1, "again")] * 10_500), path, shard_bytes=20_000
    ).collect()
    assert sequence_lengths(chunks) == [1024] * 20 + [520]
