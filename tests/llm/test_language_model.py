"""Tests for context tree weighting (CTW) against a recursive reference, and for the unigram model against SQL."""

import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, median

from boothplan.llm import queries
from boothplan.llm.language_model import score_language
from boothplan.sql_statements import SqlStatements
from tests.comparison import assert_matches_sql
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS


def test_sample_unigram_scores_match_sql_and_held_out_texts_compress(
    spark, sample, sample_texts, tmp_path
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts]
    columns = {
        "doc_id": list(sample_texts),
        "text": list(sample_texts.values()),
        "held_out": held_out,
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    scores = queries.context_tree_scores(spark, sample)
    assert_matches_sql(
        scores.drop("score", "bits_per_byte"),
        tmp_path,
        SqlStatements().standalone("unigram_scores"),
    )
    assert 1.5 < scores.filter("held_out").agg(median("bits_per_byte")).first()[0] < 2.6


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(0, 1 << 20), (2, 0), (3, 200)])
def test_scores_match_reference_ctw_regardless_of_broadcast_threshold(
    documents, depth, broadcast_bytes
):
    train_texts = ["Abracadabra", "cadabra abra", "", "ábaco", None, "aaaaaaaaaaaa"]
    test_texts = ["abra", "zebra 😀", "a" * 40]
    rows = list(enumerate(train_texts + test_texts))
    scores = sorted(
        score_language(
            documents(rows), col("doc_id") >= len(train_texts), depth, broadcast_bytes
        ).collect()
    )
    reference_model = plain.ReferenceCtwModel(train_texts, depth)
    assert [row.score for row in scores] == pytest.approx(
        [reference_model.log10_probability(text) for _, text in rows], rel=1e-9
    )
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in scores[6:]] == [
        (2, 2, 11),
        (3, 1, 11),
        (2, 1, 11),
    ]
    assert scores[6].base_score == pytest.approx(math.log10(2 / 18 * 7 / 18))


def test_edge_case_rows_score_eight_bits_per_byte_without_training_data(odd):
    scores = score_language(odd, lit(True), depth=1, broadcast_bytes=1000).collect()
    expected = [(doc_id, len(plain.words(text)) + 1) for doc_id, text in EDGE_CASE_ROWS]
    assert sorted(((row.doc_id, row.n_tokens) for row in scores), key=str) == sorted(
        expected, key=str
    )
    assert {
        (row.n_known, row.base_score, round(row.bits_per_byte, 6)) for row in scores
    } == {(0, 0.0, 8.0)}


def test_empty_input_returns_no_scores(odd):
    assert score_language(odd.limit(0), lit(False), depth=1).isEmpty()
