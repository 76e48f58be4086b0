"""Tests for the linear-chain CRF against brute-force enumeration, and for its accuracy on held-out documents."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from boothplan.llm import queries
from boothplan.llm.chain_crf import ChainCrf
from boothplan.llm.line_quality import (
    Lines,
    drop_low_quality,
    fit_line_model,
    line_scores,
    quality_score,
)
from boothplan.operators.small import create_small_dataframe
from tests.comparison import assert_rows, collect_row_counts
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS

FEATURES = np.random.default_rng(0).normal(size=(11, 3))
SEQUENCE_START_MASK = np.isin(np.arange(11), [0, 1, 7, 9])
PARAMETERS = np.random.default_rng(1).normal(size=7) * 2


def make_crf(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))


@pytest.fixture(scope="module")
def model(spark, sample) -> ChainCrf:
    return queries.quality_model(spark, sample)


def test_marginals_and_likelihood_match_brute_force_enumeration():
    crf = make_crf(PARAMETERS)
    label_sequences = np.array(list(product((0, 1), repeat=11)))
    transition_scores = (
        crf.transitions[label_sequences[:, :-1], label_sequences[:, 1:]]
        @ ~SEQUENCE_START_MASK[1:]
    )
    probabilities = np.exp(label_sequences @ FEATURES @ crf.weights + transition_scores)
    probabilities /= probabilities.sum()
    assert crf.marginals(FEATURES, SEQUENCE_START_MASK) == pytest.approx(
        probabilities @ label_sequences
    )
    assert crf.loss(FEATURES, SEQUENCE_START_MASK, label_sequences[1234])[
        0
    ] == pytest.approx(-np.log(probabilities[1234]))


def test_gradient_matches_finite_differences():
    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        return make_crf(parameters).loss(
            FEATURES, SEQUENCE_START_MASK, np.arange(11) // 2 % 2
        )

    numerical_gradient = [
        (loss(PARAMETERS + step)[0] - loss(PARAMETERS - step)[0]) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert loss(PARAMETERS)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def plain_line_features(text: str) -> list[list[float]]:
    char_classes = (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:]",
        rb"[!?]",
        rb"[|/\\_=~]",
        rb"[][#*$%&<>{}@^+]",
    )
    lines = [line.strip() for line in text.encode().split(b"\n") if line.split()]
    features = []
    for line_index, line in enumerate(lines):
        words = line.split()
        num_bytes = sum(map(len, words))
        features.append(
            [
                *(
                    (len(re.findall(pattern, line)) / num_bytes) ** 0.5
                    for pattern in char_classes
                ),
                (sum(map(bytes.__eq__, words, words[1:])) / len(words)) ** 0.5,
                1 - len(set(words)) / len(words),
                np.log(len(words) / 30) / 4,
                np.log(num_bytes / len(words) / 5),
                line[:1].isupper(),
                line.endswith(b"."),
                line in lines[:line_index],
            ]
        )
    return features


def test_line_features_match_per_line_reference(sample_texts):
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            "Go go go | 12%!\n Go go go | 12%! ",
            *[*sample_texts.values()][:150],
        )
    ]
    lines = Lines.of(pa.array(texts))
    expected = list(map(plain_line_features, texts))
    assert np.bincount(lines.rows, minlength=len(texts)).tolist() == list(
        map(len, expected)
    )
    np.testing.assert_allclose(lines.features, sum(expected, []), atol=1e-12)


def test_held_out_predictions_agree_with_labels(spark, sample):
    scores = queries.line_quality_scores(spark, sample)
    held_out_df = scores.filter("held_out").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_row_counts(held_out_df, "quality", "predicted")
    assert confusion_matrix[0, 0] >= 10 * max(
        confusion_matrix[0, 1], 0.5
    ) and confusion_matrix[1, 1] >= 50 * max(confusion_matrix[1, 0], 1)


def test_held_out_labels_do_not_leak_into_training(spark, sample, model, target):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    target.replace(
        "labels",
        spark.read.parquet(f"{sample}/labels.parquet").withColumn(
            "quality", flipped_label
        ),
    )
    target.replace(
        "documents", spark.read.parquet(f"{sample}/documents.parquet").repartition(3)
    )
    assert (
        queries.quality_model(spark, target.root).weights.tolist()
        == model.weights.tolist()
    )


def test_low_quality_lines_reduce_score_in_proportion_to_length(
    documents, model, sample_texts
):
    clean_lines = [
        line
        for text in sample_texts.values()
        for line in re.findall(r"(?m)^[A-Z][\w ,.]{200,400}$", text)
    ][:2]
    # The middle two lines are deliberately corrupted copies of the clean lines.
    lines = [
        clean_lines[0],
        clean_lines[0].replace(" ", " | "),
        clean_lines[1].upper().replace(" ", "!! "),
        clean_lines[1],
    ]
    per_line_scores, score = (
        documents([(0, "\n\n".join(lines))])
        .select(line_scores(model), quality_score(model))
        .first()
    )
    assert np.round(per_line_scores).tolist() == [1, 0, 0, 1]
    assert score == pytest.approx(
        np.average(
            per_line_scores,
            weights=[len("".join(line.split()).encode()) for line in lines],
        )
    )


def test_edge_case_row_scores_depend_only_on_text(odd, documents, model):
    scores = odd.select("text", quality_score(model).alias("score")).collect()
    assert all(
        0 < score <= 1 if plain.words(text) else score == 0 for text, score in scores
    )
    assert len({(text, round(score, 9)) for text, score in scores}) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    filtered_df = drop_low_quality(odd, model)
    assert_rows(
        filtered_df.select("text", "score"),
        [(text, "mine") for text, score in scores if score >= 0.3],
    )
    assert (
        0
        <= documents([(0, "Line.\n" * 200_000)]).select(quality_score(model)).first()[0]
        <= 1
    )


@pytest.mark.parametrize("labels", [[], [(3, None), (None, 1), (0, 1), (99, 0)]])
def test_lines_score_one_half_without_labelled_training_lines(spark, odd, labels):
    model = fit_line_model(
        odd, create_small_dataframe(spark, labels, "doc_id long, quality int")
    )
    assert set(collect_row_counts(odd.select(quality_score(model)))) == {(0.0,), (0.5,)}
