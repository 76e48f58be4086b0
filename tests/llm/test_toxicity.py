"""Test toxicity features, boosted trees, calibration and held-out accuracy. The insults used here are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from boothplan.llm import queries
from boothplan.llm.boosting import BoostedTrees, IsotonicCurve
from boothplan.llm.toxicity import fit_toxicity_model, toxicity_score
from boothplan.llm.toxicity_features import FEATURE_NAMES, extract_toxicity_features
from boothplan.operators.small import create_small_dataframe
from tests.comparison import collect_row_counts
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def test_features_match_hand_computed_values():
    texts = pa.array(["you", "YOU are an 1d!0t, a “zork”, a ZORK!! 42", "idiot$$$", ""])
    features = extract_toxicity_features(texts, {"zork": 0.8})
    assert dict(zip(FEATURE_NAMES, features[1])) == pytest.approx(
        {
            "log_words": np.log(9),
            "insult_density": 1 / 9,
            "distinct_insults": 1,
            "learnt_density": 2 * np.log(4) / 9,
            "learnt_evidence": np.log(4),
            "strongest_learnt": 0.8,
            "second_person_density": 1 / 9,
            "second_person_proximity": 1 / 3,
            "capital_rate": 7 / 44,
            "exclamation_rate": 3 / 44,
            "punctuation_rate": 2 / 44,
            "obfuscation_rate": 1 / 9,
            "obfuscated_hit_rate": 1 / 9,
        }
    )
    assert features[:, FEATURE_NAMES.index("insult_density")].tolist() == [
        0,
        1 / 9,
        1,
        0,
    ]
    assert (
        features[2, FEATURE_NAMES.index("second_person_proximity")] == 0
        and not features[3].any()
    )


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    margins = BoostedTrees.fit(features[:3000], labels[:3000]).margins(features[3000:])
    assert np.mean((margins > 0) == labels[3000:]) > 0.95


def reference_tree_predictions(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's leaf value in a tree fitted by exhaustive split search at every node."""

    def score_node(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    splits = [column <= value for column in features.T for value in np.unique(column)]
    left = max(splits, key=lambda mask: score_node(mask) + score_node(~mask))
    leaf_values = np.full(
        len(gradients), -0.25 * gradients.sum() / (hessians.sum() + 1)
    )
    if depth and score_node(left) + score_node(~left) - score_node(left | ~left) > 0.5:
        for child in (left, ~left):
            leaf_values[child] = reference_tree_predictions(
                features[child], gradients[child], hessians[child], depth - 1
            )
    return leaf_values


def test_splits_and_margins_match_exhaustive_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 25, (600, 4)) ** 2 / 7
    labels = (
        features[:, 0] - features[:, 1] * (features[:, 2] > 20) + rng.normal(0, 15, 600)
        > 10
    ).astype(int)
    margins = np.full(600, np.log((labels.sum() + 0.5) / (600 - labels.sum() + 0.5)))
    for _ in range(6):
        probs = 1 / (1 + np.exp(-margins))
        margins += reference_tree_predictions(
            features, probs - labels, probs * (1 - probs), depth=3
        )
    assert BoostedTrees.fit(features, labels, trees=6).margins(
        features
    ) == pytest.approx(margins)


def test_calibration_matches_isotonic_regression_formula():
    margins = np.arange(40.0)
    labels = (np.random.default_rng(0).uniform(-10, 50, 40) < margins).astype(int)
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    assert IsotonicCurve.fit(np.tile(margins, 2), np.tile(labels, 2))(
        margins
    ) == pytest.approx(expected)


def test_detects_held_out_toxic_documents_with_few_false_positives(spark, sample):
    scores_df = queries.toxicity_scores(spark, sample)
    held_out_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    confusion = collect_row_counts(held_out_df, "toxic", "predicted")
    assert confusion[1, 1] > confusion[1, 0] and confusion[0, 0] >= 30 * max(
        confusion[0, 1], 1
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample, target):
    def score_with_flipped_fold(fold: int | None):
        flipped = when(
            expr("crc32(string(doc_id)) % 5") == fold, 1 - col("toxic")
        ).otherwise(col("toxic"))
        target.replace(
            "labels",
            spark.read.parquet(f"{sample}/labels.parquet").withColumn("toxic", flipped),
        )
        return collect_row_counts(queries.toxicity_scores(spark, target.root))

    target.replace("documents", spark.read.parquet(f"{sample}/documents.parquet"))
    assert (
        score_with_flipped_fold(0)
        == score_with_flipped_fold(None)
        != score_with_flipped_fold(1)
    )


def test_learns_unknown_insults_from_labels(spark, documents):
    rng = random.Random(0)
    slurs = [f"zork{letter}" for letter in "abcdefgh"]
    docs_df = documents(
        (n, " ".join([generate_text(n, 40), *rng.choices(slurs, k=3 * (n % 8 == 0))]))
        for n in range(800)
    )
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 8 == 0)) for n in range(600)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(docs_df, labels_df, max_documents=500)
    assert set(sorted(model.lexicon, key=model.lexicon.get)[-8:]) == set(slurs)
    held_out_df = docs_df.filter("doc_id >= 600").select(
        docs_df.doc_id % 8 == 0, toxicity_score(model) >= 0.5
    )
    assert collect_row_counts(held_out_df) == {(True, True): 25, (False, False): 175}


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 0), (3, None), (None, 1), (10, 0), (11, 1), (11, 0)]]
)
def test_edge_case_rows_and_labels_yield_one_probability_per_text(spark, odd, labels):
    model = fit_toxicity_model(
        odd, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )
    scores = [
        (text or "", score)
        for text, score in odd.select("text", toxicity_score(model)).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == len(dict(scores))
    assert all(0 <= score <= bool(labels) for _, score in scores)
    assert odd.limit(0).select(toxicity_score(model)).isEmpty()
