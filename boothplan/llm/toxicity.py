"""Score toxicity as a calibrated probability, using gradient-boosted trees over dense features.

The features use a short fixed list of insults and a lexicon learned from the labels in Spark. Both the lexicon and
the trees overfit their training documents, so the sample is split into folds to avoid target leakage: each document
is featurized with the lexicon from the other folds, and calibration uses out-of-fold predictions.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from boothplan.functions import ColumnOrName
from boothplan.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    apply_text_udf,
)
from boothplan.llm.boosting import BoostedTrees, IsotonicCurve
from boothplan.llm.texts import sample_labelled_documents
from boothplan.llm.toxicity_features import (
    FEATURE_NAMES,
    NormalizedWords,
    extract_toxicity_features,
)
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.scratch import materialize

NUM_FOLDS = 5
# A word's strength is the fraction of its documents that are toxic, smoothed with this pseudocount of clean documents.
_PRIOR_CLEAN_DOCUMENTS = 1.5
_MIN_STRENGTH = 0.5
_WORDS_PER_TOXIC_DOCUMENT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon, one tree ensemble per fold, and the calibration curve from margins to probabilities."""

    lexicon: dict[str, float]
    ensembles: list[BoostedTrees]
    calibration: IsotonicCurve

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = extract_toxicity_features(texts, self.lexicon)
        return pa.array(
            self.calibration(
                np.mean(
                    [ensemble.margins(features) for ensemble in self.ensembles], axis=0
                )
            )
        )


def learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Learn one lexicon per held-out fold, followed by one from the full sample.

    Each toxic document contributes only its few strongest words. This excludes harmless rare words that merely
    co-occur with them, and bounds the lexicon size by the sample size.
    """
    words = array_distinct(
        apply_text_udf(
            lambda texts: NormalizedWords(texts).as_lists(), "array<string>", "text"
        )
    )
    doc_words = sample.select(
        "text_hash", "fold", "label", explode(words).alias("word")
    )

    def compute_strength(held_out_fold: int) -> Column:
        is_training = col("fold") != held_out_fold
        return count_if(is_training & (col("label") == 1)) / (
            count_if(is_training) + _PRIOR_CLEAN_DOCUMENTS
        )

    strengths = (
        doc_words.groupBy("word")
        .agg(array(*map(compute_strength, range(NUM_FOLDS + 1))).alias("strengths"))
        .select("word", posexplode("strengths").alias("left_out", "strength"))
        .filter(col("strength") > _MIN_STRENGTH)
    )
    strength_window = Window.partitionBy("text_hash", "left_out").orderBy(
        desc("strength"), "word"
    )
    top_words = (
        doc_words.filter("label = 1")
        .join(hint_shuffle_hash(strengths), "word")
        .filter("fold != left_out")
        .withColumn("rank", row_number().over(strength_window))
        .filter(col("rank") <= _WORDS_PER_TOXIC_DOCUMENT)
    )
    lexicons = [{} for _ in range(NUM_FOLDS + 1)]
    for held_out_fold, word, strength in sorted(
        top_words.select("left_out", "word", "strength").distinct().collect()
    ):
        lexicons[held_out_fold][word] = strength
    return lexicons


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column of ``labels``, using a sample of at most ``max_documents``.

    Identical texts are deduplicated and labeled by majority vote, with ties counted as toxic. Feature rows are
    collected to the driver, but texts are not. If there are no toxic labels, the model scores every text 0.
    """
    deduplicated = (
        sample_labelled_documents(docs, labels, "toxic", max_documents)
        .groupBy("text")
        .agg(F.round(avg("label")).cast("int").alias("label"))
        .withColumns(
            {
                "text_hash": xxhash64("text"),
                "fold": pmod(xxhash64("text"), lit(NUM_FOLDS)),
            }
        )
    )
    sample = materialize(deduplicated, "toxicity-sample")
    lexicons = learn_lexicons(sample)

    def featurize_fold(fold: int) -> DataFrame:
        lexicon = lexicons[fold]
        features = apply_text_udf(
            lambda texts: matrix_to_list_array(
                extract_toxicity_features(texts, lexicon)
            ),
            "array<double>",
            "text",
        )
        return sample.filter(col("fold") == fold).select(
            "text_hash", "fold", "label", features.alias("features")
        )

    training_data = (
        reduce(DataFrame.union, map(featurize_fold, range(NUM_FOLDS)))
        .orderBy("text_hash")
        .limit(max_documents)
        .toArrow()
    )
    features = list_array_to_matrix(training_data["features"], len(FEATURE_NAMES))
    targets = training_data["label"].to_numpy()
    folds = training_data["fold"].to_numpy()
    ensembles = [
        BoostedTrees.fit(features[folds != fold], targets[folds != fold])
        for fold in range(NUM_FOLDS)
    ]
    out_of_fold_margins = np.choose(
        folds, [ensemble.margins(features) for ensemble in ensembles]
    )
    return ToxicityModel(
        lexicons[NUM_FOLDS], ensembles, IsotonicCurve.fit(out_of_fold_margins, targets)
    )


def toxicity_score(model: ToxicityModel, text: ColumnOrName = "text") -> Column:
    """Return the probability, from 0 to 1, that a text is toxic. Requires no shuffle.

    The score depends only on the full text, so duplicates get identical scores. A null text is scored as an empty
    string, whose features are all 0. Empty input produces no scores.
    """
    return apply_text_udf(model.probabilities, "double", text)
