"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), built with joins.

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits, has a context
tree whose depth is the number of preceding bytes. Every node holds a Krichevsky-Trofimov (KT) estimate and averages
it with the product of its children. The weights depend only on counts, not on input order, so the trees are derived
from a single byte n-gram count: one aggregation per level bottom-up, then one join per level top-down.
"""

import math
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, log, sequence, shiftright

from boothplan.llm.batches import TextBytes, to_list_array, expand_ranges
from boothplan.llm.token_tables import Tokenizer, TokenTable, count_tokens
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.scratch import materialize

MAX_DEPTH = 6
# This byte never occurs in UTF-8. It pads the context before a text and is predicted once as the end-of-text marker.
BOUNDARY = b"\xff"
_STIRLING_SHIFT = 8


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return one packed n-gram per byte of each lowercased text, including its end-of-text marker.

    The predicted byte is in the low bits, and the ``depth`` preceding bytes are in the higher bits.
    """
    text = TextBytes(pc.ascii_lower(texts), BOUNDARY * (depth + 1))
    padded = BOUNDARY * 7 + text.data.tobytes()
    ngrams = (
        np.ndarray(len(text.data), ">i8", padded, strides=(1,))
        & (1 << 8 * (depth + 1)) - 1
    )
    is_valid = np.ones(len(text.data), bool)
    is_valid[expand_ranges(text.bounds[1:] - depth, np.full(len(texts), depth))] = False
    return to_list_array(ngrams[is_valid], np.diff(text.bounds) - depth)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with a shifted Stirling series, accurate to 1e-11 for arguments of at least 0.5."""
    shifted = value + _STIRLING_SHIFT
    inverse_square = 1 / (shifted * shifted)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / shifted
    shift_correction = log(
        reduce(mul, (value + step for step in range(_STIRLING_SHIFT)))
    )
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - shift_correction
    )


def _log_kt_estimate() -> Column:
    """Return the natural log of the KT probability of a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _ancestor_key(depth: int) -> Column:
    """Return the key of a node's ancestor at ``depth``.

    A key packs the context above a one-byte decision id, so masking off the oldest bytes gives an ancestor's key.
    """
    return col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _bit_decision_exprs(step: int | str) -> tuple[str, str]:
    """Return SQL expressions for the decision id and bit value at position ``step`` of a token's last byte."""
    return (
        f"shiftright(256 + (token & 255), 8 - {step})",
        f"(shiftright(token, 7 - {step}) & 1)",
    )


def _count_leaf_nodes(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Aggregate bit counts per leaf node, co-locating sibling contexts before exploding n-grams into eight decisions."""
    decision, bit = _bit_decision_exprs("step")
    return (
        ngram_counts.withColumn(
            "siblings", shiftright("token", 8).bitwiseAND((1 << 8 * depth) - 1 >> 8)
        )
        .repartition("siblings")
        .withColumn("step", explode(sequence(lit(0), lit(7))))
        .groupBy("siblings", expr(f"(token & -256) + {decision} AS node"))
        .agg(
            expr(f"sum(count * (1 - {bit})) AS zeros"),
            expr(f"sum(count * {bit}) AS ones"),
        )
    )


def _compute_level_weights(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame of nodes per level, root first. ``own`` is the mixture weight of a node's own estimate."""
    levels = [leaves.withColumns({"weighted": _log_kt_estimate(), "own": lit(1.0)})]
    for level in reversed(range(depth)):
        nodes = (
            levels[0]
            .groupBy(_ancestor_key(level).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("weighted").alias("children"),
            )
        )
        weighted_nodes = nodes.withColumn("estimate", _log_kt_estimate()).selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(estimate, children) + log1p(exp(-abs(estimate - children))) - ln(2) AS weighted",
            "1 / (1 + exp(children - estimate)) AS own",
        )
        levels.insert(0, weighted_nodes)
    return levels


def _predict_bit_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's ``zero`` and ``one`` probabilities, mixing all estimates on its path from the root."""

    def add_estimate(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            "node",
            "zero + unspent * own * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
            "one + unspent * own * (ones + 0.5D) / (zeros + ones + 1) AS one",
            "unspent * (1 - own) AS unspent",
        )

    mixture = add_estimate(
        levels[0].selectExpr("*", "0D AS zero", "0D AS one", "1D AS unspent")
    )
    for depth, children in enumerate(levels[1:]):
        parents = hint_shuffle_hash(mixture.withColumnRenamed("node", "parent"))
        mixture = add_estimate(
            children.withColumn("parent", _ancestor_key(depth)).join(parents, "parent")
        )
    return mixture


def fit_context_tree(
    docs: DataFrame, train_filter: Column, depth: int = 4
) -> TokenTable:
    """Fit on the rows matching ``train_filter`` and score every byte n-gram in ``docs``.

    ``score`` is the log10 probability of the n-gram's last byte given its context. Contexts seen only outside the
    training rows become zero-count nodes, so every text in ``docs`` can be scored exactly. A node has at most 256
    children, so no stage has a hot key.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes.")
    tokenizer = Tokenizer(partial(_extract_byte_ngrams, depth=depth), "long")
    ngram_counts = count_tokens(docs, tokenizer, train_filter)
    contexts = (
        _predict_bit_probabilities(
            _compute_level_weights(_count_leaf_nodes(ngram_counts, depth), depth)
        )
        .selectExpr(
            "shiftright(node, 8) AS context", "node & 255 AS decision", "zero", "one"
        )
        .repartition("context")
        .groupBy("context")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(decision, array(zero, one)))) AS chances"
            )
        )
    )
    score_expr = " + ".join(
        f"log10(chances[{decision}][int({bit})])"
        for decision, bit in map(_bit_decision_exprs, range(8))
    )
    joined = ngram_counts.withColumn("context", shiftright("token", 8)).join(
        hint_shuffle_hash(contexts), "context"
    )
    scores = joined.selectExpr("token", "uses", f"{score_expr} AS score")
    return TokenTable(tokenizer, materialize(scores, "context-tree"))
