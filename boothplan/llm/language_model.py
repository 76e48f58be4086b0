"""Document likelihood scoring with language models trained on the corpus."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10, octet_length, signum

from boothplan.concurrency import run_concurrently
from boothplan.llm.context_tree import fit_context_tree
from boothplan.llm.texts import text_or_empty
from boothplan.llm.token_tables import (
    Tokenizer,
    TokenTable,
    count_tokens,
    sum_over_tokens,
)
from boothplan.operators.small import MAX_BROADCAST_BYTES


def _tokenize_with_eos(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, followed by the empty string as the end-of-sequence (EOS) token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def fit_unigrams(docs: DataFrame, train_filter: Column) -> tuple[TokenTable, int]:
    """Fit a unigram model with add-one smoothing and one unknown-word class. Also return the training token count."""
    tokenizer = Tokenizer(_tokenize_with_eos, "string")
    counts_df = count_tokens(docs, tokenizer, train_filter)
    train_tokens, vocab_size = counts_df.selectExpr(
        "zeroifnull(sum(count))", "count_if(count > 0)"
    ).first()
    scores_df = counts_df.select(
        "token",
        "uses",
        lit(1.0).alias("n_tokens"),
        signum("count").alias("n_known"),
        log10((col("count") + 1) / (train_tokens + vocab_size + 1)).alias("base_score"),
    )
    return TokenTable(tokenizer, scores_df), train_tokens


def score_language(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score every document with a context tree and a unigram model, both trained on the rows not ``held_out``.

    ``score`` is the tree's log10 probability of the text including EOS, and ``bits_per_byte`` is the corresponding
    code length. The unigram model provides ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` as a
    baseline. Both models lowercase ASCII letters only.

    A null or empty text is scored as EOS alone. A null ``held_out`` is treated as false. Duplicate rows are trained
    on and scored individually, and null ids are preserved. Without training data, every byte costs eight bits.
    Empty input returns no rows, and other columns are ignored unless ``held_out`` references them.
    """
    docs = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    train_filter = ~col("held_out")
    tree, (unigrams, train_tokens) = run_concurrently(
        docs.sparkSession,
        lambda: fit_context_tree(docs, train_filter, depth),
        lambda: fit_unigrams(docs, train_filter),
    )
    passthrough_cols = [
        col("doc_id"),
        col("held_out"),
        (octet_length(text_or_empty()) + 1).alias("symbols"),
    ]
    return sum_over_tokens(
        docs, [unigrams, tree], passthrough_cols, broadcast_bytes
    ).select(
        "doc_id",
        "held_out",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") / math.log10(2) / col("symbols")).alias("bits_per_byte"),
    )
