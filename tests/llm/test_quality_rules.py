"""Tests for quality metrics against a reference implementation, and for rule cascade ordering and short-circuiting."""

import random

from pyspark.sql.functions import col, length, lit, repeat, sha2

from boothplan.llm import queries
from boothplan.llm.quality_rules import build_quality_report, standard_rules
from boothplan.llm.rule_cascade import (
    RuleProfile,
    apply_cascade,
    first_rejecting_rule,
    profile_rules,
)
from tests.comparison import assert_rows, get_physical_plan, collect_row_counts
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def expected_report(rows) -> list[tuple]:
    doc_metrics = (
        (doc_id, plain.compute_quality_metrics(text)) for doc_id, text in rows
    )
    return [
        (doc_id, *metrics, metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        for doc_id, metrics in doc_metrics
    ]


def test_sample_metrics_match_reference_and_only_low_quality_documents_are_rejected(
    spark, sample, sample_texts
):
    report = queries.quality_cascade(spark, sample)
    assert_rows(report.drop("kept"), expected_report(sample_texts.items()))
    assert not any(
        node in get_physical_plan(report) for node in ("Exchange", "Python", "Arrow")
    )
    labelled_df = report.join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
    assert labelled_df.filter("kept != (quality = 1 AND NOT base_failed)").isEmpty()


def test_edge_case_row_metrics_match_reference(odd):
    assert_rows(
        build_quality_report(odd).drop("rejected_by", "kept"),
        expected_report(EDGE_CASE_ROWS),
    )
    assert build_quality_report(odd.limit(0)).isEmpty()


def test_repetition_counts_handle_words_with_shared_prefixes(documents):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices(["a", "a1", "1", "a\x01", "10", "é\n"], k=n)))
        for n in range(150)
    ]
    assert_rows(
        build_quality_report(documents(rows)).drop("rejected_by", "kept"),
        expected_report(rows),
    )


def test_each_rule_rejects_its_target_defect(documents):
    clean_text = generate_text(1, 200)
    lines = [generate_text(n, 5) for n in range(20)]
    # Deliberately corrupted texts, keyed by the rule that should reject them (None for the clean text).
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(1, 49),
        "repetitive": f"{clean_text} {clean_text}".replace("\n", " "),
        "odd_word_length": " ".join(word * 5 for word in clean_text.split()),
        "symbols": clean_text.replace(" ", "## "),
        "exclamations": clean_text.replace(" ", "! "),
        "capitals": clean_text.upper(),
        "digits": " ".join(map(str, range(1000, 1100))),
        "duplicate_lines": "\n".join(f"Home\nMenu\n{line}" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.." for line in lines),
    }
    result_df = apply_cascade(
        documents(enumerate(texts_by_rule.values())), standard_rules()
    )
    assert_rows(
        result_df.drop("text"),
        [(n, rule, rule is None) for n, rule in enumerate(texts_by_rule)],
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejections = {
        frozenset({"wide", "twin", "slow"}): 50,
        frozenset({"slow"}): 30,
        frozenset({"narrow"}): 5,
    }
    costs = {"idle": 2, "slow": 1000, "twin": 11, "narrow": 10, "wide": 10}
    assert RuleProfile(costs, rejections).best_order() == [
        "wide",
        "narrow",
        "idle",
        "twin",
        "slow",
    ]


def test_profiling_orders_cheaper_of_two_equivalent_rules_first(documents):
    is_even = col("doc_id") % 2 == 0
    rules = {
        "dear": (length(sha2(repeat("text", 20_000), 512)) > 0) & is_even,
        "cheap": is_even,
    }
    profile = profile_rules(
        documents((n, "some text") for n in range(2000)), rules, sample_rows=200
    )
    assert profile.best_order() == ["cheap", "dear"]
    assert 100 < sum(profile.rejections.values()) < 300


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "odd": col("id") % 2 == 1,
        "fails_if_odd": lit(1) / (col("id") % 2 - 1) > 0,
    }
    assert collect_row_counts(
        spark.range(10).select(first_rejecting_rule(rules, list(rules)))
    ) == {("odd",): 5, (None,): 5}


def test_cascade_preserves_other_columns_and_treats_null_result_as_pass(odd):
    result_df = apply_cascade(odd, {"negative": col("doc_id") < 0})
    assert collect_row_counts(result_df, "kept", "n_words") == {
        (True, "mine"): len(EDGE_CASE_ROWS) - 1,
        (False, "mine"): 1,
    }
