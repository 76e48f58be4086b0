"""Tests for benchmark decontamination, checked against brute-force alignment."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from boothplan.llm import decontamination, queries
from boothplan.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
    find_too_short_items,
)
from boothplan.operators.small import create_small_dataframe
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


@pytest.fixture
def benchmark(spark):
    return lambda *texts: create_small_dataframe(
        spark, enumerate(texts), "item_id long, text string"
    )


def test_detects_sample_contamination_without_false_positives(
    spark, sample, sample_texts
):
    items = {
        row["item_id"]: row["text"]
        for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    }
    report = queries.benchmark_contamination(spark, sample).collect()
    assert sorted(row.doc_id for row in report) == sorted(sample_texts) and any(
        row.contaminated for row in report
    )
    for row in report:
        if row.contaminated:
            assert (
                plain.max_window_overlap(sample_texts[row.doc_id], items[row.item_id])
                >= 11
            )
        else:
            assert not any(item in sample_texts[row.doc_id] for item in items.values())


def test_tolerates_at_most_two_substitutions_at_any_position(documents, benchmark):
    item = [f"Wört{i}" for i in range(13)]
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    passages = (
        ", ".join("other" if i in positions else item[i].upper() for i in range(13))
        for positions in substitutions
    )
    docs = documents(
        (n, f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 5)}")
        for n, passage in enumerate(passages)
    )
    overlaps = [13 - len(positions) for positions in substitutions]
    expected = [
        (n, True, 0, overlap) if overlap >= 11 else (n, False, None, 0)
        for n, overlap in enumerate(overlaps)
    ]
    assert_rows(find_contamination(docs, benchmark(" ".join(item))), expected)


@pytest.mark.parametrize("filter_blocks", [1 << 20, 1])
def test_overlaps_match_brute_force_on_two_word_vocabulary(
    documents, benchmark, monkeypatch, filter_blocks
):
    monkeypatch.setattr(decontamination, "_FILTER_BLOCKS", filter_blocks)
    rng = random.Random(1)
    *texts, first_item, second_item = (
        " ".join(rng.choices("ab", k=rng.randint(11, 22))) for _ in range(300)
    )
    overlaps = [
        max(plain.max_window_overlap(text, item) for item in (first_item, second_item))
        for text in texts
    ]
    assert 30 < sum(overlap >= 11 for overlap in overlaps) < 270
    report = find_contamination(
        documents(enumerate(texts)), benchmark(first_item, second_item)
    )
    assert_rows(
        report.select("doc_id", "matched_words"),
        [(n, overlap * (overlap >= 11)) for n, overlap in enumerate(overlaps)],
    )


def test_matches_short_and_cjk_items_and_reports_items_below_min_words(
    documents, benchmark, caplog
):
    items = benchmark(
        "What is the capital of Zembla?",
        "猫は窓の外を見ていた。雨はまだ降っている。",
        "a b c d e f g h i j k",
        "yes or no",
    )
    expected_item_ids = {
        "She asked: what is the capital of ZEMBLA, then?": 0,
        "その日、猫は窓の外を見ていた。雨はまだ降っている。それから": 1,
        "so a b c d e x g h i j k it is": 2,
        **dict.fromkeys(
            [
                "What is the capital of France?",
                "a b c d x x g h i j k",
                "猫は窓",
                "yes or no",
            ]
        ),
    }
    report = find_contamination(documents(enumerate(expected_item_ids)), items)
    assert_rows(
        report.select("doc_id", "item_id"), list(enumerate(expected_item_ids.values()))
    )
    assert "1 benchmark items have fewer than 5 words" in caplog.text
    assert_rows(find_too_short_items(items), [(3, "yes or no")])


def test_overlaps_match_brute_force_for_each_item_length(documents, benchmark):
    items = [[f"w{length}n{i}" for i in range(length)] for length in range(1, 14)]
    texts = [
        " ".join(
            ["before"] * (count % 2)
            + ["other" if i in positions else word for i, word in enumerate(item)]
        )
        for item in items
        for count in range(4)
        for positions in combinations(range(len(item)), count)
    ]

    def find_expected_match(text: str) -> tuple[int | None, int]:
        overlaps = [plain.max_window_overlap(text, " ".join(item)) for item in items]
        matches = [
            (n, overlap)
            for n, overlap in enumerate(overlaps)
            if overlap >= n + 1 - (n + 1 >= 7) - (n + 1 >= 13)
        ]
        return matches[0] if matches else (None, 0)

    report = find_contamination(
        documents(enumerate(texts)),
        benchmark(*map(" ".join, items)),
        SpacedSeeds(min_words=1),
    )
    assert_rows(
        report.drop("contaminated"),
        [(n, *find_expected_match(text)) for n, text in enumerate(texts)],
    )


def test_edge_case_rows_are_flagged_independently_by_text(odd, benchmark):
    leaked_texts = [
        generate_text("same id", 120),
        generate_text("no id", 120),
        generate_text("long", 40_000),
    ]
    items = benchmark(
        None, "", *(" ".join(text.split()[-20:]) for text in leaked_texts * 2)
    )
    flags_df = find_contamination(odd, items).select("doc_id", "contaminated")
    assert_rows(
        flags_df, [(doc_id, text in leaked_texts) for doc_id, text in EDGE_CASE_ROWS]
    )
    clean_df = drop_contaminated(odd, items)
    assert clean_df.columns == odd.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts],
    )
    assert drop_contaminated(odd, benchmark()).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(odd.limit(0), items).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
