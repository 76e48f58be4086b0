"""Tests for table comparison by logical type, digest, sketch and bucket, checked against row counts in Python."""

import random
from collections import Counter
from datetime import date

import pytest

from boothplan.cli import main
from boothplan.errors import InvalidInputError, MissingInputError
from boothplan.operators.compare import (
    diff_tables,
    fingerprints,
    summarize_matches,
    unmatched_rows,
    compare_row_counts,
)
from boothplan.operators.sketches import DifferenceSketch, differing_rows
from boothplan.operators.small import create_small_dataframe
from boothplan.quality.migration import verify_copy, verify_tables
from tests.comparison import assert_rows

SCHEMA = "code long, name string"

# Pairs of SQL values; the first value of each pair determines the logical type.
EQUAL_VALUE_PAIRS = [
    ("0.333333333BD", "0.333333333333BD"),
    ("0.3333333333331BD", "0.3333333333332BD"),
    ("1 / 3", "0.333333333333BD"),
    ("0.1D + 0.2D", "0.3D"),
    ("bigint(NULL)", "'#N/A'"),
    ("12L", "'12.0'"),
    ("12L", "12Y"),
    ("9007199254740993L", "'9007199254740993.0'"),
    ("0L", "-0.0D"),
    ("1", "true"),
    ("double('NaN')", "decimal(NULL)"),
    ("int(NULL)", "'NaN'"),
    ("double('inf')", "'Infinity'"),
    ("1e300D", "'1E+300'"),
    ("DATE '2025-04-01'", "'2025-04-01 09:00:00'"),
    ("DATE '2025-04-01'", "'2025/4/1'"),
    ("DATE '+20250-04-01'", "'+20250-04-01 09:00:00'"),
    ("DATE '2025-04-01'", "TIMESTAMP_NTZ '2025-04-01 23:59:59.5'"),
    ("TIMESTAMP_NTZ '2025-04-01 09:00:00'", "'2025-04-01T09:00'"),
    ("true", "1"),
    ("false", "0.000000BD"),
    ("true", "'TRUE'"),
    ("'12'", "12"),
    ("'#REF!'", "double('NaN')"),
    ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)"),
    ("array(1, 2)", "array(1L, 2L)"),
]
DIFFERENT = [
    ("0.333333333BD", "0.333333334BD"),
    ("9007199254740993L", "'9007199254740992'"),
    ("decimal(NULL)", "'soon'"),
    ("1000000000000000000000000000001BD", "'1000000000000000000000000000002'"),
    ("12L", "12.4D"),
    ("DATE '2025-04-01'", "'2025-04-02 00:00:00'"),
    ("DATE '2025-01-01'", "'2025'"),
    ("date(NULL)", "'2025-02-30'"),
    ("boolean(NULL)", "0"),
    ("string(NULL)", "''"),
    ("'12'", "12.0BD"),
    ("'a '", "'a'"),
    ("string(NULL)", "'NaN'"),
]


def edited(rows: list[tuple], num_edits: int) -> list[tuple]:
    """Return the rows in random order, with some dropped, some modified and some duplicated."""
    rng = random.Random(num_edits)
    rows = rng.sample(rows, len(rows))
    return (
        rows[2 * num_edits :]
        + [(code, f"{name}!") for code, name in rows[:num_edits]]
        + rng.choices(rows, k=num_edits) * 2
    )


def reference_row_diff(left: list[tuple], right: list[tuple]) -> list[tuple]:
    diff_by_side = {
        "left": Counter(left) - Counter(right),
        "right": Counter(right) - Counter(left),
    }
    return [
        (side, *row, count)
        for side, row_counts in diff_by_side.items()
        for row, count in row_counts.items()
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed test rows, a third of which are duplicates of a single row."""
    return [
        (7, "hot") if n % 3 == 0 else (n // 2 or None, [None, "", f"n{n}"][n % 7 % 3])
        for n in range(30_000)
    ]


@pytest.mark.parametrize(("edits", "fits"), [(0, True), (40, True), (400, False)])
def test_sketch_diff_finds_differing_rows_even_on_overflow(spark, rows, edits, fits):
    edited_rows = edited(rows, edits)
    sketch = DifferenceSketch(capacity=200)
    left = create_small_dataframe(spark, rows, SCHEMA)
    right = create_small_dataframe(spark, edited_rows, SCHEMA)
    keys = sketch.differing_keys(sketch.of(left), sketch.of(right))
    expected = reference_row_diff(rows, edited_rows)
    assert (keys is not None) == fits
    assert not fits or sorted(keys.values()) == sorted(
        n if side == "left" else -n for side, *_, n in expected
    )
    assert_rows(differing_rows(left, right, sketch), expected)
    assert_rows(unmatched_rows(compare_row_counts(left, right)), expected)


def test_union_of_stored_partial_sketches_matches_full_table_sketch(
    spark, rows, target
):
    sketch = DifferenceSketch(capacity=20)
    df = create_small_dataframe(spark, rows, SCHEMA)
    parts = [
        target.replace(
            f"part{n}", sketch.of(create_small_dataframe(spark, rows[n::2], SCHEMA))
        )
        for n in range(2)
    ]
    assert (
        parts[0].count() <= 60
        and sketch.differing_keys(parts[0].union(parts[1]), sketch.of(df)) == {}
    )
    with pytest.raises(InvalidInputError, match="cells"):
        DifferenceSketch(capacity=10**6)


def test_diff_tables_returns_signed_row_count_deltas(spark):
    old, new = [(1, "a"), (1, "a"), (2, None), (3, "#N/A")], [
        (1, "a"),
        (2, None),
        (3, None),
        (3, None),
    ]
    diff_df = diff_tables(
        create_small_dataframe(spark, old, SCHEMA),
        create_small_dataframe(spark, new, SCHEMA),
    )
    assert_rows(diff_df, [(1, "a", -1), (3, "#N/A", -1), (3, None, 2)])


def test_verify_tables_reports_mismatched_columns(spark, caplog):
    def make_df(schema: str, *rows: tuple):
        return create_small_dataframe(spark, rows, schema)

    day = date(2025, 4, 1)
    table_pairs = {
        "trimmed": (
            make_df(
                "name string, day date, lost int",
                (" a", day, 1),
                ("b", None, 1),
                ("b", None, 1),
            ),
            make_df(
                "DAY string, NAME string",
                ("2025-04-01 09:00:00", "a"),
                ("#N/A", "b"),
                (None, "b"),
                (None, "b"),
            ),
        ),
        "crossed": (
            make_df("a int, b boolean", (1, True), (2, False)),
            make_df("A string, B int", ("1.0", 0), ("2", 1)),
        ),
        "equal": (make_df("a double", (0.5,)), make_df("A string", ("0.50",))),
        "empty": (make_df("a double"), make_df("A string")),
    }
    report = verify_tables(spark, table_pairs)
    expected = [
        ("trimmed", None, None, 3, 4, 2, 1, 2, False),
        ("trimmed", "name", "text", 3, 4, 2, 1, 2, False),
        ("trimmed", "day", "date", 3, 4, 3, 0, 1, False),
        ("crossed", None, None, 2, 2, 0, 2, 2, False),
        ("crossed", "a", "number", 2, 2, 2, 0, 0, True),
        ("crossed", "b", "boolean", 2, 2, 2, 0, 0, True),
        *(
            ("equal", *column, 1, 1, 1, 0, 0, True)
            for column in ((None, None), ("a", "number"))
        ),
        *(
            ("empty", *column, 0, 0, 0, 0, 0, True)
            for column in ((None, None), ("a", "number"))
        ),
    ]
    assert_rows(report.drop("left_fingerprint", "right_fingerprint"), expected)
    assert_rows(
        report.filter("left_fingerprint = right_fingerprint").select("table_name"),
        [("equal",), ("empty",)],
    )
    for message in (
        "the right side lacks lost",
        "trimmed differs in name, day",
        "DIFFERENT: 2 of 4 tables",
    ):
        assert message in caplog.text


def test_verify_command_compares_source_and_copy(spark, target):
    source_store = target.folder("original")
    copy_store = target.folder("copy")
    source_store.replace("costs", spark.sql("SELECT 5 AS cpa, 'x' AS note"))
    with pytest.raises(MissingInputError, match="no copy of costs"):
        verify_copy(source_store, copy_store)
    copy_store.replace("COSTS", spark.sql("SELECT '5.0' AS CPA, 'y' AS NOTE"))
    command = ["verify", "--source", source_store.root, "--copy", copy_store.root]
    assert (
        main(command),
        main([*command, "--table", "costs", "--exclude", "note"]),
    ) == (1, 0)
