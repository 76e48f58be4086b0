"""Tests for reconciliation using cached file digests, checked against full row counts."""

import os
import random
import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boothplan.cli import main
from boothplan.operators.small import create_small_dataframe
from boothplan.quality import ledger
from boothplan.quality.ledger import DigestLedger, TableLayout
from boothplan.sources import stored_results
from boothplan.sources.store import Store
from boothplan.sources.stored_results import StoredResults
from tests.comparison import assert_rows, list_data_files, get_physical_plan
from tests.tables import sheet_row
from tests.tiny_chain import write_tiny_chain

LAYOUT = TableLayout(
    "table", "file string, rows bigint, part string, year int", ("part", "year")
)


@pytest.fixture
def sides(target) -> tuple[Store, Store]:
    return target.folder("left"), target.folder("right")


@pytest.fixture
def digests(target) -> DigestLedger:
    return DigestLedger(target.folder("ledger"))


def write(store: Store, rows: list[tuple], files: int = 1) -> None:
    df = create_small_dataframe(store.spark, rows, LAYOUT.schema).repartition(files)
    store.replace_partitions(LAYOUT.name, df, LAYOUT.partition_by)


def reference_partition_counts(left: list[tuple], right: list[tuple]) -> list[tuple]:
    def compare_partition(part: str, year: int) -> tuple:
        left_rows, right_rows = (
            Counter(row for row in side if row[2:] == (part, year))
            for side in (left, right)
        )
        multisets = (
            left_rows,
            right_rows,
            left_rows & right_rows,
            left_rows - right_rows,
            right_rows - left_rows,
        )
        return (
            f"part={part}/year={year}",
            *(rows.total() for rows in multisets),
            left_rows == right_rows,
        )

    return [
        compare_partition(*partition) for partition in {row[2:] for row in left + right}
    ]


def corrupt_file(path: Path) -> None:
    """Deliberately corrupt a test file by zeroing its contents, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_partitions_are_compared_as_multisets_regardless_of_file_layout(
    sides, digests, monkeypatch
):
    monkeypatch.setattr(ledger, "FILES_AT_ONCE", 8)
    rng = random.Random(0)
    parts = ["same", "a/b %41", "[x]* y"]
    shared = [
        (
            rng.choice([None, "", "a"]),
            rng.choice([None, 1, 2]),
            rng.choice(parts),
            n % 2,
        )
        for n in range(300)
    ]
    left = [
        *shared,
        ("a", 1, "a/b %41", 0),
        ("a", 7, "[x]* y", 1),
        (None, None, "left only", 0),
    ]
    right = [*reversed(shared), ("a", 8, "[x]* y", 1), *[("a", 1, "right only", 1)] * 2]
    write(sides[0], left)
    write(sides[1], right, files=2)
    assert_rows(
        digests.reconcile(LAYOUT, *sides), reference_partition_counts(left, right)
    )


def test_rerun_reads_only_modified_partitions(sides, digests):
    unchanged = [("a", 1, "kept", 0)]
    old = [("b", 1, "edited", 0), ("b", 2, "edited", 0)]
    new = [("b", 2, "edited", 0)] * 3
    for store in sides:
        write(store, unchanged + old)
    assert_rows(
        digests.reconcile(LAYOUT, *sides),
        reference_partition_counts(unchanged + old, unchanged + old),
    )
    for store in sides:
        for path in list_data_files(f"{store.path(LAYOUT.name)}/part=kept"):
            corrupt_file(path)
    write(sides[1], new)
    assert_rows(
        digests.reconcile(LAYOUT, *sides),
        reference_partition_counts(unchanged + old, unchanged + new),
    )


def test_digests_are_recomputed_after_file_overwrite_or_schema_change(sides, digests):
    def write_parquet(store: Store, **columns: list) -> None:
        Path(store.root).mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), store.path("plain"))

    def is_equal(schema: str) -> bool:
        return digests.reconcile(TableLayout("plain", schema), *sides).first().is_equal

    write_parquet(sides[0], name=["a", None], size=[1, 2])
    write_parquet(sides[1], name=["#N/A", "a"], size=[1, 2])
    assert is_equal("name string") and not is_equal("name string, size bigint")
    write_parquet(sides[1], name=["#N/A", "b"], size=[1, 2])
    assert not is_equal("name string")


def test_empty_tables_have_no_partitions_to_reconcile(sides, digests):
    for store in sides:
        store.replace(
            LAYOUT.name,
            create_small_dataframe(store.spark, [], LAYOUT.schema),
            LAYOUT.partition_by,
        )
    assert digests.reconcile(LAYOUT, *sides).isEmpty()


def test_reconcile_command_detects_stale_copy(spark, sides, digests, tmp_path):
    source = Store(spark, write_tiny_chain(tmp_path / "source"))
    results = StoredResults(sides[0].folder("raw"))
    command = [
        "reconcile-folders",
        "--build",
        sides[0].root,
        "--copy",
        sides[1].root,
        "--ledger",
        digests.store.root,
    ]
    assert main(command) == 1
    results.create_if_missing(source)
    shutil.copytree(sides[0].root, sides[1].root)
    assert main(command) == 0
    results.merge(source.read("result_sheets"))
    assert main(command) == 1


def test_mismatched_partition_rows_are_counted_by_hash(sides, digests):
    left = [("a", 1, "edited", 0), ("b", 2, "edited", 0)]
    right = [("b", 2, "edited", 0)] * 3
    write(sides[0], left)
    write(sides[1], right)
    counts_df = digests.reconcile(LAYOUT, *sides)
    assert not re.search(
        r"hashpartitioning\(.*\b(file|rows)#", get_physical_plan(counts_df)
    )
    assert_rows(counts_df, reference_partition_counts(left, right))


def test_large_month_partition_is_split_into_files_for_parallel_reads(
    spark, target, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_results, "_ROWS_PER_FILE", 10)
    sheets = [
        sheet_row(n, "2025.05", 1, {"2025/5/7": str(n)}, facility_name="A")
        for n in range(35)
    ]
    source = Store(spark, write_tiny_chain(tmp_path / "source", result_sheets=sheets))
    results = StoredResults(target)
    results.create_if_missing(source)
    results.merge(source.read("result_sheets"))
    files = list_data_files(f"{target.path(stored_results.TABLE)}/month_key=202505")
    assert sorted(pq.read_metadata(path).num_rows for path in files) == [5, 10, 10, 10]
