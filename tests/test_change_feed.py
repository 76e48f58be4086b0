"""Test the change feed pipeline against insert and delete counts computed in Python. All rows are made up."""

import random
import time
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boothplan.cli import main
from boothplan.operators.small import create_small_dataframe
from boothplan.sources.store import Store
from boothplan.sources.upserts import UpsertTable
from boothplan.streaming import change_feed
from boothplan.streaming.chain import MART_COLUMNS
from boothplan.streaming.change_feed import FEED_TABLE, ChangeFeedChain
from boothplan.streaming.runner import StreamSettings
from tests.comparison import assert_rows, list_data_files, collect_row_counts
from tests.tables import append_stream_file, write_tables


def result(name: str, value: int | None = 1, **fields) -> dict:
    return {
        "source_sheet_name": "202604",
        "facility_name": name,
        "actual_value": value,
        **fields,
    }


@pytest.fixture
def chain(spark, tmp_path, target) -> ChangeFeedChain:
    return ChangeFeedChain(Store(spark, str(tmp_path)), target)


def test_applies_out_of_order_changes_with_a_restart_in_each_stage(
    chain, tmp_path, monkeypatch
):
    rng = random.Random(0)
    original_upsert = UpsertTable.upsert
    failed_tables = set()
    choices = [
        (" A", "A", "A　"),
        (None, 0, 5),
        (None, date(2026, 4, 1)),
        (None, "", "1F"),
    ]
    snapshots = [
        Counter(),
        *(
            Counter(tuple(map(rng.choice, choices)) for _ in range(70))
            for _ in range(4)
        ),
    ]
    changes = [
        result(name, value, event_date=day, floor_label=floor, copies=sign)
        for old, new in zip(snapshots, snapshots[1:])
        for sign, rows in ((1, new - old), (-1, old - new))
        for name, value, day, floor in rows.elements()
    ]
    rng.shuffle(changes)
    for part in range(3):
        append_stream_file(tmp_path, FEED_TABLE, changes[part::3])

    def fail_before_commit(table: UpsertTable, batch_df, batch_id: int) -> None:
        original_upsert(table, batch_df, batch_id)
        if batch_id == 1 and table.name not in failed_tables:
            failed_tables.add(table.name)
            raise RuntimeError("stopped")

    monkeypatch.setattr(UpsertTable, "upsert", fail_before_commit)
    for run_stage, files_per_batch in ((chain.run_base, 1), (chain.run_mart, 11)):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stage(StreamSettings(files_per_batch=files_per_batch))
        run_stage(StreamSettings(files_per_batch=files_per_batch))
    expected = [
        ("202604", name.strip(" "), day, value, floor)
        for name, value, day, floor in snapshots[-1].elements()
    ]
    assert_rows(chain.read_base().select(*MART_COLUMNS, "floor_label"), expected)
    assert_rows(chain.read(), [row[:-1] for row in expected])


def test_refresh_is_incremental_and_updates_both_tables(
    chain, tmp_path, target, monkeypatch
):
    def refresh_and_check(*changes: dict, expected: dict[tuple, int]) -> None:
        files_before = list_data_files(target.root)
        append_stream_file(tmp_path, FEED_TABLE, list(changes))
        assert [query.lastProgress.numInputRows for query in chain.run()] == [
            len(changes)
        ] * 2
        assert sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(target.root) - files_before
        ) == 2 * len(changes)
        for df in (chain.read_base(), chain.read()):
            assert (
                collect_row_counts(df.filter("facility_name = 'A'"), "actual_value")
                == expected
            )

    monkeypatch.setattr(change_feed, "_COPIES_AT_ONCE", 2)
    assert set(chain.last_refreshes().values()) == {None} and chain.read().isEmpty()
    refresh_and_check(
        result("A", copies=5),
        *(result(f"other {n}", copies=1) for n in range(50)),
        expected={(1,): 5},
    )
    refresh_and_check(
        result(" A", copies=-1), result("A", 2, copies=1), expected={(1,): 4, (2,): 1}
    )
    # This delete arrives before its insert. It matches an existing row on the mart columns but must not remove it.
    refresh_and_check(
        result("A", 2, floor_label="2F", copies=-1), expected={(1,): 4, (2,): 1}
    )
    refresh_and_check(
        result("A", 2, floor_label="2F", copies=1),
        result("A", copies=-4),
        expected={(2,): 1},
    )
    base_refreshed_at, mart_refreshed_at = chain.last_refreshes().values()
    assert base_refreshed_at <= mart_refreshed_at <= datetime.now(UTC)


def test_running_pipeline_applies_published_changes(chain, tmp_path):
    def publish_and_wait(*options: str, expected: list[tuple]) -> None:
        assert main(["publish-changes", "--target", str(tmp_path), *options]) == 0
        deadline = time.monotonic() + 60
        while collect_row_counts(chain.read(), "actual_value") != Counter(expected):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    first_snapshot = write_tables(
        tmp_path / "first", facility_actuals=[result("A"), result("A"), result("B", 2)]
    )
    second_snapshot = write_tables(
        tmp_path / "second", facility_actuals=[result("A"), result("B", 3)]
    )
    queries = chain.run(StreamSettings(keep_running=True, lag_seconds=1))
    try:
        publish_and_wait("--source", first_snapshot, expected=[(1,), (1,), (2,)])
        publish_and_wait(
            "--source",
            second_snapshot,
            "--since",
            first_snapshot,
            expected=[(1,), (3,)],
        )
    finally:
        for query in queries:
            query.stop()


def test_upsert_compacts_log_at_snapshot_size_and_ignores_stale_versions(spark, target):
    table = UpsertTable(target, "marks", "code int, mark string", ["code"])
    compacted = []
    table.start(
        create_small_dataframe(
            spark, [(code, "first") for code in range(3)], table.schema
        )
    )
    for batch_id, row in enumerate(
        [(0, "new", 5), (0, "old", 4), (7, "added", 1), (0, "older", 3), (1, None, 1)]
    ):
        files_before = list_data_files(f"{target.root}/marks.versions")
        table.upsert(
            create_small_dataframe(spark, [row], f"{table.schema}, version long"),
            batch_id,
        )
        compacted.append(
            list_data_files(f"{target.root}/marks.versions") != files_before
        )
    assert compacted == [False, False, True, False, False]
    assert_rows(table.read(), [(0, "new"), (1, None), (2, "first"), (7, "added")])


def test_stages_use_no_state_store_and_apply_identical_batches(chain, tmp_path):
    for _ in range(2):
        append_stream_file(
            tmp_path,
            FEED_TABLE,
            [result("A", copies=2), result("B", copies=1), result(" B", copies=-1)],
        )
    assert [
        query.lastProgress.stateOperators
        for query in chain.run(StreamSettings(files_per_batch=1))
    ] == [[], []]
    assert_rows(chain.read(), [("202604", "A", None, 1)] * 4)
