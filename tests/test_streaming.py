"""Streams produce the same table regardless of input batching, ordering, interruptions and replays."""

import random
import time
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boothplan.sources.store import Store
from boothplan.sql_statements import SqlStatements
from boothplan.streaming.chain import IncrementalChain
from boothplan.streaming.master_upserts import MasterUpsertStream
from boothplan.streaming.month_uploads import MonthUploadStream
from boothplan.streaming.results import DailyResultStream, TargetStream
from boothplan.streaming.runner import StreamSettings
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_row_counts,
)
from tests.tables import append_stream_file, sheet_row, write_tables

LOOKUP_TABLES = ("facility_master", "name_mappings", "date_master")
ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


@pytest.mark.parametrize(
    ("stream_type", "table", "statement"),
    [
        (MonthUploadStream, "result_sheets", "stream_month_uploads"),
        (MasterUpsertStream, "master_sheets", "stream_master_upserts"),
        (DailyResultStream, "facility_actuals", "stream_daily_actuals"),
        (TargetStream, "facility_actuals", "stream_planning_targets"),
    ],
)
def test_recovers_from_crash_before_commit_with_out_of_order_batches(
    spark, awkward, awkward_rows, tmp_path, target, stream_type, table, statement
):
    class FailingStream(stream_type):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    static_tables = {name: rows for name, rows in awkward_rows.items() if name != table}
    source = Store(spark, write_tables(tmp_path, **static_tables))
    rows = random.Random(0).sample(awkward_rows[table], len(awkward_rows[table]))
    append_stream_file(tmp_path, table, rows[:12])
    append_stream_file(tmp_path, table, rows[12::2])
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingStream(source, target).run(ONE_FILE_PER_BATCH)
    append_stream_file(tmp_path, table, rows[13::2])
    restarted_stream = stream_type(source, target)
    restarted_stream.run(ONE_FILE_PER_BATCH)
    assert_matches_sql(
        restarted_stream.read(), awkward, SqlStatements().standalone(statement)
    )


def test_late_result_reads_and_writes_only_its_month_partition(
    spark, awkward_rows, tmp_path, target
):
    source = Store(
        spark,
        write_tables(tmp_path, **{name: awkward_rows[name] for name in LOOKUP_TABLES}),
    )
    stream = DailyResultStream(source, target)
    table_path = target.path("daily_results")

    def ingest_months(*months: int) -> None:
        rows = [
            {
                "facility_name": "Mall･w",
                "event_date": date(2025, month, 3),
                "actual_value": 1,
            }
            for month in months
        ]
        append_stream_file(tmp_path, "facility_actuals", rows)
        stream.run()

    ingest_months(4, 5, 6)
    original_contents = {
        path: path.read_bytes()
        for month in (5, 6)
        for path in list_data_files(f"{table_path}/event_month=2025-0{month}")
    }
    for path in original_contents:
        # Corrupt the files so that any read of these partitions fails.
        path.write_text("no Parquet")
    ingest_months(4, 9)
    for path, content in original_contents.items():
        assert path.read_text() == "no Parquet"
        path.write_bytes(content)
    assert len(original_contents) == 2
    assert_rows(
        stream.read().selectExpr("month(calendar_date)"), [(4,), (5,), (6,), (9,)]
    )


def test_single_result_writes_only_changed_targets(
    spark, awkward_rows, tmp_path, target
):
    static_tables = {
        name: rows for name, rows in awkward_rows.items() if name != "facility_actuals"
    }
    stream = TargetStream(Store(spark, write_tables(tmp_path, **static_tables)), target)
    append_stream_file(tmp_path, "facility_actuals", awkward_rows["facility_actuals"])
    stream.run()
    files_before = list_data_files(target.root)
    counts_before = collect_row_counts(stream.read())
    result = {
        "facility_name": "Mall･w",
        "event_date": date(2025, 4, 3),
        "actual_value": 5000,
    }
    append_stream_file(tmp_path, "facility_actuals", [result])
    stream.run()
    new_rows = (
        pq.read_table(list(list_data_files(target.root) - files_before))
        .drop_columns("version")
        .to_pylist()
    )
    written_rows = [tuple(row.values()) for row in new_rows]
    assert files_before <= list_data_files(target.root) and set(written_rows) == set(
        collect_row_counts(stream.read()) - counts_before
    )
    assert 0 < len(written_rows) < counts_before.total() / 50
    assert_matches_sql(
        stream.read(),
        str(tmp_path),
        SqlStatements().standalone("stream_planning_targets"),
    )


def test_master_is_compacted_only_when_changes_reach_table_size(
    spark, tmp_path, target
):
    master_rows = [
        {"facility_code": code, "facility_name": "stored"} for code in range(3)
    ]
    stream = MasterUpsertStream(
        Store(spark, write_tables(tmp_path, facility_master=master_rows)), target
    )
    sheet = {
        "sheet_id": 1,
        "sheet_name": "facility_master",
        "uploaded_at": datetime(2026, 7, 1),
    }
    rewrite_flags, files = [], set()
    rows = [
        ["facility_code", "facility_name"],
        ["0", "a"],
        ["0", "b"],
        ["7", "c"],
        ["1", "d"],
    ]
    for row_no, cells in enumerate(rows, 2):
        append_stream_file(
            tmp_path, "master_sheets", [{**sheet, "row_no": row_no, "cells": cells}]
        )
        stream.run()
        rewrite_flags.append(
            files != (files := list_data_files(f"{target.root}/facilities.versions"))
        )
    assert rewrite_flags == [True, False, False, True, False]
    expected = [
        (0, "b", "updated"),
        (1, "d", "updated"),
        (2, "stored", "stored"),
        (7, "c", "inserted"),
    ]
    assert_rows(
        stream.read().select("facility_code", "facility_name", "origin"), expected
    )


def test_newer_uploads_overwrite_month_and_stale_uploads_are_ignored(
    spark, tmp_path, target
):
    stream = MonthUploadStream(Store(spark, str(tmp_path)), target)

    def ingest_and_assert(*uploads: tuple[str, int, str], expected: list[int]) -> None:
        append_stream_file(
            tmp_path,
            "result_sheets",
            [
                sheet_row(0, name, day, {"2026/4/1": cell})
                for name, day, cell in uploads
            ],
        )
        stream.run()
        assert_rows(stream.read().select("actual_value"), list(zip(expected)))

    ingest_and_assert(("メモ", 9, "9"), expected=[])
    ingest_and_assert(("2026.04", 2, "1"), ("2026.05", 2, "2"), expected=[1, 2])
    may_files = list_data_files(target.path("facility_actuals") + "/month_key=202605")
    ingest_and_assert(("202604", 2, "3"), ("2026.04", 1, "4"), expected=[1, 2, 3])
    ingest_and_assert(("2026.04", 3, "不明"), expected=[2])
    ingest_and_assert(("2026.04", 2, "5"), expected=[2])
    assert list_data_files(target.path("facility_actuals")) == may_files


def test_pipeline_processes_only_new_rows_after_restart(
    spark, awkward, awkward_rows, tmp_path, target
):
    pipeline = IncrementalChain(Store(spark, str(tmp_path)), target)
    rows = awkward_rows["facility_actuals"]
    assert set(pipeline.last_refreshes().values()) == {None}
    for batch in (rows[:1], rows[1:3], rows[3:]):
        append_stream_file(tmp_path, "facility_actuals", batch)
        assert [stage.lastProgress.numInputRows for stage in pipeline.run()] == [
            len(batch)
        ] * 2
    assert_matches_sql(
        pipeline.read(), awkward, SqlStatements().standalone("stream_incremental_chain")
    )
    base_refreshed_at, mart_refreshed_at = pipeline.last_refreshes().values()
    assert base_refreshed_at <= mart_refreshed_at <= datetime.now(UTC)


def test_running_pipeline_processes_new_rows(spark, tmp_path, target):
    pipeline = IncrementalChain(Store(spark, str(tmp_path)), target)
    append_stream_file(tmp_path, "facility_actuals", [])
    stages = pipeline.run(StreamSettings(keep_running=True, lag_seconds=1))
    try:
        append_stream_file(
            tmp_path,
            "facility_actuals",
            [{"source_sheet_name": "202604", "facility_name": " 北モール "}],
        )
        deadline = time.monotonic() + 60
        while pipeline.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert_rows(pipeline.read(), [("202604", "北モール", None, None)])
    finally:
        for stage in stages:
            stage.stop()
