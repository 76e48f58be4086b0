"""Tests for table storage, table versioning and the shared scratch directory."""

import time
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from boothplan.concurrency import map_concurrently
from boothplan.errors import MissingInputError
from boothplan.operators.small import create_small_dataframe
from boothplan.scratch import materialize, get_scratch_dir
from boothplan.session import shuffles_released
from boothplan.sources.store import Store
from boothplan.sources.stored_results import StoredResults
from boothplan.sources.versions import VersionedTable
from tests.comparison import assert_rows, list_data_files, collect_row_counts


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda divisor: results.append(12 // divisor), [0, 1, 2]
        )
    assert sorted(results) == [6, 12]


def test_overwrites_and_truncates_individual_partitions(spark, target):
    schema = "value int, month string, batch int"
    partition_columns = ["month", "batch"]
    rows = [
        (1, "007", 0),
        (2, "7", 0),
        (3, "../a=b", 0),
        (4, "kept", 0),
        (5, "kept", 1),
    ]
    target.replace("t", create_small_dataframe(spark, rows, schema), partition_columns)
    unchanged_files = list_data_files(target.path("t") + "/month=kept/batch=0")
    target.replace_partitions(
        "t", create_small_dataframe(spark, [(6, "kept", 1)], schema), partition_columns
    )
    target.empty_partitions("t", partition_columns, ["007", "../a=b", "absent"])
    assert_rows(target.read("t", schema), [(2, "7", 0), (4, "kept", 0), (6, "kept", 1)])
    assert unchanged_files < list_data_files(target.path("t"))


def test_replace_overwrites_full_table_despite_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store = Store(session, str(tmp_path))
    for row in [(1, "old"), (2, "new")]:
        assert_rows(
            store.replace(
                "t",
                create_small_dataframe(session, [row], "value int, month string"),
                ["month"],
            ),
            [row],
        )


def test_failed_write_preserves_previous_version(spark, target):
    table = VersionedTable(target, "counter")
    table.write(spark.range(1))
    for _ in range(4):
        table.write(table.read().selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="stopped"):
        table.write(table.read().filter(assert_true(col("id") < 0, "stopped").isNull()))
    assert table.version() == 4
    assert_rows(table.read(), [(4,)])
    assert_rows(table.read(3), [(3,)])
    with pytest.raises(MissingInputError):
        table.read(1)


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(10, numPartitions=1)
    for stored_df in (
        Store(session, str(tmp_path)).replace("t", df),
        materialize(df, "numbers"),
    ):
        (path,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(path).row_group(0).column(0).compression
            == (chosen or "zstd").upper()
        )


def test_shuffle_files_are_cleaned_up_after_write(spark, target):
    def list_shuffle_files() -> set[str]:
        file_listing = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {path for path in file_listing.splitlines() if "shuffle_" in path}

    files_before = list_shuffle_files()
    df = spark.range(1000).repartition(3)
    assert (
        target.replace("t", df).inputFiles() and materialize(df, "numbers").inputFiles()
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_session_config_is_restored_only_after_last_overlapping_write(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = shuffles_released(session)
    first_context.__enter__()
    with shuffles_released(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key) == "false"


def test_results_are_partitioned_by_month_without_sort_or_session_config_change(
    spark, awkward, target
):
    source = Store(spark, awkward)
    results = StoredResults(target)
    config_before = spark.conf.getAll
    actuals_df = source.read("facility_actuals")
    assert collect_row_counts(results.replace(actuals_df)) == collect_row_counts(
        actuals_df
    )
    results.merge(source.read("result_sheets"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(100)
    )
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    write_plans = [
        plan
        for plan in plans
        if "WriteFiles" in plan and target.root in plan and "Scan parquet" in plan
    ]
    assert len(write_plans) == 2 and not any(") Sort" in plan for plan in write_plans)
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert spark.conf.getAll.get(config_key) == config_before.get(config_key)
