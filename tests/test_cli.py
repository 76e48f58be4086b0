"""End-to-end tests for the CLI commands and their exit codes."""

import shutil

from boothplan.cli import main
from boothplan.sources.store import Store
from tests.comparison import assert_rows, collect_row_counts


def test_build_add_period_and_export(spark, awkward, tmp_path):
    source = str(shutil.copytree(awkward, tmp_path / "raw"))
    layers_dir, mart_dir, plans_dir = (
        str(tmp_path / subdir) for subdir in ("layers", "layers/mart", "plans")
    )
    assert main(["build", "--source", source, "--target", layers_dir]) == 0
    baseline_dir = str(shutil.copytree(layers_dir, tmp_path / "earlier"))
    assert (
        main(
            [
                "periods",
                "--source",
                source,
                "--add",
                "2026-01-01",
                "2026-03-31",
                "--fact",
                mart_dir,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "reconcile",
                "--source",
                layers_dir,
                "--other-build",
                baseline_dir,
                "--only",
                "raw",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "reconcile",
                "--source",
                layers_dir,
                "--other-build",
                baseline_dir,
                "--only",
                "mart",
            ]
        )
        == 1
    )
    options = [
        "--fact",
        mart_dir,
        "--month",
        "2026-04",
        "--period",
        "2026_01_2026_03",
        "--office",
        "東",
    ]
    assert main(["export", "--source", source, "--target", plans_dir, *options]) == 0
    assert (
        len(
            collect_row_counts(
                Store(spark, plans_dir).read("plan_workbooks"), "workbook", "table_name"
            )
        )
        == 9
    )


def test_builds_models_from_freshly_loaded_sheets(spark, sample, tmp_path):
    raw_store = Store(spark, str(tmp_path / "raw"))
    for table in ("date_master", "benchmark_periods", "traffic_daily"):
        raw_store.replace(table, Store(spark, sample).read(table))
    assert (
        main(
            [
                "refresh",
                "--source",
                sample,
                "--target",
                raw_store.root,
                "--update-masters",
            ]
        )
        == 0
    )
    assert main(["load-results", "--source", sample, "--target", raw_store.root]) == 0
    assert main(["build", "--source", raw_store.root, "--target", str(tmp_path)]) == 0
    code_counts = collect_row_counts(
        raw_store.read("facility_master").filter("facility_code IS NOT NULL"),
        "facility_code",
    )
    assert max(code_counts.values()) > 1
    snapshot_df = Store(spark, str(tmp_path / "intermediate")).read("planning_snapshot")
    assert collect_row_counts(snapshot_df, "facility_code") == dict.fromkeys(
        code_counts, 27
    )


def test_failures_return_exit_code_one(spark, awkward, tmp_path):
    assert main(["test", "--source", awkward]) == 1
    assert (
        main(["periods", "--source", str(tmp_path), "--delete", "no_such_period"]) == 1
    )
    assert (
        main(["periods", "--source", str(tmp_path), "--add", "2026-13-01", "soon"]) == 1
    )
    assert (
        main(
            [
                "query",
                "plan_daily_targets",
                "--source",
                awkward,
                "--period",
                "no_such_period",
            ]
        )
        == 1
    )
    assert main(["query", "daily_actuals", "--source", str(tmp_path / "nowhere")]) == 1
    assert main(["load-month", "メモ", "unread.csv", "--target", str(tmp_path)]) == 1


def test_loaded_table_can_be_queried(tmp_path, target):
    (tmp_path / "costs.csv").write_text(
        '施設名,CPA\n北・館,"1,000"\n北･館 ,2000\n', encoding="utf-8"
    )
    assert (
        main(
            [
                "load-csv",
                "target_cpa",
                str(tmp_path / "costs.csv"),
                "--target",
                target.root,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "cpa_by_facility",
                "--source",
                target.root,
                "--target",
                target.root,
            ]
        )
        == 0
    )
    assert_rows(target.read("cpa_by_facility"), [("北･館", 1500.0)])


def test_loading_sensor_counts_prints_date_range(tmp_path, target, capsys):
    (tmp_path / "sensors.csv").write_text(
        "施設コード,施設名,2025/4/1,2025/4/2\n1,北館,,7\n", encoding="utf-8"
    )
    assert (
        main(
            [
                "load-csv",
                "traffic_daily",
                str(tmp_path / "sensors.csv"),
                "--target",
                target.root,
            ]
        )
        == 0
    )
    assert "2025-04-02|2025-04-02" in capsys.readouterr().out


def test_commands_write_output_tables(awkward, target):
    path_args = ["--source", awkward, "--target", target.root]
    assert main(["refresh", *path_args, "--update-masters", "--optional-masters"]) == 0
    assert main(["load-results", *path_args]) == 0
    assert main(["load-results", *path_args, "--merge"]) == 0
    assert main(["split", "facility_master", *path_args]) == 0
    assert main(["stream", "chain", *path_args]) == 0
    expected_tables = {
        "facility_statistics",
        "results",
        "facility_actuals",
        "office_sheets",
        "results_mart",
    }
    assert expected_tables < set(target.names("*"))
