"""Tests for what loads write, preserve and reject. Output rows are compared with the reference SQL elsewhere."""

import gzip
import random
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from boothplan.errors import InvalidInputError, MissingInputError
from boothplan.sources import queries, specs
from boothplan.sources.file_heads import CsvHeader, group_files_by_header
from boothplan.sources.month_tables import combine_month_tables, load_month_file
from boothplan.sources.store import Store
from boothplan.sources.text_sheets import (
    load_text_sheet,
    read_text_sheet,
    summarize_day_cells,
)
from tests.comparison import (
    assert_rows,
    list_data_files,
    get_physical_plan,
    collect_row_counts,
)
from tests.tables import append_stream_file, sheet_row, write_tables


def test_later_upload_overwrites_only_its_month(spark, tmp_path, target):
    initial_sheets = [
        sheet_row(1, "2026.04", 1, {"2026/4/1": "5"}),
        sheet_row(2, "2026.05", 1, {"2026/5/1": "6"}),
    ]
    queries.upload_month_sheets(
        spark, write_tables(tmp_path / "a", result_sheets=initial_sheets), target.root
    )
    cells = {"2026/5/3": " なし", "合計": "9", "2026/5/2": "7", "2026-05-02": "8"}
    updated_source = write_tables(
        tmp_path / "b", result_sheets=[sheet_row(3, "202605", 2, cells)]
    )
    combined_df = queries.combine_monthly_actuals(spark, updated_source, target.root)

    may_df = target.read("facility_actuals_202605")
    assert may_df.columns[14:] == [
        "2026-05-02",
        "2026-05-02#2",
        "2026-05-03",
        "latest_updated_at",
    ]
    assert may_df.first()[14:17] == ("7", "8", " なし")
    expected = [
        (date(2026, 4, 1), 5),
        (date(2026, 5, 2), 7),
        (date(2026, 5, 2), 8),
        (date(2026, 5, 3), 0),
    ]
    assert_rows(combined_df.select("event_date", "actual_value"), expected)


def test_loads_raise_descriptive_errors_for_missing_sheets(spark, tmp_path, target):
    source = write_tables(
        tmp_path, result_sheets=[sheet_row(1, "2026.7", 1, {})], master_sheets=[]
    )
    with pytest.raises(MissingInputError, match="named after a month"):
        queries.upload_month_sheets(spark, source)
    with pytest.raises(MissingInputError, match="facility_actuals_YYYYMM"):
        combine_month_tables(target)
    with pytest.raises(MissingInputError, match="facility_master"):
        queries.upload_facility_master(spark, source)


def test_master_load_without_new_sheets_preserves_existing_table(
    spark, awkward, tmp_path, target, caplog
):
    counts_before = collect_row_counts(
        queries.upload_target_cpa(spark, awkward, target.root)
    )
    assert queries.upload_target_cpa(
        spark, write_tables(tmp_path, master_sheets=[]), target.root
    ).isEmpty()
    assert "No sheet named 'target_cpa'" in caplog.text
    assert (
        collect_row_counts(
            target.read_as_stored("target_cpa").drop("latest_updated_at")
        )
        == counts_before
    )
    assert (
        target.read_as_stored("target_cpa")
        .filter("latest_updated_at IS NULL")
        .isEmpty()
    )


def test_merge_is_idempotent_and_does_not_rewrite_other_months(spark, awkward, target):
    counts_before = collect_row_counts(
        queries.merge_month_uploads(spark, awkward, target.root)
    )
    october_files = list_data_files(
        target.path("facility_actuals") + "/month_key=202510"
    )
    assert (
        collect_row_counts(queries.merge_month_uploads(spark, awkward, target.root))
        == counts_before
    )
    assert october_files and october_files <= list_data_files(target.root)


def write_month_source(base_dir, month: int) -> str:
    existing_rows = [{"source_sheet_name": "202603", "facility_name": "北モール"}]
    sheets = [sheet_row(1, f"2026.{month:02d}", 1, {f"2026/{month}/1": "5"})]
    return write_tables(
        base_dir / str(month), facility_actuals=existing_rows, result_sheets=sheets
    )


def test_merge_preserves_externally_written_partitions(spark, tmp_path, target):
    january_rows = [{"source_sheet_name": "202401", "facility_name": "北モール"}]
    write_tables(
        Path(target.path("facility_actuals"), "month_key=202401"),
        facility_actuals=january_rows,
    )
    merged_df = queries.merge_month_uploads(
        spark, write_month_source(tmp_path, 4), target.root
    )
    assert_rows(merged_df.select("source_sheet_name"), [("202401",), ("202604",)])


def test_loads_do_not_depend_on_success_markers(spark, tmp_path, target):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    for month in (4, 5):
        merged_df = queries.merge_month_uploads(
            session, write_month_source(tmp_path, month), target.root
        )
        combined_df = queries.combine_monthly_actuals(
            session, write_month_source(tmp_path, month), f"{target.root}/wide"
        )
    assert not list(Path(target.root).rglob("_SUCCESS"))
    assert_rows(
        merged_df.select("source_sheet_name"), [("202603",), ("202604",), ("202605",)]
    )
    assert_rows(combined_df.select("source_sheet_name"), [("202604",), ("202605",)])


def test_incomplete_copy_is_retried_on_next_merge(spark, tmp_path, target):
    source = write_month_source(tmp_path, 4)
    # Corrupt the source file so that the initial copy fails.
    Path(source, "facility_actuals.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        queries.merge_month_uploads(spark, source, target.root)
    assert not target.is_complete("facility_actuals")
    merged_df = queries.merge_month_uploads(
        spark, write_month_source(tmp_path, 4), target.root
    )
    assert_rows(merged_df.select("source_sheet_name"), [("202603",), ("202604",)])


def test_upload_without_results_still_clears_its_month(spark, tmp_path):
    existing_rows = [
        {"source_sheet_name": month, "facility_name": "北モール"}
        for month in ("202603", "202604")
    ]
    source = write_tables(
        tmp_path,
        facility_actuals=existing_rows,
        result_sheets=[sheet_row(1, "2026.04", 1, {})],
    )
    assert_rows(
        queries.merge_month_uploads(spark, source).select("source_sheet_name"),
        [("202603",)],
    )


def test_in_place_merge_requires_table_partitioned_by_month(spark, tmp_path):
    append_stream_file(
        tmp_path,
        "facility_actuals",
        [{"source_sheet_name": "202603", "facility_name": "北モール"}],
    )
    data_dir = write_tables(
        tmp_path, result_sheets=[sheet_row(1, "2026.04", 1, {"2026/4/1": "4"})]
    )
    with pytest.raises(InvalidInputError, match="not partitioned"):
        queries.merge_month_uploads(spark, data_dir, data_dir + "/")
    assert Store(spark, data_dir).read("facility_actuals").count() == 1


def test_combine_does_not_silently_drop_merged_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, result_sheets=[sheet_row(1, "2026.04", 1, {"2026/4/1": "4"})]
    )
    queries.combine_monthly_actuals(spark, data_dir, data_dir)
    write_tables(
        tmp_path, result_sheets=[sheet_row(1, "2026.05", 1, {"2026/5/1": "5"})]
    )
    merged_df = queries.merge_month_uploads(spark, data_dir, data_dir)
    with pytest.raises(InvalidInputError, match="'202605', which has no month table"):
        combine_month_tables(Store(spark, data_dir))
    assert_rows(merged_df.select("actual_value"), [(4,), (5,)])
    assert (
        combine_month_tables(Store(spark, data_dir), drop_other_months=True).row_count
        == 1
    )


def test_loads_wide_csv_sheet(spark, tmp_path, target):
    header = '\N{BYTE ORDER MARK}"施設コード", 施設名 ,備考,2025/4/2,2025年4月1日,2025/4/31,施設名\r\n'
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(
        (
            header + '1," 北""館""\n別棟 ",x,"1,200",,9,other\r\n2, ,x,1,1,1,\r\n'
        ).encode()
    )
    (tmp_path / "in/b.csv").write_bytes((header + "不明,南館\r\n").encode())
    load_result = load_text_sheet(str(tmp_path / "in"), specs.TRAFFIC_DAILY, target)
    assert load_result.row_count == 2
    assert load_result.rows.columns[3:] == [
        "2025-04-02",
        "2025-04-01",
        "latest_updated_at",
    ]
    assert_rows(
        summarize_day_cells(load_result.rows, specs.TRAFFIC_DAILY),
        [
            (1, ' 北"館"\n別棟 ', None, 1, 1200, date(2025, 4, 2), date(2025, 4, 2)),
            (None, "南館", None, 0, None, None, None),
        ],
    )


def test_reads_multiline_header_cell(spark, tmp_path):
    text = '施設コード,施設名,"年間\n""平均""値",2025/4/1,2025/4/2\n1,"北\n館",0,5,6\n'
    (tmp_path / "sensors.csv").write_text(text, encoding="utf-8")
    loaded_df = read_text_sheet(spark, str(tmp_path), specs.TRAFFIC_DAILY)
    assert_rows(
        loaded_df.select("facility_name", "2025-04-01", "2025-04-02"),
        [("北\n館", 5, 6)],
    )


TITLES = [
    "a,b",
    '"two\nlines",',
    '12" booths,',
    '"a ""b""",x',
    '"a" b,"a\r\n\r\nb"',
    '\ufeff"a\nb"',
    " ",
    '""',
]


@pytest.mark.parametrize("title", [*TITLES[:3], ""])
def test_title_rows_are_skipped_by_position_and_not_by_content(spark, tmp_path, title):
    header = "original_name,mapped_name"
    (tmp_path / "names.csv").write_text(
        f"{title}\n{header}\na,b\n{header}\n", encoding="utf-8"
    )
    loaded_df = read_text_sheet(spark, str(tmp_path), specs.NAME_MAPPINGS)
    assert_rows(loaded_df, [("a", "b"), ("original_name", "mapped_name")])


def test_files_with_mixed_titles_and_line_endings_load_without_shuffle(spark, tmp_path):
    def write_csv(file_index: int, title: str, line_ending: str) -> list[tuple]:
        rows = [(f"{file_index}-{line}", "x") for line in range(file_index % 11)]
        lines = [title, "original_name,mapped_name", *map(",".join, rows)]
        (tmp_path / f"sheet [{file_index}] 100%.csv").write_bytes(
            line_ending.join(lines).encode()
        )
        return rows

    # Force several files into each task, with Arrow batch boundaries falling mid-file.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    variants = product([*TITLES, "", "long," * 5000], ["\r\n", "\n", "\r"])
    expected = [
        row
        for file_index, variant in enumerate(variants)
        for row in write_csv(file_index, *variant)
    ]
    (tmp_path / "empty.csv").touch()
    loaded_df = read_text_sheet(session, str(tmp_path), specs.NAME_MAPPINGS)
    assert "Exchange" not in get_physical_plan(loaded_df)
    assert_rows(loaded_df, expected)


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    compressed = gzip.compress(
        b"title\na,b\n" + random.Random(0).randbytes(1 << 20).hex("\n", 40).encode()
    )
    # Truncate the gzip file so that reading it to the end would fail.
    (tmp_path / "long.csv.gz").write_bytes(compressed[:-1000])
    assert list(group_files_by_header(spark, str(tmp_path), 2)) == [
        CsvHeader(("a", "b"), 2, "\n")
    ]


@pytest.mark.parametrize("rows", [1, 50_000])
def test_unclosed_quote_in_title_raises_instead_of_skipping_file(spark, tmp_path, rows):
    (tmp_path / "sound.csv").write_text("title\noriginal_name,mapped_name\n")
    (tmp_path / "open.csv").write_text(
        '"title\noriginal_name,mapped_name\n' + "a,b\n" * rows
    )
    with pytest.raises(InvalidInputError, match="open.csv has no header"):
        read_text_sheet(spark, str(tmp_path), specs.NAME_MAPPINGS)


def test_csv_files_require_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("施設名,CPA\n", encoding="utf-8")
    with pytest.raises(MissingInputError, match="line 2"):
        read_text_sheet(spark, str(tmp_path), specs.NAME_MAPPINGS)
    (tmp_path / "b.csv").write_text("CPA,施設名\n", encoding="utf-8")
    with pytest.raises(InvalidInputError, match="different headers"):
        read_text_sheet(spark, str(tmp_path), specs.TARGET_CPA)


@pytest.mark.parametrize(
    "titles", [["実績表,,,,,", ",,,,,", ",,担当,,,"], ["", "", ""]]
)
def test_loads_month_sheet_from_csv(tmp_path, target, titles):
    lines = [
        *titles,
        ",No,施設名,開始日,2026/5/1,2026/5/2",
        ",1,北モール,2026/5/1,3,中止",
    ]
    (tmp_path / "may.csv").write_text("\n".join(lines), encoding="utf-8")
    with pytest.raises(InvalidInputError, match="does not name a month"):
        load_month_file(str(tmp_path / "may.csv"), "2026.5", target)
    assert (
        load_month_file(str(tmp_path / "may.csv"), "2026.05（速報）", target).row_count
        == 1
    )
    assert_rows(
        combine_month_tables(target).rows.select(
            "source_sheet_name", "start_date", "event_date", "actual_value"
        ),
        [
            ("202605", date(2026, 5, 1), date(2026, 5, 1), 3),
            ("202605", date(2026, 5, 1), date(2026, 5, 2), None),
        ],
    )
