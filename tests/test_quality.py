"""Test data quality report options and results, and name suggestions that cannot be expressed in SQL."""

import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from boothplan.operators.small import create_small_dataframe
from boothplan.quality import divergence, queries
from tests.comparison import (
    assert_rows,
    edit_distance,
    collect_row_counts,
    fetch_sql_rows,
)
from tests.tables import write_tables


def test_engine_outputs_are_compared_by_key_using_ulp_distance(spark):
    left = create_small_dataframe(
        spark, [(1, 0.1 + 0.2), (2, 1.0), (3, None), (4, 4.0)], "code int, mean double"
    )
    right = create_small_dataframe(
        spark,
        [(code, Decimal(code * 7 - 4) / 10) for code in (1, 2, 3)],
        "code long, mean decimal(9,1)",
    )
    pairs = divergence.pair_values_by_key(left, right, ["code"], "mean")
    assert_rows(pairs.select("code", "ulp_distance"), [(1, 1), (2, 0)])
    assert_rows(divergence.get_most_divergent_pairs(pairs), [(1, 1, 0.1 + 0.2, 0.3, 1)])


def test_recomputed_mean_rounds_to_nearest_double_for_large_counts(spark):
    counts = [(2**55 + offset, 1, 0) for offset in range(40)] + [(1, 1, 0)]
    schema = """facility_code int, facility_name string, annual_avg double,
        d_2025_04_01 long, d_2025_04_02 long, d_2025_04_03 long"""
    traffic = create_small_dataframe(
        spark, [(code, "", 0.0, *row) for code, row in enumerate(counts)], schema
    )
    recomputed = divergence.build_sensor_mean_pairs(traffic).select(
        "facility_code", "right"
    )
    assert_rows(recomputed, [(code, sum(row) / 3) for code, row in enumerate(counts)])


def test_raw_fingerprints_detect_changed_value_and_ignore_reload(
    spark, awkward, awkward_rows, tmp_path
):
    reloaded = {
        name: [
            {**row, "latest_updated_at": datetime(2027, 1, 1)} for row in reversed(rows)
        ]
        for name, rows in awkward_rows.items()
    }
    reloaded["traffic_daily"][0]["d_2025_03_28"] = 12345
    source_dirs = (awkward, write_tables(tmp_path, **reloaded))
    before, after = (
        collect_row_counts(queries.raw_table_fingerprints(spark, source_dir))
        for source_dir in source_dirs
    )
    assert {name: count for name, count, _ in before} == {
        name: len(rows) for name, rows in awkward_rows.items()
    }
    assert [name for name, *_ in after - before] == ["traffic_daily"]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_name_suggestions_match_brute_force(request, spark, tables):
    def normalize_name(name: str) -> str:
        return "".join(unicodedata.normalize("NFKC", name).lower().split())

    source_dir = request.getfixturevalue(tables)
    facilities = [
        (row["facility_code"], row["facility_name"])
        for row in fetch_sql_rows(source_dir, "staged_facilities")
    ]
    expected = []
    for name in (
        row["facility_name"]
        for row in fetch_sql_rows(source_dir, "unmatched_facility_names")
    ):
        candidates = (
            (
                edit_distance(normalize_name(name), normalize_name(known_name)),
                code,
                known_name,
            )
            for code, known_name in facilities
        )
        matches = [candidate for candidate in candidates if candidate[0] <= 1]
        distance, code, known_name = min(matches, default=(None, None, None))
        expected.append((name, code, known_name, distance, len(matches)))
    assert_rows(queries.suggest_name_mappings(spark, source_dir), expected)
