"""Fact files written with Arrow's columnar writer contain the same slots as the row-based Spark implementation."""

from datetime import date, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boothplan.date_flags import GOLDEN_WEEK, REGULAR_WEEKEND, WEEKDAY
from boothplan.models import queries, seasonal, slots
from boothplan.models.slot_files import _scale_by_index, fact_for_storage
from boothplan.models.targets import SNAPSHOT_SCHEMA
from boothplan.operators.small import create_small_dataframe
from boothplan.sources.store import Store
from tests.comparison import list_data_files, collect_row_counts

PERIODS = ("year", "a/b 50%")
TARGETS = (None, 0, 5, -15, 25, 2**61 + 5)


def get_parquet_writers(directory: str) -> set[str]:
    return {
        pq.read_metadata(file).created_by.split()[0]
        for file in list_data_files(directory)
    }


def inputs(spark):
    """Build the date flag, seasonal index, calendar and facility inputs, with nulls, gaps and repeated months."""
    days = [date(2025, 4, 20) + timedelta(n) for n in (*range(20), *range(360, 385))]
    flags = [
        (
            GOLDEN_WEEK
            if day.day < 4
            else REGULAR_WEEKEND if day.weekday() > 4 else WEEKDAY
        )
        for day in days
    ]
    calendar_rows = [
        (day, day.month, (day.day + 6) // 7 if day.day != 8 else None, flag)
        for day, flag in zip(days, flags)
    ]
    weekly_scores = [
        (code, month, week, flag, (3 + (code + month + week + len(flag)) % 14) / 10)
        for code, month, week, flag in product(
            range(1, 8), (4, 5), (1, 2, 4), (WEEKDAY, REGULAR_WEEKEND)
        )
        if (code, month) != (2, 4) and code != 4
    ]
    snapshot_rows = [
        (
            period,
            f"期間{period}",
            days[0],
            days[-1],
            code,
            f"店{code // 2}" if code else None,
            None,
            f"o{-code % 3}",
            "b",
        )
        + (
            flag,
            None,
            code,
            *range(11),
            TARGETS[code % 6],
            TARGETS[(code + len(period)) % 6],
            code / 2 or None,
        )
        for period, code, flag in product(PERIODS, range(9), {*flags, "unused"})
    ]
    week_schema = "month_no long, week_number_monthly long, date_flag string"
    return (
        create_small_dataframe(spark, snapshot_rows, f"{SNAPSHOT_SCHEMA}, cpa double"),
        seasonal.index_books(
            create_small_dataframe(
                spark,
                weekly_scores,
                f"facility_code long, {week_schema}, avg_z_score double",
            )
        ),
        create_small_dataframe(
            spark, calendar_rows, f"calendar_date date, {week_schema}"
        ),
        spark.range(1000),
    )


def build_reference_slots(flags_df, seasonal_index_df, calendar_df):
    blocks_df = slots.month_blocks(flags_df, seasonal_index_df, calendar_df)
    return slots.slots(blocks_df, calendar_df).select(*slots.SLOT_COLUMNS, "plan_month")


@pytest.mark.parametrize(
    ("codec", "writer"), [("uncompressed", "parquet-cpp-arrow"), ("lz4", "parquet-mr")]
)
def test_files_contain_all_slots_sorted_by_office(spark, target, codec, writer):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", codec)
    input_dfs = inputs(session)
    store = Store(session, target.root)
    stored_df = store.replace(
        "fact", fact_for_storage(*input_dfs), slots.PARTITION_COLUMNS
    )
    assert (
        collect_row_counts(stored_df)
        == collect_row_counts(build_reference_slots(*input_dfs[:3]))
        and stored_df.count() == 2 * 9 * 45
    )
    assert sorted(store.read_as_stored("fact").dtypes) == sorted(stored_df.dtypes)
    assert get_parquet_writers(store.root) == {writer}
    for file in list_data_files(store.root):
        offices = pq.ParquetFile(file).read()["regional_office"].to_pylist()
        assert offices == sorted(offices)


def test_partition_overwrite_replaces_only_listed_partitions_and_full_overwrite_replaces_all(
    spark, target
):
    flags_df, seasonal_index_df, calendar_df, facilities_df = inputs(spark)
    counts_before = collect_row_counts(
        target.replace(
            "fact", fact_for_storage(*inputs(spark)), slots.PARTITION_COLUMNS
        )
    )
    files_before = list_data_files(target.root)
    partition_values = [("year", "2026-04"), ("year", "1999-01")]
    partitions_df = create_small_dataframe(
        spark, partition_values, "benchmark_period_key string, plan_month string"
    )
    partial_fact = fact_for_storage(
        flags_df,
        seasonal_index_df,
        calendar_df,
        facilities_df,
        partitions=partitions_df,
    )
    target.replace_partitions("fact", partial_fact, slots.PARTITION_COLUMNS)
    changed_partitions = {
        file.parts[-3:-1] for file in files_before ^ list_data_files(target.root)
    }
    assert changed_partitions == {("benchmark_period_key=year", "plan_month=2026-04")}
    assert (
        collect_row_counts(target.read("fact"), *partial_fact.schema.names)
        == counts_before
    )

    empty_fact = fact_for_storage(
        flags_df, seasonal_index_df, calendar_df.limit(0), facilities_df
    )
    assert target.replace("fact", empty_fact, slots.PARTITION_COLUMNS).isEmpty()


def test_scaling_target_raises_on_overflow():
    with pytest.raises(pa.ArrowInvalid, match="overflow"):
        _scale_by_index(pa.array([2**63 - 1]), pa.array([1.1]))


def test_fact_table_is_written_with_arrow(spark, awkward, target):
    queries.performance_slots(spark, awkward, target.root)
    assert get_parquet_writers(target.root) == {"parquet-cpp-arrow"}


def test_legacy_layout_is_written_with_arrow(spark, awkward, target):
    queries.performance_slots_with_exclusions(spark, awkward, target.root)
    assert get_parquet_writers(target.root) == {"parquet-cpp-arrow"}
