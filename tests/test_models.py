"""Tests for the target calculation rules, using worked examples, and for their physical query plans."""

import itertools
import re
from datetime import date

import pytest
from pyspark.sql.functions import isnotnull

from boothplan.models import costs, queries, seasonal, slots, targets, traffic
from boothplan.models.chain import ModelChain
from boothplan.operators import small
from boothplan.operators.small import create_small_dataframe
from boothplan.sources import specs
from boothplan.sources.text_sheets import CSV_DIALECT, read_text_sheet
from boothplan.sql_statements import SqlStatements
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_row_counts,
)


@pytest.mark.parametrize(
    ("average", "rungs", "expected"),
    [
        (None, (4, 5, 6, 7, 9, 12), (4, 5)),
        (4, (4, 5, 6, 7, 9, 12), (5, 6)),
        (4, (4, 4, 4, 7, 7, 12), (7, 12)),
        (9, (4, 5, 6, 7, 9, 12), (12, 12)),
        (None, (0, 0, 0, 0, 0, 0), (1, 0)),
        (3, (None,) * 6, (None, None)),
    ],
)
def test_standard_and_challenge_targets(spark, average, rungs, expected):
    schema = ", ".join(
        f"{name} bigint"
        for name in ("avg_actual", *targets.STANDARD_PERCENTILES, "max_performance")
    )
    df = create_small_dataframe(spark, [(average, *rungs)], schema).withColumn(
        "standard_target", targets.standard_target()
    )
    assert_rows(df.select("standard_target", targets.challenge_target()), [expected])


def test_deciles_of_794_facilities_with_a_tie(spark):
    fractions = [(code, "平日", 1000 - code, 1) for code in range(1, 794)] + [
        (0, "平日", 3 * 999, 3)
    ]
    averages = create_small_dataframe(
        spark,
        fractions,
        "facility_code int, date_flag string, numerator long, denominator long",
    )
    ranks = {
        row.facility_code: (row.traffic_rank, row.decile_rank)
        for row in traffic.rank_by_flag(averages).collect()
    }
    assert [ranks[code] for code in (0, 1, 2, 78, 79, 793)] == [
        (1, 1),
        (1, 1),
        (3, 1),
        (79, 1),
        (80, 2),
        (794, 10),
    ]


@pytest.mark.parametrize(
    ("flag", "counts", "expected"),
    [
        ("平日", [10, 20, 30], [0.8, 1.0, 1.2]),
        ("GW", [10, 20, 30], [1.0, 1.0, 1.0]),
        ("平日", [7, 7, 7], [1.0, 1.0, 1.0]),
        ("平日", [None, 5], [1.0]),
        pytest.param(
            "平日", [3] * 15 + [10], [1.0] * 15 + [1.8], id="exact halves round up"
        ),
        pytest.param(
            "平日", [0] + [100] * 29, [1.0] * 30, id="a negative index turns neutral"
        ),
    ],
)
def test_daily_index(spark, flag, counts, expected):
    days = [date(2025, 6, day + 1) for day in range(len(counts))]
    schema = ", ".join(
        [
            "facility_code long",
            "facility_name string",
            *(f"`{day}` long" for day in days),
        ]
    )
    calendar = create_small_dataframe(
        spark, [(day, flag) for day in days], "calendar_date date, date_flag string"
    )
    sensors = traffic.SensorCounts.of(
        create_small_dataframe(spark, [(1, "北モール", *counts)], schema), calendar
    )
    index_df = seasonal.daily_index(sensors, traffic.flag_statistics(sensors))
    assert [row.z_score for row in sorted(index_df.collect())] == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_daily_index_rounds_half_up_at_any_magnitude(spark, partitions):
    days = [date(2025, 6, day + 1) for day in range(16)]
    cases = itertools.product(
        (10**power for power in (3, 4, 5, 6, 7, 15)), range(16), (1, -1)
    )
    rows = [
        (code, str(delta), *(base + delta * (day == outlier_day) for day in range(16)))
        for code, (base, outlier_day, delta) in enumerate(cases)
    ]
    schema = ", ".join(
        [
            "facility_code long",
            "facility_name string",
            *(f"`{day}` long" for day in days),
        ]
    )
    calendar = create_small_dataframe(
        spark, [(day, "平日") for day in days], "calendar_date date, date_flag string"
    )
    sensors = traffic.SensorCounts.of(
        create_small_dataframe(spark, rows, schema).repartition(partitions), calendar
    )
    actual = collect_row_counts(
        seasonal.daily_index(sensors, traffic.flag_statistics(sensors)),
        "facility_name",
        "z_score",
    )
    assert actual == {
        ("1", 1.8): 96,
        ("1", 1.0): 96 * 15,
        ("-1", 0.3): 96,
        ("-1", 1.1): 96 * 15,
    }


def test_index_lookup_applies_fallbacks_in_order(spark):
    weekly_index = create_small_dataframe(
        spark,
        [
            (1, 1, 1, "平日", 0.9),
            (1, 1, 2, "平日", 1.0),
            (1, 1, 2, "三連休", 1.3),
            (1, 2, 1, "通常土日", 1.4),
        ],
        "facility_code long, month_no long, week_number_monthly long, date_flag string, avg_z_score double",
    )
    lookup_keys = [
        (1, 1, "平日"),
        (1, 3, "平日"),
        (1, 1, "正月"),
        (2, 1, "平日"),
        (3, 1, "平日"),
    ]
    calendar = create_small_dataframe(
        spark,
        [
            (date(2026, key[0], day), *key)
            for day, key in enumerate(lookup_keys, start=1)
        ],
        "calendar_date date, month_no long, week_number_monthly long, date_flag string",
    )
    lookup_df = seasonal.build_index_lookup(
        weekly_index.select("facility_code").distinct(),
        calendar,
        seasonal.index_books(weekly_index),
    )
    expected = [
        (0.9, "week"),
        (1.0, "month"),
        (1.3, "three_day_holiday"),
        (1.4, "regular_weekend"),
        (None, "none"),
    ]
    assert [
        (row.z_score, row.index_source) for row in sorted(lookup_df.collect())
    ] == expected


def test_exclusion_flag_uses_three_valued_logic(spark):
    facilities = create_small_dataframe(
        spark, enumerate("abcd"), "facility_code int, facility_name string"
    )
    cpa = create_small_dataframe(
        spark, [("b", 100_001.0), ("c", 100_000.0)], "facility_name string, cpa double"
    )
    exclusion_list = create_small_dataframe(
        spark, [("a\t",), ("a",)], "facility_name string"
    )
    flags = costs.exclusions(
        costs.facility_costs(facilities, cpa), exclusion_list
    ).select("facility_name", "is_excluded")
    assert_rows(flags, [("a", True), ("b", True), ("c", False), ("d", None)])


def test_annual_period_can_be_set_via_session_config(spark, awkward):
    spark.conf.set(slots.ANNUAL_PERIOD_SETTING, "no_such_period")
    try:
        with_targets = ModelChain(spark, awkward).flag_targets.filter(
            isnotnull("standard_target")
        )
    finally:
        spark.conf.unset(slots.ANNUAL_PERIOD_SETTING)
    flags = {flag for (flag,) in collect_row_counts(with_targets, "date_flag")}
    assert "平日" in flags and not flags & {"GW", "お盆"}


def test_staging_publishes_seven_tables(spark, awkward, awkward_rows, target):
    queries.staging_layer(spark, awkward, target.root)
    assert len(target.names("stg_*")) == 7
    for name in target.names("stg_*"):
        assert spark.table(name).count() == len(awkward_rows[name.removeprefix("stg_")])
        assert "latest_updated_at" not in spark.table(name).columns


def test_precomputed_traffic_tables_can_be_loaded_from_csv(spark, awkward, tmp_path):
    def round_trip(query, spec):
        path = str(tmp_path / spec.table)
        query(spark, awkward).write.options(**CSV_DIALECT).csv(
            path, header=True, quoteAll=True
        )
        return read_text_sheet(spark, path, spec)

    chain = ModelChain(
        spark,
        awkward,
        traffic_daily=None,
        seasonal_index=round_trip(queries.seasonal_index, specs.SEASONAL_INDEX),
        deciles=traffic.decile_mapping(
            round_trip(queries.traffic_decile_table, specs.TRAFFIC_DECILE_TABLE)
        ),
    )
    statement = SqlStatements().standalone("performance_slots")
    assert_matches_sql(chain.slots.select(*slots.SLOT_COLUMNS), awkward, statement)


def test_model_chain_rejects_unknown_overrides(spark, awkward):
    with pytest.raises(TypeError, match="period_table"):
        ModelChain(spark, awkward, period_table=None)


def test_fact_table_matches_sql_without_broadcast_joins(spark, awkward, monkeypatch):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    statement = SqlStatements().standalone("performance_slots")
    assert_matches_sql(queries.performance_slots(session, awkward), awkward, statement)


def test_slots_are_neither_shuffled_nor_sorted(spark, awkward):
    chain = ModelChain(spark, awkward)
    slots_df = slots.prepare_slots_for_write(
        chain.month_blocks, chain.calendar, slots.SLOT_COLUMNS
    )
    plan = get_physical_plan(slots_df.sortWithinPartitions(*slots.PARTITION_COLUMNS))
    assert not re.search("Exchange|Sort", plan[: plan.index("BroadcastHashJoin")])
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_daily_results_scan_is_pruned_to_three_columns(spark, sample):
    plan = get_physical_plan(ModelChain(spark, sample).daily_results)
    assert "struct<facility_name:string,event_date:date,actual_value:bigint>" in plan


def test_fact_table_write_parallelism_scales_with_facility_count(spark, awkward):
    chain = ModelChain(spark, awkward)
    small_df, large_df = (
        slots.prepare_slots_for_write(
            chain.month_blocks,
            chain.calendar,
            slots.SLOT_COLUMNS,
            spark.range(num_facilities),
        )
        for num_facilities in (10, 200_000)
    )
    assert (
        small_df.rdd.getNumPartitions() == 2 and large_df.rdd.getNumPartitions() >= 80
    )
