"""Tests for the error bounds of approximate queries, forecast accuracy on held-out data and clustering invariants."""

import itertools
import math
from collections import defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from boothplan.date_flags import FLAG_PREFIXES
from boothplan.insights import queries
from boothplan.insights.estimates import RESULT_PERCENTILES
from boothplan.insights.forecast import FIRST_TEST_DAY, forecast, assign_peer_groups
from boothplan.insights.patterns import cluster_traffic_profiles
from boothplan.models.chain import ModelChain
from tests.comparison import collect_row_counts, fetch_sql_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    flag_by_date = {
        day["calendar_date"]: day["date_flag"]
        for day in fetch_sql_rows(folder, "date_master")
    }
    groups = defaultdict(list)
    results = fetch_sql_rows(folder, "facility_actuals")
    periods = fetch_sql_rows(folder, "benchmark_periods")
    for result, period in itertools.product(results, periods):
        day, value = result["event_date"], result["actual_value"]
        if (
            value is not None
            and day in flag_by_date
            and period["period_start_date"] <= day <= period["period_end_date"]
        ):
            groups[period["benchmark_period_key"], flag_by_date[day]].append(value)
    estimates = queries.approx_result_percentiles(spark, folder).collect()
    assert {row[:2]: row.value_count for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for row, percentile in itertools.product(estimates, RESULT_PERCENTILES):
        values, estimate = np.array(groups[row[:2]]), row[f"p{percentile}"]
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.005) * len(values) + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.005) * len(
            values
        ) - 1


def test_approx_decile_rank_error_is_within_one_percent(spark, folder):
    exact = {
        (row["facility_code"], row["date_flag"]): row
        for row in fetch_sql_rows(folder, "traffic_rank_by_flag")
    }
    estimates = queries.approx_traffic_deciles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        rank, count = exact[row[:2]]["traffic_rank"], exact[row[:2]]["facility_count"]
        min_decile, max_decile = (
            math.ceil(10 * (rank + sign * (0.01 * count + 1)) / count)
            for sign in (-1, 1)
        )
        assert max(min_decile, 1) <= row.decile_rank <= min(max_decile, 10)


def test_approx_coverage_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for row in fetch_sql_rows(folder, "facility_actuals"):
        office = row["regional_office_name"]
        month = row["source_sheet_name"]
        for key in (
            ("office_month", office, month),
            ("office", office, None),
            ("total", None, None),
        ):
            groups[key].append((row["facility_name"].strip(" "), row["event_date"]))
    estimates = queries.approx_event_coverage(spark, folder).collect()
    assert {row[:3]: row.row_count for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in estimates:
        names = {name for name, _ in groups[row[:3]]}
        facility_days = {pair for pair in groups[row[:3]] if pair[1]}
        assert (row.facility_count, row.facility_days) == pytest.approx(
            (len(names), len(facility_days)), rel=0.05, abs=2
        )


def test_forecast_outperforms_baseline_on_held_out_data(spark, sample):
    results = [
        row
        for row in fetch_sql_rows(sample, "daily_actuals")
        if row["calendar_date"] and row["actual"] is not None
    ]
    train_rows = [row for row in results if row["calendar_date"] < FIRST_TEST_DAY]
    predictions = queries.forecast_daily_results(spark, sample).collect()
    assert len(predictions) == len(results) - len(train_rows)
    for flag, baseline in {(row.date_flag, row.baseline) for row in predictions}:
        flag_rows = [row for row in train_rows if row["date_flag"] == flag]
        assert baseline == pytest.approx(
            mean(row["actual"] for row in flag_rows or train_rows)
        )
    model_mae, baseline_mae = (
        mean(abs(row[column] - row.actual) for row in predictions)
        for column in ("predicted", "baseline")
    )
    assert model_mae <= 0.8 * baseline_mae


def test_forecast_is_independent_of_held_out_labels_and_partitioning(spark, awkward):
    chain = ModelChain(spark, awkward)
    peer_groups = assign_peer_groups(chain.facilities, chain.traffic_totals)
    is_held_out = col("calendar_date") >= FIRST_TEST_DAY
    perturbed_df = chain.daily_results.withColumn(
        "actual", col("actual") + is_held_out.cast("int") * 50
    ).repartition(5)
    original_predictions, perturbed_predictions = (
        collect_row_counts(
            forecast(results_df, peer_groups),
            "facility_code",
            "calendar_date",
            "predicted",
        )
        for results_df in (chain.daily_results, perturbed_df)
    )
    assert original_predictions == perturbed_predictions
    assert all(0 <= predicted < math.inf for *_, predicted in original_predictions)
    assert set(
        collect_row_counts(
            forecast(perturbed_df, peer_groups, date(2000, 1, 1)),
            "baseline",
            "predicted",
        )
    ) == {(0.0, 0.0)}


def test_clusters_converge_and_outperform_quartile_split(spark, folder):
    means = defaultdict(dict)
    for row in fetch_sql_rows(folder, "traffic_flag_stats"):
        means[row["facility_code"]][row["date_flag"]] = row["mean_count"]
    means = {
        code: [mean_by_flag.get(flag, math.nan) for flag in FLAG_PREFIXES]
        for code, mean_by_flag in means.items()
    }
    rows = sorted(
        queries.traffic_pattern_clusters(spark, folder).collect(),
        key=lambda row: row.weekday_share,
    )
    assert {row.facility_code for row in rows} == {
        code for code in means if code is not None and sum(means[code]) > 0
    }

    profiles = np.array(
        [
            np.divide(means[row.facility_code], sum(means[row.facility_code]))
            for row in rows
        ]
    )
    clusters = np.array([row.cluster_no for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert set(clusters) == {0, 1, 2, 3}
    assert [row.weekday_share for row in rows] == pytest.approx(profiles[:, 0])
    assert [row.distance for row in rows] == pytest.approx(
        distances[range(len(rows)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    quartile_sse = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(profiles, 4)
    )
    assert sum(row.distance**2 for row in rows) <= quartile_sse


def test_clusters_do_not_depend_on_partitioning(spark, awkward):
    stats_df = ModelChain(spark, awkward).traffic_statistics
    repartitioned_df = stats_df.repartition(7, "facility_code")
    assert collect_row_counts(cluster_traffic_profiles(stats_df)) == collect_row_counts(
        cluster_traffic_profiles(repartitioned_df)
    )
