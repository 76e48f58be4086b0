"""Test that a hot key holding a third of all rows is spread across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id
from boothplan.models.traffic import SensorCounts
from boothplan.operators.graphs import with_min_neighbour
from boothplan.operators.joins import join_group_aggregates
from boothplan.operators.ranking import with_rank
from boothplan.operators.small import create_small_dataframe

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with size thresholds low enough that Spark treats the test data as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.fixture
def hot_rows(cluster):
    return cluster.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )


def largest_partition_share(df) -> float:
    partition_ids = df.select(spark_partition_id().alias("task"))
    partition_sizes = [
        count for _, count in partition_ids.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_repartition_by_key_produces_skewed_partition(hot_rows):
    assert largest_partition_share(hot_rows.repartition("key")) > 1 / 3


def test_group_aggregate_join_spreads_hot_key_across_partitions(hot_rows):
    joined = join_group_aggregates(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert largest_partition_share(joined.filter("id + coalesce(count, 0) >= 0")) < 0.1


def test_rank_spreads_hot_key_across_partitions(hot_rows):
    ranked = with_rank(hot_rows, [], ["key"], "place")
    assert largest_partition_share(ranked.filter("id + coalesce(place, 0) >= 0")) < 0.1


def test_min_neighbour_spreads_high_degree_node_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    edges = with_min_neighbour(
        session.range(NUM_ROWS).selectExpr(
            "if(id % 3 = 0, 7, id) AS node", "id AS neighbour"
        )
    )
    assert largest_partition_share(edges.filter("smallest >= 0")) < 0.1
    assert edges.filter("smallest = if(node = 7, 0, node)").count() == NUM_ROWS


def test_unpivot_spreads_hot_facility_code_across_partitions(cluster, hot_rows):
    wide = hot_rows.selectExpr(
        "key AS facility_code", "'北モール' AS facility_name", "id AS d_2025_04_01"
    )
    sensors = SensorCounts.of(
        wide,
        create_small_dataframe(cluster, [], "calendar_date date, date_flag string"),
    )
    unpivoted = sensors.cells(wide.groupBy("facility_code").count(), "inner")
    assert largest_partition_share(unpivoted) < 0.1
