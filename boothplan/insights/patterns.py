"""Cluster facilities by traffic pattern rather than volume, e.g. commuter sites, weekend malls and resorts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from boothplan.date_flags import FLAG_PREFIXES, WEEKDAY
from boothplan.operators.kmeans import KMeans
from boothplan.operators.ranking import with_row_number
from boothplan.operators.reshape import pivot_labels
from boothplan.scratch import materialize

CLUSTER_COUNT = 4


def traffic_profiles(statistics: DataFrame) -> DataFrame:
    """Build a feature vector for each facility with traffic data for all nine date flags.

    ``point`` holds the mean count per flag, normalized to sum to 1.
    """
    flag_means = pivot_labels(
        statistics.filter("facility_code IS NOT NULL AND date_flag IS NOT NULL"),
        ["facility_code"],
        "date_flag",
        {"mean_count": FLAG_PREFIXES},
    )
    return (
        flag_means.withColumn("total", expr(" + ".join(FLAG_PREFIXES.values())))
        .filter("total > 0")
        .select(
            "facility_code",
            expr(f"{FLAG_PREFIXES[WEEKDAY]} / total").alias("weekday_share"),
            array(
                *(expr(f"{mean_col} / total") for mean_col in FLAG_PREFIXES.values())
            ).alias("point"),
        )
    )


def cluster_traffic_profiles(
    statistics: DataFrame, cluster_count: int = CLUSTER_COUNT
) -> DataFrame:
    """Run k-means on the traffic profiles, initialized with equal-sized buckets ordered by weekday share."""
    profiles = materialize(traffic_profiles(statistics), "traffic-profiles")
    ranked = with_row_number(
        profiles, [], ["weekday_share", "facility_code"], "place", size_name="places"
    )
    initial_clusters = ranked.withColumn(
        "cluster_no", expr(f"(place - 1) * {cluster_count} div places")
    )
    return (
        KMeans(cluster_count, len(FLAG_PREFIXES))
        .fit(profiles, initial_clusters)
        .drop("point")
    )
