"""Cost per contract (CPA) and facility exclusion rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lit

from boothplan.functions.text import trim_unicode
from boothplan.operators.joins import join_group_aggregates, hint_shuffle_hash

# Facilities with a CPA above this threshold, in yen, are excluded from plans.
MAX_CPA = 100_000


def cpa_by_facility(target_cpa: DataFrame) -> DataFrame:
    """Compute the mean historical CPA per staged facility name."""
    return target_cpa.groupBy("facility_name").agg(avg("cpa").alias("cpa"))


def facility_costs(facilities: DataFrame, costs: DataFrame) -> DataFrame:
    """Join the ``cpa`` from :func:`cpa_by_facility` to each facility's code and name; null if the name has no match."""
    cpa_by_name = hint_shuffle_hash(costs.filter(isnotnull("facility_name")))
    return join_group_aggregates(
        facilities.select("facility_code", "facility_name"),
        cpa_by_name,
        ["facility_name"],
    )


def exclusions(
    facility_cpa: DataFrame, exclusion_list: DataFrame, max_cpa: int = MAX_CPA
) -> DataFrame:
    """Flag listed facilities and those above ``max_cpa``. ``is_excluded`` is null (unknown) if unlisted with no CPA."""
    listed_names = exclusion_list.select(
        trim_unicode("facility_name").alias("bare_name")
    ).distinct()
    with_join_key = facility_cpa.withColumn("bare_name", trim_unicode("facility_name"))
    is_listed = isnotnull("listing")
    return join_group_aggregates(
        with_join_key, listed_names.withColumn("listing", lit(True)), ["bare_name"]
    ).select(
        "facility_code",
        "facility_name",
        "cpa",
        is_listed.alias("is_listed"),
        (is_listed | (col("cpa") > max_cpa)).alias("is_excluded"),
    )
