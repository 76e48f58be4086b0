"""Reports on where and why facility names, the join key of the results, fail to match."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, zeroifnull

from boothplan.functions.folding import normalize_name
from boothplan.functions.text import trim_unicode
from boothplan.operators.fuzzy import match_within_one_edit
from boothplan.operators.graphs import resolve_chain_ends, connected_components
from boothplan.operators.joins import join_group_aggregates
from boothplan.operators.reshape import union_all
from boothplan.scratch import materialize


def find_trim_differences(
    raw_tables: Mapping[str, DataFrame], master_df: DataFrame
) -> DataFrame:
    """Find names still padded with whitespace after ``trim``, and flag those in the master once fully trimmed."""
    names_df = union_all(
        df.select(
            lit(table_name).alias("table_name"), col("facility_name").alias("raw_name")
        )
        for table_name, df in raw_tables.items()
    )
    padded_df = (
        names_df.groupBy("table_name", "raw_name")
        .agg(
            trim("raw_name").alias("space_trimmed"),
            trim_unicode("raw_name").alias("unicode_trimmed"),
            count("*").alias("row_count"),
        )
        .filter("space_trimmed != unicode_trimmed")
    )
    lookup_df = master_df.select(
        trim_unicode("facility_name").alias("unicode_trimmed"),
        lit(True).alias("in_master"),
    )
    return join_group_aggregates(
        padded_df, lookup_df.distinct(), ["unicode_trimmed"]
    ).fillna({"in_master": False})


def find_unmatched_names(
    actuals_df: DataFrame, spellings_df: DataFrame, mappings_df: DataFrame
) -> DataFrame:
    """Find names in the staged results that match no facility, and summarize the rows dropped for each."""
    mapped_names_df = mappings_df.selectExpr(
        "original_name AS facility_name", "true AS has_mapping"
    ).distinct()
    return (
        actuals_df.groupBy("facility_name")
        .agg(
            count("*").alias("row_count"),
            F.sum("actual_value").alias("lost_total"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .join(
            spellings_df.select("facility_name").distinct(),
            "facility_name",
            "left_anti",
        )
        .join(mapped_names_df, "facility_name", "left")
        .fillna({"has_mapping": False})
        .select(
            "facility_name",
            "has_mapping",
            "row_count",
            "lost_total",
            "first_date",
            "last_date",
        )
    )


def suggest_mappings(names_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Fuzzy-match each name to a facility within edit distance 1, ignoring case, character width and whitespace."""
    match_key = normalize_name("facility_name").alias("text")
    normalized_df = materialize(
        names_df.select("facility_name", match_key), "folded-names"
    )
    matches_df = match_within_one_edit(
        normalized_df,
        facilities_df.select(match_key, col("facility_code").alias("entry_id")),
    )
    master_names_df = facilities_df.selectExpr(
        "facility_code AS entry_id", "facility_name AS suggested_name"
    )
    return join_group_aggregates(
        normalized_df, matches_df.join(master_names_df, "entry_id"), ["text"]
    ).selectExpr(
        "facility_name",
        "entry_id AS suggested_code",
        "suggested_name",
        "edit_count",
        "coalesce(match_count, 0) AS candidate_count",
    )


def resolve_mapping_chains(mappings_df: DataFrame) -> DataFrame:
    """Resolve mappings transitively to their final name, taking the smallest target at each hop, and flag cycles."""
    edges_df = mappings_df.selectExpr(
        "original_name AS node", "nullif(mapped_name, original_name) AS successor"
    )
    successors_df = edges_df.groupBy("node").agg(F.min("successor").alias("successor"))
    terminal_df = successors_df.filter("successor IS NULL").selectExpr(
        "node", "node AS chain_end", "0L AS hops"
    )
    resolved_df = resolve_chain_ends(
        successors_df.filter("successor IS NOT NULL")
    ).unionByName(terminal_df)
    return resolved_df.selectExpr(
        "node AS original_name",
        "chain_end AS final_name",
        "int(hops) AS hop_count",
        "hops IS NULL AS in_cycle",
    )


def build_alias_groups(mappings_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Group mapped names into connected components. A valid group contains exactly one master facility."""
    components_df = connected_components(
        mappings_df.selectExpr("original_name AS node", "mapped_name AS neighbour")
    )
    name_counts_df = facilities_df.groupBy("facility_name").agg(
        count("*").alias("namesakes")
    )
    members_df = components_df.toDF("facility_name", "group_name")
    group_stats_df = (
        members_df.join(name_counts_df, "facility_name", "left")
        .groupBy("group_name")
        .agg(
            count("*").alias("group_size"),
            F.sum(zeroifnull("namesakes")).alias("master_facilities"),
        )
    )
    return join_group_aggregates(members_df, group_stats_df, ["group_name"])
