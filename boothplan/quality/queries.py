"""Data quality reports over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from boothplan.concurrency import map_concurrently, run_concurrently
from boothplan.jobs.build import build_models
from boothplan.models import seasonal, traffic
from boothplan.models.chain import ModelChain
from boothplan.models.staging import NAME_RULES
from boothplan.operators.compare import (
    fingerprints,
    preview_unmatched_rows,
    unmatched_rows,
)
from boothplan.operators.reshape import union_all
from boothplan.quality import audits, divergence, names, sheet_audit
from boothplan.quality.ledger import DigestLedger
from boothplan.scratch import materialize
from boothplan.sources.master_sheets import read_master
from boothplan.sources.schemas import LOAD_TIME, RAW_SCHEMAS
from boothplan.sources.specs import DATASETS, FACILITY_MASTER
from boothplan.sources.store import Store
from boothplan.sources.stored_results import StoredResults


def raw_table_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint each raw table, excluding the load timestamp, to detect changes after a reload or copy."""
    store = Store(spark, source)

    def fingerprint_table(name: str) -> DataFrame:
        df = store.read(name).drop(LOAD_TIME)
        return fingerprints(df, df.columns).select(lit(name).alias("table_name"), "*")

    return union_all(
        map(fingerprint_table, filter(store.exists, (*RAW_SCHEMAS, "traffic_daily")))
    )


def target_column_diff(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily targets between the benchmark periods with the minimum and maximum key."""
    chain = ModelChain(spark, source)
    period_keys = chain.periods.agg(
        F.min("benchmark_period_key"), F.max("benchmark_period_key")
    ).first()
    return audits.compare_period_targets(
        chain.flag_targets, chain.index_books, chain.calendar, *period_keys
    )


def _load_sensor_mean_pairs(spark: SparkSession, source: str) -> DataFrame:
    return divergence.build_sensor_mean_pairs(
        Store(spark, source).read("traffic_daily")
    )


def float_divergence_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize bit-level differences between the traffic sheet's annual averages and recomputed values."""
    return divergence.summarize_divergence(
        materialize(_load_sensor_mean_pairs(spark, source), "mean-pairs")
    )


def float_step_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count the annual averages at each of the eight smallest ULP (unit in the last place) distances."""
    return divergence.build_ulp_histogram(_load_sensor_mean_pairs(spark, source))


def float_worst_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the three traffic sheet rows whose annual average has the largest ULP error."""
    most_divergent_df = divergence.get_most_divergent_pairs(
        _load_sensor_mean_pairs(spark, source)
    )
    return most_divergent_df.withColumnsRenamed(
        {"left": "annual_avg", "right": "recomputed_avg"}
    )


def mean_divergence_checks(
    spark: SparkSession, source: str, check_name: str | None = None
) -> DataFrame:
    """Find the model stage where a six-decimal engine diverges from exact means. ``check_name`` selects one check."""
    chain = ModelChain(spark, source)
    return union_all(
        divergence.run_mean_check(chain, name)
        for name in ([check_name] if check_name else divergence.MEAN_CHECKS)
    )


def index_rounding_modes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weekly seasonal index under each rounding mode in use, to show where engines would disagree."""
    chain = ModelChain(spark, source)
    return divergence.compare_rounding_modes(
        seasonal.pool_unknown_codes(chain.week_totals, chain.facilities)
    )


def exclusion_flag_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the distribution of the fact table's exclusion flag, and write out the excluded facility codes."""
    chain = ModelChain(spark, source)
    excluded_df = chain.exclusions.filter("is_excluded").select("facility_code")
    Store.for_output(spark, target, "exclusions").replace(
        "excluded_facility_codes", excluded_df
    )
    return audits.summarize_exclusions(
        chain.exclusions, chain.calendar.count() * chain.periods.count()
    )


def sheet_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List all uploaded result sheets with their month, their date columns and whether they would be loaded."""
    return sheet_audit.catalog(Store(spark, source).read("result_sheets"))


def cell_cleansing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-empty day cells of the current uploads by outcome: kept, or the reason for rejection."""
    return sheet_audit.count_cell_outcomes(Store(spark, source).read("result_sheets"))


def repeated_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in the lookup tables, which would cause join fan-out or ambiguous matches."""
    return audits.find_duplicate_keys(Store(spark, source).read)


def conflicting_daily_results(spark: SparkSession, source: str) -> DataFrame:
    """Find facility days with multiple results, which are counted more than once in the benchmarks."""
    return audits.find_conflicting_results(ModelChain(spark, source).daily_results)


def missing_target_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count the slots with a seasonal target per period and office, and report why the others have none."""
    return audits.summarize_target_coverage(ModelChain(spark, source).month_blocks)


def name_trim_differences(spark: SparkSession, source: str) -> DataFrame:
    """Find facility names padded with whitespace other than ASCII spaces."""
    store = Store(spark, source)
    return names.find_trim_differences(
        {table: store.read(table) for table in NAME_RULES},
        store.read("facility_master"),
    )


def unmatched_facility_names(spark: SparkSession, source: str) -> DataFrame:
    """Find facility names whose results are dropped because they match no master facility."""
    chain = ModelChain(spark, source)
    return names.find_unmatched_names(
        chain.actuals, chain.spellings, chain.name_mappings
    )


def suggest_name_mappings(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a master facility for each unmatched name that has a close fuzzy match."""
    return names.suggest_mappings(
        unmatched_facility_names(spark, source), ModelChain(spark, source).facilities
    )


def resolve_name_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve name mappings transitively. The models apply only one hop, so they drop facilities renamed twice."""
    return names.resolve_mapping_chains(ModelChain(spark, source).name_mappings)


def name_alias_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the names linked by mappings and count the master facilities in each group."""
    chain = ModelChain(spark, source)
    return names.build_alias_groups(chain.name_mappings, chain.facilities)
