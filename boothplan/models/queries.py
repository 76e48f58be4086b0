"""Entry points that compute each model of the chain from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from boothplan.models import actuals, benchmarks, seasonal, slots, staging, traffic
from boothplan.models.chain import ModelChain
from boothplan.operators.reshape import union_all
from boothplan.sources.store import Store


def staging_layer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the staged tables and return row counts per facility name for tables with a name column."""
    staged = staging.publish_staging(
        Store(spark, source), Store(spark, target) if target else None
    )
    name_columns = {
        **dict.fromkeys(staging.NAME_RULES, "facility_name"),
        "name_mappings": "original_name",
    }
    names = union_all(
        staged[table].select(
            lit(table).alias("model"), col(column).alias("facility_name")
        )
        for table, column in name_columns.items()
    )
    return names.groupBy("model", "facility_name").agg(count("*").alias("row_count"))


def traffic_flag_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and standard deviation of the sensor counts per facility and date flag."""
    statistics = traffic.flag_statistics(ModelChain(spark, source).sensors)
    return statistics.filter(isnotnull("date_flag")).drop("cell_sum", "cell_spread")


def daily_traffic_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily visitors per facility by allocating the yearly total in proportion to the sensor counts."""
    chain = ModelChain(spark, source)
    return traffic.daily_estimates(chain.sensors, chain.traffic_totals)


def traffic_rank_by_flag(spark: SparkSession, source: str) -> DataFrame:
    """Return each facility's rank and decile by estimated visitors, per date flag."""
    return ModelChain(spark, source).traffic_ranks.drop("numerator", "denominator")


def traffic_decile_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the wide table of each facility's average visitors and decile for the nine date flags."""
    chain = ModelChain(spark, source)
    table = traffic.build_decile_table(chain.traffic_ranks, chain.traffic_daily)
    return Store.for_output(spark, target, "deciles").replace(
        "traffic_decile_table", table
    )


def decile_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the deciles of the wide traffic table to one row per facility and date flag."""
    chain = ModelChain(spark, source)
    return traffic.decile_mapping(
        traffic.build_decile_table(chain.traffic_ranks, chain.traffic_daily)
    )


def seasonal_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each facility's daily seasonal index."""
    index = ModelChain(spark, source).seasonal_index
    return Store.for_output(spark, target, "seasonal-index").replace(
        "seasonal_index", index
    )


def week_seasonal_index(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean seasonal index per facility, month, week of the month and date flag."""
    chain = ModelChain(spark, source)
    return seasonal.week_index(chain.seasonal_index, chain.facilities)


def month_seasonal_index(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean of the weekly seasonal indices per facility, month and date flag."""
    return seasonal.month_index(week_seasonal_index(spark, source))


def seasonal_index_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return the seasonal index for each facility and calendar date, with the fallback level that supplied it."""
    chain = ModelChain(spark, source)
    return seasonal.build_index_lookup(
        chain.facilities, chain.calendar, chain.index_books
    )


def canonical_actuals(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated result rows, with facility name variants mapped to their canonical names."""
    chain = ModelChain(spark, source)
    return actuals.canonical_actuals(chain.actuals, chain.name_mappings)


def daily_actuals(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated daily results per facility, with facility master and calendar attributes."""
    chain = ModelChain(spark, source)
    return actuals.enrich_results(chain.daily_results, chain.facilities, chain.calendar)


def cpa_by_facility(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean historical cost per contract (CPA) for each facility name."""
    return ModelChain(spark, source).costs


def facility_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Flag the facilities that are on the exclusion list or exceed the CPA threshold."""
    return ModelChain(spark, source).exclusions


def facility_period_average(spark: SparkSession, source: str) -> DataFrame:
    """Return each facility's mean daily result per benchmark period and date flag, with its traffic decile."""
    chain = ModelChain(spark, source)
    return benchmarks.enrich_averages(
        chain.period_averages, chain.periods, chain.facilities
    )


def decile_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Return exact percentiles of the facility averages per period, date flag and traffic decile."""
    chain = ModelChain(spark, source)
    return benchmarks.enrich_benchmarks(
        benchmarks.peer_benchmarks(chain.period_averages), chain.periods
    )


def peer_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each facility's average result with the percentiles of its peer group."""
    return benchmarks.join_peer_percentiles(
        ModelChain(spark, source).keep("period_averages").period_averages
    )


def rolling_period_benchmarks(spark: SparkSession, source: str) -> DataFrame:
    """Return benchmarks for every rolling 3-, 6- and 12-month period, to help choose a benchmark period."""
    chain = ModelChain(spark, source)
    periods = benchmarks.rolling_periods(chain.calendar)
    return benchmarks.rolling_benchmarks(chain.daily_results, chain.deciles, periods)


def planning_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return the standard and challenge targets for every facility, benchmark period and date flag."""
    return ModelChain(spark, source).snapshot


def performance_slots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table of seasonally adjusted daily targets."""
    fact = ModelChain(spark, source).fact_for_storage()
    store = Store.for_output(spark, target, "fact")
    return store.replace("performance_slots", fact, slots.PARTITION_COLUMNS).drop(
        "plan_month"
    )


def performance_slots_with_exclusions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table with its legacy schema. Excluded facilities are flagged and keep their targets."""
    chain = ModelChain(spark, source, facility_costs=facility_exclusions(spark, source))
    fact = chain.fact_for_storage(slots.EXCLUSION_SLOT_COLUMNS)
    store = Store.for_output(spark, target, "fact")
    return store.replace(
        "performance_slots_with_exclusions", fact, slots.PARTITION_COLUMNS
    ).drop("plan_month")
