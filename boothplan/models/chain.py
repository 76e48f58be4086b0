"""The model dependency graph, for computing any model directly from the raw tables."""

from collections.abc import Container
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boothplan.concurrency import map_concurrently
from boothplan.date_flags import FLAG_PREFIXES
from boothplan.models import (
    actuals,
    benchmarks,
    costs,
    seasonal,
    slots,
    targets,
    traffic,
)
from boothplan.models.slot_files import fact_for_storage
from boothplan.models.staging import read_staged, stage_table
from boothplan.scratch import materialize
from boothplan.sources.encoded import EncodedTable
from boothplan.sources.store import Store

# Models that depend on neither the results nor the benchmark periods.
_TRAFFIC_MODELS = ("deciles", "index_books")
# Models worth materializing when a job reruns the chain for other periods.
PERIOD_INDEPENDENT_MODELS = (*_TRAFFIC_MODELS, "daily_results")


class _CachedModel(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, chain: "ModelChain | None", owner: type | None = None):
        if chain is None:
            return self
        with chain.locks.setdefault(self.attrname, Lock()):
            return super().__get__(chain, owner)


def _staged_model(table: str) -> _CachedModel:
    return _CachedModel(lambda chain: read_staged(chain.source, table))


class ModelChain:
    """Expose each model as an attribute that is computed lazily from its upstream models.

    Expensive models with several consumers are materialized once. Any attribute can be overridden by a keyword
    argument, such as ``periods`` to try other periods or ``deciles`` to use precomputed ones.
    """

    # Months of the year to compute seasonal indices for. A single-month plan can skip reading the other months' counts.
    index_months: Container[int] = traffic.ALL_MONTHS

    actuals = _staged_model("facility_actuals")
    facilities = _staged_model("facility_master")
    name_mappings = _staged_model("name_mappings")
    target_cpa = _staged_model("target_cpa")
    excluded_facilities = _staged_model("excluded_facilities")
    traffic_daily = _staged_model("traffic_daily")
    traffic_totals = _staged_model("traffic_totals")
    calendar = _staged_model("date_master")
    date_flags = _staged_model("date_flags")
    periods = _staged_model("benchmark_periods")
    office_limits = _staged_model("office_limits")

    def __init__(self, spark: SparkSession, source: str, **overrides):
        if unknown := [name for name in overrides if not hasattr(ModelChain, name)]:
            raise TypeError(f"No such model: {', '.join(unknown)}")
        self.source = Store(spark, source)
        self.locks: dict[str, Lock] = {}
        self._given = overrides
        self._kept: dict[str, DataFrame] = {}
        vars(self).update(overrides)

    def keep(self, *names: str) -> "ModelChain":
        """Materialize the named models concurrently, skipping any that are overridden or already materialized."""

        def materialize_model(name: str) -> None:
            self._kept[name] = vars(self)[name] = materialize(getattr(self, name), name)

        map_concurrently(
            self.source.spark,
            materialize_model,
            [name for name in names if name not in self._given | self._kept],
        )
        return self

    def _varied(
        self, unaffected_models: Container[str], **overrides: DataFrame
    ) -> "ModelChain":
        reusable = {
            name: model
            for name, model in self._kept.items()
            if name in unaffected_models
        }
        chain = ModelChain(
            self.source.spark, self.source.root, **(self._given | overrides)
        )
        chain._kept.update(reusable)
        vars(chain).update(reusable)
        return chain

    def with_periods(self, periods: DataFrame) -> "ModelChain":
        """Return a chain for other benchmark periods, reusing materialized traffic models and daily results."""
        return self._varied(PERIOD_INDEPENDENT_MODELS, periods=periods)

    def with_results(self, results: DataFrame) -> "ModelChain":
        """Return a chain for other raw result rows, reusing materialized traffic models."""
        return self._varied(
            _TRAFFIC_MODELS, actuals=stage_table("facility_actuals", results)
        )

    def fact_for_storage(
        self, columns: tuple[str, ...] = slots.SLOT_COLUMNS
    ) -> EncodedTable | DataFrame:
        """Return all slots with the given columns, ready to be written partitioned by ``slots.PARTITION_COLUMNS``."""
        return fact_for_storage(
            self.flag_targets, self.index_books, self.calendar, self.facilities, columns
        )

    @_CachedModel
    def annual_holidays(self) -> slots.AnnualHolidays:
        """The annual holiday date flags and the period that their targets come from."""
        return slots.AnnualHolidays.of(self.source.spark)

    @_CachedModel
    def sensors(self) -> traffic.SensorCounts:
        """The daily sensor counts."""
        return traffic.SensorCounts.of(self.traffic_daily, self.date_flags)

    @_CachedModel
    def traffic_statistics(self) -> DataFrame:
        """Sum and dispersion of sensor counts per facility code and flag, shared by deciles and seasonal indices."""
        return materialize(traffic.flag_statistics(self.sensors), "traffic-statistics")

    @_CachedModel
    def traffic_averages(self) -> DataFrame:
        """Average daily visitors per facility code and flag."""
        return traffic.flag_averages(self.traffic_statistics, self.traffic_totals)

    @_CachedModel
    def traffic_ranks(self) -> DataFrame:
        """Rank and decile by average daily visitors."""
        return traffic.rank_by_flag(self.traffic_averages)

    @_CachedModel
    def seasonal_index(self) -> DataFrame:
        """The seasonal index of each daily sensor reading."""
        sensors = traffic.SensorCounts.of(
            self.traffic_daily, self.date_flags, self.index_months
        )
        return seasonal.daily_index(sensors, self.traffic_statistics)

    @_CachedModel
    def week_totals(self) -> DataFrame:
        """Daily seasonal indices summed per facility code, month, week and flag."""
        return seasonal.week_totals(self.seasonal_index)

    @_CachedModel
    def index_books(self) -> DataFrame:
        """A lookup map of weekly and monthly seasonal indices, one row per facility code."""
        return seasonal.index_books(seasonal.compute_weekly_means(self.week_totals))

    @_CachedModel
    def spellings(self) -> DataFrame:
        """The mapping from facility name variants in the results to facilities."""
        return actuals.spellings(self.facilities, self.name_mappings)

    @_CachedModel
    def result_count(self) -> int | None:
        """The number of raw result rows, or None for a streaming source."""
        return None if self.actuals.isStreaming else self.actuals.count()

    @_CachedModel
    def daily_results(self) -> DataFrame:
        """Deduplicated results per facility and day."""
        return actuals.daily_results(
            self.actuals, self.spellings, self.calendar, self.result_count
        )

    @_CachedModel
    def period_tallies(self) -> DataFrame:
        """Day counts and contract totals per period, facility and flag."""
        return benchmarks.period_tallies(self.daily_results, self.periods)

    @_CachedModel
    def deciles(self) -> DataFrame:
        """The traffic decile of each facility code, for the nine known flags."""
        known_flag_ranks = self.traffic_ranks.filter(
            col("date_flag").isin(*FLAG_PREFIXES)
        )
        return known_flag_ranks.select("facility_code", "date_flag", "decile_rank")

    @_CachedModel
    def period_averages(self) -> DataFrame:
        """Period totals with their mean result and traffic decile."""
        return benchmarks.period_averages(self.period_tallies, self.deciles)

    @_CachedModel
    def snapshot(self) -> DataFrame:
        """Benchmarks, standard targets and challenge targets for every facility, period and flag."""
        self.keep("deciles", "period_tallies")
        facility_averages = self.period_tallies.withColumn(
            "avg_actual", benchmarks.mean_actual()
        )
        standings = targets.standings(
            self.facilities,
            self.periods,
            self.calendar,
            self.deciles,
            facility_averages,
        )
        return targets.planning_snapshot(
            standings, benchmarks.peer_benchmarks(self.period_averages)
        )

    @_CachedModel
    def costs(self) -> DataFrame:
        """The mean cost per contract (CPA) by facility name."""
        return costs.cpa_by_facility(self.target_cpa)

    @_CachedModel
    def facility_costs(self) -> DataFrame:
        """The CPA of each facility. Every column of this table is propagated to the slots."""
        return costs.facility_costs(self.facilities, self.costs)

    @_CachedModel
    def exclusions(self) -> DataFrame:
        """Facility costs with flags marking the facilities that are excluded from plans."""
        return costs.exclusions(self.facility_costs, self.excluded_facilities)

    @_CachedModel
    def flag_targets(self) -> DataFrame:
        """The snapshot with costs joined and annual holiday targets applied."""
        # Consumers of this model also need the seasonal indices, so materialize them at the same time.
        self.keep("deciles", "period_tallies", "index_books")
        return slots.flag_targets(
            self.snapshot, self.facility_costs, self.annual_holidays
        )

    @_CachedModel
    def month_blocks(self) -> DataFrame:
        """The flag targets expanded to each calendar month, with their seasonal indices."""
        return slots.month_blocks(self.flag_targets, self.index_books, self.calendar)

    @_CachedModel
    def slots(self) -> DataFrame:
        """The fact table: one row per facility, date and period."""
        return slots.slots(self.month_blocks, self.calendar)
