"""Build and write every model, from the raw tables to the fact table."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from boothplan.concurrency import submit
from boothplan.errors import BuildError
from boothplan.jobs.journals import Journals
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
from boothplan.models.staging import raw_modified_ms, read_staged
from boothplan.operators.reshape import union_all
from boothplan.scratch import materialize
from boothplan.sources import stored_results
from boothplan.sources.encoded import EncodedTable
from boothplan.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """The definition of a stored table and how to build it.

    Attributes:
        build: Called with the ``inputs`` in order, each a raw table or an upstream model.
        control: An integer expression whose sum is a control total for reconciling two builds.
        partition_by: The partition columns. An upload rewrites only the affected partitions.
        schema: The DDL schema of a partitioned model, which has no files to infer it from when empty.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame | EncodedTable]
    inputs: tuple[str, ...]
    control: str
    partition_by: tuple[str, ...] = ()
    schema: str | None = None

    def read(self, layer_store: Store) -> DataFrame:
        """Read the model's table from its layer's store."""
        df = layer_store.read(self.name, self.schema)
        return df.select(*StructType.fromDDL(self.schema).names) if self.schema else df


def _build_seasonal_index(traffic_daily: DataFrame, date_flags: DataFrame) -> DataFrame:
    sensors = traffic.SensorCounts.of(traffic_daily, date_flags)
    return seasonal.daily_index(sensors, traffic.flag_statistics(sensors))


def _build_decile_table(
    traffic_daily: DataFrame, totals: DataFrame, date_flags: DataFrame
) -> DataFrame:
    statistics = traffic.flag_statistics(
        traffic.SensorCounts.of(traffic_daily, date_flags)
    )
    averages = materialize(
        traffic.flag_averages(statistics, totals), "traffic-averages"
    )
    return traffic.build_decile_table(traffic.rank_by_flag(averages), traffic_daily)


def _build_canonical_actuals(reported: DataFrame, mappings: DataFrame) -> DataFrame:
    return stored_results.add_partition_column(
        actuals.canonical_actuals(reported, mappings)
    )


def _build_daily_actuals(
    reported: DataFrame, facilities: DataFrame, mappings: DataFrame, calendar: DataFrame
) -> DataFrame:
    results = actuals.daily_results(
        reported, actuals.spellings(facilities, mappings), calendar, reported.count()
    )
    return actuals.enrich_results(results, facilities, calendar).select(
        "*", actuals.event_month()
    )


def _build_period_averages(
    results: DataFrame, deciles: DataFrame, periods: DataFrame, facilities: DataFrame
) -> DataFrame:
    averages = benchmarks.period_averages(
        benchmarks.period_tallies(results, periods), deciles
    )
    return benchmarks.enrich_averages(averages, periods, facilities)


def _build_benchmarks(averages: DataFrame, periods: DataFrame) -> DataFrame:
    return benchmarks.enrich_benchmarks(benchmarks.peer_benchmarks(averages), periods)


def _build_snapshot(
    peer_benchmarks: DataFrame, *standing_inputs: DataFrame
) -> DataFrame:
    return targets.planning_snapshot(
        targets.standings(*standing_inputs), peer_benchmarks
    )


def _build_fact_table(
    snapshot: DataFrame,
    weeks: DataFrame,
    cpa: DataFrame,
    facilities: DataFrame,
    calendar: DataFrame,
) -> EncodedTable | DataFrame:
    annual_holidays = slots.AnnualHolidays.of(snapshot.sparkSession)
    flag_targets = slots.flag_targets(
        snapshot, costs.facility_costs(facilities, cpa), annual_holidays
    )
    return fact_for_storage(
        flag_targets, seasonal.index_books(weeks), calendar, facilities
    )


_PERIOD_PARTITION_COLUMNS = ("benchmark_period_key",)
MODELS = (
    Model(
        "seasonal_index",
        "raw",
        _build_seasonal_index,
        ("traffic_daily", "date_flags"),
        "rint(z_score * 10)",
    ),
    Model(
        "traffic_decile_table",
        "raw",
        _build_decile_table,
        ("traffic_daily", "traffic_totals", "date_flags"),
        "weekday_decile_rank",
    ),
    Model(
        "canonical_actuals",
        "intermediate",
        _build_canonical_actuals,
        ("facility_actuals", "name_mappings"),
        "actual_value",
        (stored_results.PARTITION,),
        stored_results.SCHEMA,
    ),
    Model(
        "daily_actuals",
        "intermediate",
        _build_daily_actuals,
        ("facility_actuals", "facility_master", "name_mappings", "date_master"),
        "actual",
        ("event_month",),
        f"{actuals.DAILY_SCHEMA}, event_month string",
    ),
    Model(
        "cpa_by_facility", "intermediate", costs.cpa_by_facility, ("target_cpa",), "cpa"
    ),
    Model(
        "decile_mapping",
        "intermediate",
        traffic.decile_mapping,
        ("traffic_decile_table",),
        "decile_rank",
    ),
    Model(
        "facility_period_average",
        "intermediate",
        _build_period_averages,
        ("daily_actuals", "decile_mapping", "benchmark_periods", "facility_master"),
        "avg_actual",
        _PERIOD_PARTITION_COLUMNS,
        benchmarks.AVERAGE_SCHEMA,
    ),
    Model(
        "decile_benchmark",
        "intermediate",
        _build_benchmarks,
        ("facility_period_average", "benchmark_periods"),
        "p50",
        _PERIOD_PARTITION_COLUMNS,
        benchmarks.BENCHMARK_SCHEMA,
    ),
    Model(
        "week_seasonal_index",
        "intermediate",
        seasonal.week_index,
        ("seasonal_index", "facility_master"),
        "rint(avg_z_score * 10)",
    ),
    Model(
        "month_seasonal_index",
        "intermediate",
        seasonal.month_index,
        ("week_seasonal_index",),
        "rint(avg_z_score * 10)",
    ),
    Model(
        "planning_snapshot",
        "intermediate",
        _build_snapshot,
        (
            "decile_benchmark",
            "facility_master",
            "benchmark_periods",
            "date_master",
            "decile_mapping",
            "facility_period_average",
        ),
        "standard_target",
        _PERIOD_PARTITION_COLUMNS,
        targets.SNAPSHOT_SCHEMA,
    ),
    Model(
        "performance_slots",
        "mart",
        _build_fact_table,
        (
            "planning_snapshot",
            "week_seasonal_index",
            "cpa_by_facility",
            "facility_master",
            "date_master",
        ),
        "standard_target_seasonal",
        slots.PARTITION_COLUMNS,
        slots.STORED_SLOT_SCHEMA,
    ),
)
MODELS_BY_NAME = {model.name: model for model in MODELS}
TRAFFIC_MODELS = tuple(model for model in MODELS if model.layer == "raw")


class _UpstreamFailedError(Exception):
    """Raised when a model is skipped because an upstream model could not be built."""


def build_models(
    source: Store, target: Store, models: Sequence[Model] = MODELS, resume: bool = False
) -> dict[str, DataFrame]:
    """Write each model to ``<target>/<layer>/<name>.parquet`` and return the stored tables by name.

    A model starts as soon as its inputs are written. If one fails, its downstream models are skipped, all others
    are still built, and a :class:`BuildError` is raised. A rerun overwrites every table. With ``resume``, tables
    that are complete and newer than all their inputs are reused instead. Raw tables missing from the source are
    read from ``<target>/raw``.
    """
    layer_stores = {model.name: target.folder(model.layer) for model in models}
    futures: dict[str, Future] = {}

    def resolve_raw_store(name: str) -> Store:
        return (
            target.folder("raw")
            if not source.exists(name) and target.folder("raw").exists(name)
            else source
        )

    def read_input(name: str) -> DataFrame:
        if name not in layer_stores:
            return read_staged(resolve_raw_store(name), name)
        if futures[name].exception():
            raise _UpstreamFailedError(f"skipped, because {name} was not built")
        return futures[name].result()

    def modified_ms(name: str) -> int:
        return (
            layer_stores[name].modified_ms(name)
            if name in layer_stores
            else raw_modified_ms(resolve_raw_store(name), name)
        )

    def build_model(model: Model) -> DataFrame:
        inputs = [read_input(name) for name in model.inputs]
        store = layer_stores[model.name]
        if (
            resume
            and store.is_complete(model.name)
            and modified_ms(model.name) > max(map(modified_ms, model.inputs))
        ):
            log.info("Kept %s, which is up to date", model.name)
            return model.read(store)
        stored_df = store.replace(model.name, model.build(*inputs), model.partition_by)
        log.info("Built %s", store.path(model.name))
        return stored_df

    if not resume and any(model.layer == "mart" for model in models):
        Journals(target).void_unfinished()
    with ThreadPoolExecutor(len(models)) as pool:
        for model in models:
            futures[model.name] = submit(pool, source.spark, build_model, model)
    if errors := {
        name: error for name, future in futures.items() if (error := future.exception())
    }:
        report = [f"{len(errors)} of {len(models)} models were not built:"]
        report += [
            f"  {name}: {error}".splitlines()[0] for name, error in errors.items()
        ]
        raise BuildError("\n".join(report)) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}


def compute_control_totals(
    tables: dict[str, DataFrame], models: Sequence[Model] = MODELS
) -> DataFrame:
    """Return each stored model's row count and the sum of its control expression."""
    return union_all(
        tables[model.name].agg(
            lit(model.name).alias("model"),
            lit(model.layer).alias("layer"),
            count("*").alias("row_count"),
            expr(f"coalesce(sum(bigint({model.control})), 0) AS value_sum"),
        )
        for model in models
    )
