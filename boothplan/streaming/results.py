"""Streams that maintain deduplicated daily results and the planning targets derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from boothplan.models.actuals import RESULT_KEYS, event_month
from boothplan.models.benchmarks import (
    AVERAGE_KEYS,
    PEER_KEYS,
    mean_actual,
    peer_benchmarks,
    period_tallies,
)
from boothplan.models.chain import ModelChain
from boothplan.models.targets import TARGET_COLUMNS, planning_snapshot
from boothplan.operators.joins import join_group_aggregates, hint_shuffle_hash
from boothplan.operators.small import (
    broadcast_if_small,
    collect_small,
    create_small_dataframe,
)
from boothplan.scratch import materialize
from boothplan.sources.store import Store
from boothplan.sources.upserts import UpsertTable
from boothplan.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream

RESULTS_TABLE = "daily_results"
RESULTS_SCHEMA = "facility_code bigint, facility_name string, calendar_date date, date_flag string, actual bigint"
RESULT_PARTITION_COLUMNS = ("event_month", "batch_id")
DECILES_TABLE = "planning_deciles"
TARGETS_TABLE = "planning_targets"
TARGETS_SCHEMA = """benchmark_period_key string, facility_code bigint, date_flag string, decile_rank int,
    avg_actual bigint, p50 bigint, standard_target bigint, challenge_target bigint"""
_TARGET_ROW_COLUMNS = (
    *AVERAGE_KEYS,
    "decile_rank",
    "avg_actual",
    "p50",
    *TARGET_COLUMNS,
)


def _read_results_stream(source: Store, settings: StreamSettings) -> DataFrame:
    """Read the results stream, selecting columns up front because a micro-batch cannot prune its own scan."""
    stream_df = source.stream("facility_actuals", settings.files_per_batch)
    return stream_df.select("facility_name", "event_date", "actual_value")


class DailyResultStream:
    """Appends daily results, deduplicated against earlier batches.

    Duplicates are looked up in the output table itself. They can arrive at any time, so the state store would
    have to hold a second copy of the whole table that never expires. The table is partitioned by month, and a
    batch reads only the months for which it has results.
    """

    def __init__(self, source: Store, target: Store):
        self.source, self.target = source, target
        # Counting a batch would read it twice and double the row count in the stream's progress metrics.
        self._chain = ModelChain(source.spark, source.root, result_count=None)

    def run(self, settings: StreamSettings = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the stream."""
        stream_df = _read_results_stream(self.source, settings)
        return run_stream(
            stream_df.writeStream.foreachBatch(self.apply),
            self.target,
            RESULTS_TABLE,
            settings,
        )

    def _stored(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the table with its partition columns. If ``months`` is given, only those partitions are listed."""
        schema = f"{RESULTS_SCHEMA}, event_month string, batch_id bigint"
        if months is None:
            return self.target.read_or_empty(RESULTS_TABLE, schema)
        return self.target.read_partitions(RESULTS_TABLE, schema, "event_month", months)

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's new results to its own partitions, which a retry overwrites, and return them."""
        results_df = materialize(
            self._chain.with_results(batch_df).daily_results.select("*", event_month()),
            "batch",
        )
        months = [
            row[0]
            for row in collect_small(
                results_df.select("event_month").distinct(), "calendar months"
            )
        ]
        existing_df = (
            self._stored(months).filter(col("batch_id") < batch_id).select(*RESULT_KEYS)
        )
        names_df = hint_shuffle_hash(
            self._chain.facilities.select("facility_code", "facility_name")
        )
        new_df = join_group_aggregates(
            results_df, hint_shuffle_hash(existing_df), RESULT_KEYS, "left_anti"
        ).join(names_df, "facility_code")
        self.target.replace_partitions(
            RESULTS_TABLE,
            new_df.withColumn("batch_id", lit(batch_id)),
            RESULT_PARTITION_COLUMNS,
        )
        return self._stored(months).filter(col("batch_id") == batch_id)

    def read(self) -> DataFrame:
        """Read the deduplicated daily results."""
        return self._stored().drop(*RESULT_PARTITION_COLUMNS)


class TargetStream:
    """Updates each facility's targets incrementally, at a cost that scales with the peer groups a batch affects.

    Spark's state store holds the deduplication state and running aggregates, and emits the averages that a batch has
    updated. Percentiles are recomputed for their peer groups, and only changed rows are written.
    The state is valid only for the current master data and periods. If those change, restart with a new target store.
    """

    def __init__(self, source: Store, target: Store):
        self.source, self.target = source, target
        self._chain = ModelChain(source.spark, source.root)
        self._targets = UpsertTable(target, TARGETS_TABLE, TARGETS_SCHEMA, AVERAGE_KEYS)

    def _start(self) -> None:
        """Write the deciles and initial rows without targets for every facility, unless already initialized."""
        if not self._targets.exists():
            deciles_df = self.target.replace(DECILES_TABLE, self._chain.deciles)
            empty_tallies_df = period_tallies(
                create_small_dataframe(self.source.spark, [], RESULTS_SCHEMA),
                self._chain.periods,
            )
            chain = ModelChain(
                self.source.spark,
                self.source.root,
                period_tallies=empty_tallies_df,
                deciles=deciles_df,
            )
            self._targets.start(chain.snapshot.select(*_TARGET_ROW_COLUMNS))

    def run(self, settings: StreamSettings = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the stream."""
        self._start()
        tallies_df = self._chain.with_results(
            _read_results_stream(self.source, settings)
        ).period_tallies
        averages_df = tallies_df.select(
            *AVERAGE_KEYS, struct(mean_actual().alias("avg_actual")).alias("latest")
        )
        writer = averages_df.writeStream.outputMode("update").foreachBatch(self.apply)
        return run_stream(writer, self.target, TARGETS_TABLE, settings)

    def apply(self, averages_df: DataFrame, batch_id: int) -> None:
        """Recompute and upsert targets for the peer groups of the ``latest`` averages. Retries are idempotent."""
        deciles_df = hint_shuffle_hash(self.target.read(DECILES_TABLE))
        averages_df = materialize(averages_df, "averages").join(
            deciles_df, ["facility_code", "date_flag"]
        )
        groups_df = broadcast_if_small(averages_df.select(*PEER_KEYS).distinct())
        if not (peer_groups := collect_small(groups_df, "peer groups")):
            return
        period_filter, flag_filter, decile_filter = (
            col(key).isin({group[key] for group in peer_groups}) for key in PEER_KEYS
        )
        peers_df = self._targets.read(period_filter & flag_filter & decile_filter).join(
            groups_df, list(PEER_KEYS), "left_semi"
        )
        peer_averages_df = peers_df.join(
            hint_shuffle_hash(averages_df.drop("decile_rank")),
            list(AVERAGE_KEYS),
            "left",
        ).select(
            *AVERAGE_KEYS,
            "decile_rank",
            expr("if(latest IS NULL, avg_actual, latest.avg_actual) AS avg_actual"),
            struct(*_TARGET_ROW_COLUMNS).alias("stored"),
        )
        peer_averages_df = materialize(peer_averages_df, "standings")
        updated_df = planning_snapshot(
            peer_averages_df, peer_benchmarks(peer_averages_df)
        )
        self._targets.upsert(
            updated_df.filter(struct(*_TARGET_ROW_COLUMNS) != col("stored")).select(
                *_TARGET_ROW_COLUMNS
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read the current targets. Before the first batch, every facility has rows without targets."""
        self._start()
        return self._targets.read()
