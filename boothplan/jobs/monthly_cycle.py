"""The monthly job: merge the uploaded results, rebuild the targets and report which ones changed."""

from pyspark.sql import DataFrame

from boothplan.concurrency import run_concurrently
from boothplan.errors import InvalidInputError
from boothplan.models.benchmarks import AVERAGE_KEYS
from boothplan.models.chain import ModelChain
from boothplan.models.targets import TARGET_COLUMNS
from boothplan.operators.compare import join_sides_by_key
from boothplan.sources import files
from boothplan.sources.store import Store
from boothplan.sources.stored_results import StoredResults
from boothplan.sources.versions import VersionedTable

SNAPSHOT_TABLE = "planning_snapshot"


def changed_targets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose standard or challenge target differs between two snapshots, with old and new values."""
    metrics = ("avg_actual", *TARGET_COLUMNS)
    joined = join_sides_by_key(
        old_df.select(*AVERAGE_KEYS, *metrics),
        new_df.select(*AVERAGE_KEYS, *metrics),
        AVERAGE_KEYS,
        "full",
    )
    return joined.filter(
        " OR ".join(f"NOT left.{name} <=> right.{name}" for name in TARGET_COLUMNS)
    ).selectExpr(
        *AVERAGE_KEYS,
        *(f"left.{name} AS old_{name}" for name in metrics),
        *(f"right.{name} AS new_{name}" for name in metrics),
    )


def run_monthly_cycle(source: Store, target: Store) -> DataFrame:
    """Merge the source's result sheets into the target's results, replace its snapshot and return the changes.

    The first run initializes both tables from the source's results; ``target`` must be a different directory. The
    merge completes before the rebuild starts, so a failed rebuild leaves the new results and the old snapshot in
    place and is safe to retry.
    """
    if files.is_same_path(source.spark, source.root, target.root):
        raise InvalidInputError(
            "The monthly cycle needs a target folder other than its source."
        )
    chain = ModelChain(source.spark, source.root)
    results = StoredResults(target)
    snapshots = VersionedTable(target, SNAPSHOT_TABLE)

    def merge_results() -> None:
        results.create_if_missing(source)
        results.merge(source.read("result_sheets"))

    def get_or_create_snapshot() -> DataFrame:
        return (
            snapshots.write(chain.snapshot)
            if snapshots.version() is None
            else snapshots.read()
        )

    _, old_snapshot = run_concurrently(
        source.spark, merge_results, get_or_create_snapshot
    )
    return changed_targets(
        old_snapshot, snapshots.write(chain.with_results(results.read()).snapshot)
    )
