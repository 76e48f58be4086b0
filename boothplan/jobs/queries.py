"""Batch entry points that run on a directory of raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from boothplan.jobs.build import build_models, compute_control_totals
from boothplan.jobs.monthly_cycle import run_monthly_cycle
from boothplan.sources.store import Store


def build_all_layers(
    spark: SparkSession, source: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Build and write all twelve models, and return control totals from the stored tables."""
    return compute_control_totals(
        build_models(
            Store(spark, source),
            Store.for_output(spark, target, "layers"),
            resume=resume,
        )
    )


def upload_to_targets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the monthly cycle on the uploaded sheets and return the targets that changed."""
    return run_monthly_cycle(
        Store(spark, source), Store.for_output(spark, target, "monthly-cycle")
    )
