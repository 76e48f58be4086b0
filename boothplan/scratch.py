"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from boothplan.session import get_parquet_codec, shuffles_released

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boothplan-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/boothplan/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    Unlike caching, this truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it
    allows column pruning and gives the optimizer the actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with shuffles_released(spark):
        df.write.parquet(path, compression=get_parquet_codec(spark))
    return spark.read.schema(df.schema).parquet(path)
