"""Spark session setup and tuning for the jobs."""

import math
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Lock

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 500_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The data is skewed: one facility name, sheet or office can account for a third of a table. Let AQE
    # split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Choose broadcast joins from runtime statistics only, never from size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Unpivoting greatly expands sheets and packed rows, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods above this size, which wide sheets would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One run of the model chain generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the tables and never expires, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session: the number of active :func:`shuffles_released` contexts, and the original config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Master, memory, ``spark.sql.shuffle.partitions`` and ``spark.checkpoint.dir`` are left to the cluster config.
    A local session defaults to one shuffle partition per core.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("boothplan")
        .config(map=merged_settings)
        .getOrCreate()
    )
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(SHUFFLE_PARTITIONS):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Choose a task count for narrow rows that caps rows per task and uses all cores unless tasks would be tiny."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    # Use at least two: with a single partition Spark drops the partitioning key and would reshuffle for a join.
    return max(2, usable_cores, math.ceil(row_count / _MAX_TASK_ROWS))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd if unset: repetitive names and keys take twice the space in Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of at a later garbage collection.

    Intended for jobs that materialize each step, whose shuffle files would otherwise accumulate on executor disks.
    Contexts may overlap across threads; the last one to exit restores the session's original setting.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def release_driver_memory(spark: SparkSession) -> None:
    """Return the driver's freed off-heap memory to the operating system.

    Allocators retain freed memory in arenas, one per few threads. Over thousands of jobs each arena stays at its peak
    size, and together they exceed the driver's memory limit. JVMs that cannot trim the native heap are left unchanged.
    """
    pa.default_memory_pool().release_unused()
    jvm = spark._jvm
    with suppress(Py4JError):
        invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # Use reflection: the implementing class is JVM-internal, so Py4J cannot call its methods by name.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getDeclaredMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a copy of its session with ``settings`` applied, leaving concurrent jobs unaffected."""
    spark = df.sparkSession
    view_name = f"boothplan_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        # A builder may leave application-level configs in a running session. These cannot be set per session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' ``PYTHONPATH``, in case it was not installed or shipped."""
    worker_env = spark.sparkContext.environment
    paths = [
        *worker_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
