"""Spark session setup and the configuration that the jobs rely on."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance defaults. They never affect results or override values set by the user.
JOB_SETTINGS = {
    # A single delivery or site can account for a large share of all rows. By default, Spark does
    # not split a skewed join partition if that would require an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition is small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Preserve dynamic partition pruning when AQE re-plans a join at runtime.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    # The JVM does not JIT-compile larger methods, and interpreting them is about five times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Additional defaults for jobs on the soil tables, whose rows are about 50 times larger in memory
# than on disk. Spark sizes tasks by bytes on disk, so by default a task can get up to 20M rows.
TABLE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Let each task write its season partitions concurrently, so it does not need to sort first.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
    # Listing a directory is much cheaper than launching a task to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # A single load generates more classes than the default codegen cache holds, so every streaming
    # micro-batch would recompile all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("loamline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, JOB_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their names."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    return unset_names


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like ``apply_default_settings``, but only for the duration of a ``with`` block."""
    applied_names = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied_names:
            spark.conf.unset(name)


@contextmanager
def fixed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting for the duration of a ``with`` block, then restore its previous value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on the same machine as the driver."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")
