"""Heuristics for choosing between equivalent query plans by input size. None affects results."""

import math

from pyspark.sql import Column, DataFrame

# Below MIN_BYTES_PER_TASK, a task is not worth its startup overhead. At ROW_GROUP_BYTES and above,
# a file has enough row groups to keep a core busy.
MIN_BYTES_PER_TASK = 128 * 2**10
ROW_GROUP_BYTES = 8 * 2**20

MAX_ROWS_PER_TASK = 1_000_000

# Corresponds to over 500,000 master rows, which take about 100 MB in a hash table.
STORED_BYTES_PER_PARTITION = 4 * 2**20

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Mirrors the value set by ``scale_shuffle_partitions`` to distinguish it from a user override.
_MANAGED_INITIAL_PARTITIONS_CONF = "spark.loamline.initialPartitionNum"


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from its file listing. Unknown sizes count as very large."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(i).computeStats().sizeInBytes()) for i in range(scans.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether all that ``frame`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    Any one task can take that much, so neither a hot key in it nor another scan of it matters.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a scan by ``keys`` if it has too few row groups to use all cores.

    Intended for modest inputs ahead of expensive per-row work. Large inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    n_tasks = min(n_cores, input_bytes // MIN_BYTES_PER_TASK)
    if n_tasks < 2 or input_bytes >= n_cores * ROW_GROUP_BYTES:
        return df
    return df.repartition(n_tasks, *keys)


def estimate_task_count(df: DataFrame, n_rows: int, min_rows_per_task: int) -> int:
    """Return a task count that fits ``n_rows`` in memory and uses all cores, given enough rows."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    useful_parallelism = min(n_cores, n_rows // min_rows_per_task)
    return max(useful_parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def scale_shuffle_partitions(df: DataFrame) -> None:
    """Scale the session's initial shuffle partition count to the largest stored table seen so far.

    Adaptive query execution coalesces small partitions but does not split those of an aggregation,
    so with a fixed count each task would grow with the input.
    """
    conf = df.sparkSession.conf
    current_partitions = conf.get(_INITIAL_PARTITIONS_CONF, None)
    if current_partitions not in (
        None,
        conf.get(_MANAGED_INITIAL_PARTITIONS_CONF, None),
    ):
        return
    default_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(
        estimate_input_bytes(df) / STORED_BYTES_PER_PARTITION
    )
    if current_partitions or required_partitions > default_partitions:
        for conf_key in (_INITIAL_PARTITIONS_CONF, _MANAGED_INITIAL_PARTITIONS_CONF):
            conf.set(
                conf_key,
                max(
                    required_partitions,
                    default_partitions,
                    int(current_partitions or 0),
                ),
            )
