"""Broadcast and repartitioning decisions based on Spark's size estimates."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from gablemark.operators.lineage import scratch_table

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_CPU_HEAVY_TASK_BYTES = 256 * 1024

# Tables above this size have their rows counted before a broadcast, since they may be far larger
# once decompressed. The decompressed size may be up to this multiple of the broadcast threshold.
_ROW_COUNT_THRESHOLD_BYTES = 8 * 1024 * 1024
_MAX_EXPANSION_RATIO = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``, and unpacks modestly."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    size = estimate_size_bytes(df)
    threshold = conf.autoBroadcastJoinThreshold()
    if _ROW_COUNT_THRESHOLD_BYTES < size <= threshold:
        return (
            df.count() * df._jdf.schema().defaultSize()
            <= _MAX_EXPANSION_RATIO * threshold
        )
    return size <= threshold


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Return the DataFrame, materialised if needed for ``fits_broadcast`` to be reliable.

    Spark estimates an aggregate or a filter to be as large as its input. A DataFrame that appears
    too large to broadcast is therefore written out, unless it is already a plain file scan.
    """
    if fits_broadcast(df) or _get_optimized_plan(df).nodeName() == "LogicalRelation":
        return df
    return scratch_table(df)


def repartition_across_cores(df: DataFrame, spread_by: str) -> DataFrame:
    """Repartition a small input across the available cores before CPU-heavy per-row work.

    Spark assigns each task at least 4 MB of files, which can be a million well-compressed rows. An
    input that already has enough splits for half of the cores is not shuffled.
    """
    size = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = math.ceil(size / _MIN_SPLIT_BYTES)
    max_tasks = size // _CPU_HEAVY_TASK_BYTES
    n_partitions = min(cores, max_tasks)
    return (
        df.repartition(n_partitions, spread_by) if n_partitions > 2 * n_splits else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a stored table is the size of its files."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
