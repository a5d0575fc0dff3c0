"""Spark session setup, shared scratch storage and concurrent job submission."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}


def get_session(app_name: str = "gablemark") -> SparkSession:
    """Return the active session, or create one with the Spark UI disabled.

    DataFrame debugging is disabled because capturing Python call sites costs several JVM calls per
    column, and these jobs create thousands of columns. Python workers use Unix domain sockets so
    that short tasks don't stall on TCP delayed ACKs.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", os.name == "posix")
        .getOrCreate()
    )


def get_large_row_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with small batch sizes, for tables with multi-megabyte rows.

    With the defaults, Spark would read, cache and send all of a task's rows to Python at once.
    """
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    for key, value in (
        _SMALL_BATCH_CONF | {partitions_key: spark.conf.get(partitions_key)}
    ).items():
        session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder: on a cluster, other
    executors could not read it and it would be lost with its machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="gablemark-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage, without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package is installed on the executors or passed with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _is_local(spark) and package_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
