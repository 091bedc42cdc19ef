"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and catch-up jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writing a file per table partition has a fixed cost, so spread small shuffles over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Broadcast based on runtime size only. Estimates from compressed files can be 10x too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_MIN_LISTING_TASKS = 16
_MAX_CONCURRENT_STEPS = 4


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. The settings do not affect results.

    SQL settings from `options`, `spark-submit` or the cluster take precedence over the defaults.
    """
    builder = SparkSession.builder.appName("earnlens").config(
        map=_STARTUP_CONFIG | (options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Cap file listing parallelism; by default, Spark launches one task per directory.
    listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
    }
    for key, value in (_SQL_DEFAULTS | listing_config).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names; only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="earnlens-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/earnlens/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    # Without adaptive execution, joining a checkpoint to its source can make column references
    # ambiguous. Re-aliasing the columns with toDF makes them distinct.
    return df.checkpoint().toDF(*df.columns)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent `steps` concurrently and return their results in order.

    A single step rarely saturates the cluster. If a step fails, its exception is raised after
    all other steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def in_advance(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> Iterator[Iterator]:
    """Prefetch independent `steps` in background threads and yield an iterator of ordered results.

    A step's exception is raised when the iterator reaches its result. Exiting the context cancels
    pending steps and waits for running ones.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_STEPS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)
