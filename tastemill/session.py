"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training jobs generate more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 6

T = TypeVar("T")


def build_session(
    name: str = "tastemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` add to or override them."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output is much larger than its input.

    Adaptive query execution sizes partitions by input bytes and would coalesce such a stage into too few tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return cores
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, in the caller's job group and context, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
