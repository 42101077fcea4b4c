"""Storage for intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.session import is_local
from tastemill.sources.folders import make_unique_path, remove_own_folder

MAX_BROADCAST_ROWS = 10_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_staging_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting; on a cluster a temporary folder would be private
    to one machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tastemill-"))
    return sc.getCheckpointDir()


@cache
def _make_staging_path(parent: str) -> str:
    return make_unique_path(parent, "staging-")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This avoids recomputation on reuse and gives downstream plans accurate size statistics. Spark
    broadcasts the result only if it is below the session's broadcast threshold, and otherwise uses
    a shuffle join, where adaptive query execution can split skewed partitions.
    """
    spark = df.sparkSession
    path = make_unique_path(
        _scoped_staging_folder.get() or _make_staging_path(get_shared_folder(spark)),
        "rows-",
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a typically small summary, such as one row per app, for use in downstream joins.

    The result is broadcast if it has at most `MAX_BROADCAST_ROWS` rows, and written out with `materialize` otherwise.
    """
    first_rows = summary.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(first_rows) > MAX_BROADCAST_ROWS:
        return materialize(summary)
    return F.broadcast(summary.sparkSession.createDataFrame(first_rows))


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative plan with a reliable checkpoint in the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Free the disk space used within the context. Use `checkpoint` for any result that is needed afterwards.

    Data materialized in the context is deleted on exit. While the context is active, each query's shuffle files are
    deleted as soon as the query finishes, rather than when the JVM garbage-collects its plan.
    """
    folder = make_unique_path(
        _make_staging_path(get_shared_folder(spark)), "short-lived-"
    )
    with ExitStack() as stack:
        stack.callback(remove_own_folder, spark, folder)
        stack.callback(_scoped_staging_folder.reset, _scoped_staging_folder.set(folder))
        if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false":
            if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
                stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_KEY)
            else:
                stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_KEY, "false")
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        yield


def clear_staged(spark: SparkSession) -> None:
    """Delete the files that `materialize` wrote in this process. Call only once no result in use depends on them."""
    remove_own_folder(spark, _make_staging_path(get_shared_folder(spark)))
    _make_staging_path.cache_clear()
