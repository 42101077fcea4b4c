"""Data skew utilities that keep a hot key from overloading a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize_summary

# Maximum number of rows that one input row is exploded into within a task.
RUN_LENGTH = 10_000

# Keys with more rows than this are treated as hot and are not shuffled to a single task.
HOT_KEY_ROWS = 50_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to detail rows whose join keys may be skewed.

    Spark broadcasts the aggregate if it is small enough. Otherwise adaptive query execution splits skewed partitions,
    but only if both inputs come directly from a shuffle, which an aggregate on the join keys doesn't.
    Coalescing discards the aggregate's output partitioning, which forces another shuffle in that case.
    """
    return df.join(
        summary.coalesce(max(get_partition_count(df.sparkSession), 2)), list(keys), how
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return keys with over ``threshold`` rows and their ``count``, or None if empty. Only a small result is broadcast."""
    hot_keys = materialize_summary(
        df.groupBy(*keys).count().filter(f"count > {threshold:d}")
    )
    return None if hot_keys.isEmpty() else hot_keys


def skew_aware_semi_join(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi-join ``df`` to ``lookup`` without shuffling rows with hot keys. Scans ``df`` several times."""
    lookup = lookup.select(keys)
    hot_keys = find_hot_keys(df, keys, HOT_KEY_ROWS)
    if hot_keys is None:
        return df.join(lookup, keys, "left_semi").select(df.columns)
    hot_rows = df.join(
        materialize_summary(lookup.join(hot_keys, keys, "left_semi").distinct()),
        keys,
        "left_semi",
    )
    return (
        df.join(hot_keys, keys, "left_anti")
        .join(lookup, keys, "left_semi")
        .union(hot_rows)
        .select(df.columns)
    )


def explode_range(df: DataFrame, limit_column: str, output_column: str) -> DataFrame:
    """Repeat each row with ``output_column`` ranging from 1 to the value of ``limit_column``, which must be at least 1.

    The range is repartitioned in bounded chunks, so even a limit in the billions is spread across the cluster.
    """
    chunks = df.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {limit_column}, {RUN_LENGTH}))")
    )
    partitioned = chunks.repartition(
        get_partition_count(df.sparkSession), *chunks.columns
    )
    range_expr = F.expr(
        f"explode(sequence(_first, least(_first + {RUN_LENGTH - 1}, {limit_column})))"
    )
    return partitioned.withColumn(output_column, range_expr).drop("_first")


def with_block_counts(
    sizes: DataFrame, min_block_size: int, max_block_size: int
) -> DataFrame:
    """Materialize ``sizes`` and add the number of ``blocks`` to split each ``size`` into, within the block size bounds.

    Each additional block needs its own copy of the shared data, so the overall target is one block per core,
    regardless of the number of shuffle partitions.
    """
    sizes = materialize_summary(sizes)
    total = sum(size for size, in sizes.select("size").collect())
    per_core = total // sizes.sparkSession.sparkContext.defaultParallelism + 1
    return sizes.withColumn(
        "blocks",
        F.expr(
            f"int(ceil(size / {min(max(per_core, min_block_size), max_block_size):d}))"
        ),
    )


def group_round_robin(
    df: DataFrame, keys: Sequence[str], index_expr: str
) -> GroupedData:
    """Group by ``keys``, assigning each app's groups to partitions round-robin by the SQL expression ``index_expr``.

    With a few large groups, hash partitioning would give some tasks several groups and leave others idle.
    """
    num_partitions = get_partition_count(df.sparkSession)
    assigned = df.withColumn(
        "_task",
        F.expr(f"int(pmod(bigint(hash(appid)) + {index_expr}, {num_partitions}))"),
    )
    # Generate new column expression IDs so that two DataFrames derived from the same table can be cogrouped.
    return (
        assigned.toDF(*assigned.columns)
        .repartitionById(num_partitions, "_task")
        .groupBy("_task", *keys)
    )
