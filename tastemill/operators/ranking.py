"""Rank rows within groups without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize_summary, materialize

Keys = Sequence[Column | str]


def top_n(
    rows: DataFrame, keys: Keys, order_by: Keys, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    With a constant limit, Spark keeps only ``n`` rows per group in each input partition,
    so hot groups are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")


def top_n_by_score(
    scores: DataFrame, keys: Keys, n: int, item_col: str = "iid"
) -> DataFrame:
    """Return the ``n`` highest scores per group, ranked from 1, breaking ties by ascending ``item_col``."""
    spark = scores.sparkSession
    order_by = [F.desc("score"), item_col]
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark doesn't push down a window group limit this large, so take the top n per salt bucket first.
        salt = F.pmod(F.xxhash64(item_col), F.lit(get_partition_count(spark)))
        scores = top_n(scores, [*keys, salt], order_by, n)
    return top_n(scores, keys, order_by, n)


def latest_per_key(rows: DataFrame, keys: Keys, sequence: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by the ``sequence`` columns. Nulls are treated as oldest."""
    return top_n(rows, keys, [F.desc(name) for name in sequence], 1, "_recency").drop(
        "_recency"
    )


def with_position(rows: DataFrame, group_col: str, order_by: Keys) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group size as ``total``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the per-partition counts
    go through a window function. ``order_by`` must uniquely order the rows of each group.
    """
    sorted_rows = rows.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    return with_position_presorted(
        sorted_rows.withColumn("run", F.spark_partition_id()), group_col
    )


def with_position_presorted(rows: DataFrame, group_col: str) -> DataFrame:
    """Like `with_position`, for presorted rows: ordered by ``run``, with each run contiguous within one partition."""
    # Materialize the row ids because they are read twice and are nondeterministic.
    numbered = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    run_stats = numbered.groupBy(group_col, "run").agg(
        F.expr("count(*) AS size"), F.expr("max(_row) AS last_row")
    )
    offsets = run_stats.selectExpr(
        group_col,
        "run",
        f"sum(size) OVER (PARTITION BY {group_col} ORDER BY run) - last_row AS _shift",
        f"sum(size) OVER (PARTITION BY {group_col}) AS total",
    )
    with_offsets = numbered.join(materialize_summary(offsets), [group_col, "run"])
    return with_offsets.withColumn("position", F.expr("_row + _shift")).drop(
        "run", "_row", "_shift"
    )
