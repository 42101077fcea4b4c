"""Compute each user's candidate pool size without enumerating the candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ratings import filter_actions
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# Sketches have 2 ** 11 registers: at most 2 KB each, with a standard error of 2.3%.
SKETCH_BITS = 11

MAX_BROADCAST_SKETCHES = 10_000


def estimate_two_hop_pool_sizes(
    ratings: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count each user's ``own_items`` and estimate ``pool_size``, the distinct items rated by users with an item in common.

    A single popular item expands most pools to nearly the whole catalog, so the pools aren't enumerated. Instead,
    bounded-size HyperLogLog sketches are built per user, merged per item, and merged again per user.
    """
    user_items = ratings.select("appid", "uid", "iid")
    # Hash the ids first because sketches ignore the empty string, which is a valid id.
    sketch_agg = F.hll_sketch_agg(F.xxhash64("iid"), sketch_bits).alias("sketch")
    row_count = F.expr("count(*) AS uses")
    user_sketches = user_items.groupBy("uid", "appid").agg(sketch_agg, row_count)
    with_user_sketches = _with_sketches(user_items, user_sketches, "uid", "iid")
    item_sketches = with_user_sketches.groupBy("iid", "appid").agg(
        F.expr("hll_union_agg(sketch) AS sketch"), row_count
    )
    pool_sizes = (
        _with_sketches(user_items, item_sketches, "iid", "uid")
        .groupBy("uid", "appid")
        .agg(
            F.expr("count(*) AS own_items"),
            F.expr(
                "greatest(hll_sketch_estimate(hll_union_agg(sketch)), count(*)) AS pool_size"
            ),
        )
    )
    return pool_sizes.select("appid", "uid", "own_items", "pool_size")


def _with_sketches(
    user_items: DataFrame, sketches: DataFrame, join_col: str, partition_col: str
) -> DataFrame:
    """Join each row to its ``sketch`` on ``join_col``, and rebalance the rows by ``partition_col``.

    The most frequently used sketches are also the largest, so they are broadcast instead of shuffled.
    """
    join_key = ["appid", join_col]
    sketches = materialize(sketches)
    most_used = sketches.orderBy(F.desc("uses"), *join_key).limit(
        MAX_BROADCAST_SKETCHES
    )
    hot_sketches = F.broadcast(
        materialize(most_used.selectExpr(*join_key, "sketch AS shared"))
    )
    cold_sketches = sketches.join(hot_sketches, join_key, "left_anti").drop("uses")
    joined = (
        user_items.join(cold_sketches, join_key, "left")
        .hint("rebalance", partition_col, "appid")
        .join(hot_sketches, join_key, "left")
    )
    return joined.withColumn("sketch", F.coalesce("sketch", "shared"))


def count_unseen_candidates(
    users: DataFrame, eligible: DataFrame, seen: DataFrame
) -> DataFrame:
    """For each user, count the app's ``eligible`` items, those already ``seen``, and the remaining ``candidates``."""
    eligible_counts = eligible.groupBy("appid").agg(F.expr("count(*) AS eligible"))
    seen_counts = (
        filter_actions(seen, eligible)
        .groupBy("appid", "uid")
        .agg(F.expr("count(*) AS seen"))
    )
    eligible_per_user = join_summary(
        users.select("appid", "uid"), eligible_counts, ["appid"], "left"
    )
    user_counts = eligible_per_user.join(seen_counts, ["appid", "uid"], "left")
    return user_counts.fillna({"eligible": 0, "seen": 0}).withColumn(
        "candidates", F.expr("eligible - seen")
    )
