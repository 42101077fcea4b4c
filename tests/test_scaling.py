"""Tests that query plans meet the operators' guarantees for hot keys and data skew."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.defaults import AS_OF
from tastemill.functions import measures
from tastemill.functions.catalog import Freshness
from tastemill.operators import arrays, content, neighbourhoods, overlaps, pairs
from tastemill.operators.ranking import top_n_by_score, with_position
from tastemill.operators.ratings import TrainingData, build_app_ratings
from tastemill.operators.skew import explode_range, join_summary
from tastemill.sources.appdata import AppData
from tastemill.sources.scratch import materialize
from tests.support import collect_by_key, create_df, session_settings


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df):
    return list(
        collect_by_key(
            df.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
        ).values()
    )


def test_join_summary_enables_skew_join_for_hot_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 1) AS key", "xxhash64(id) AS payload"
    )
    with session_settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            join_summary(df, df.groupBy("key").count(), ["key"])
        )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    scores = spark.range(1000).selectExpr(
        "id % 2 AS uid", "id AS iid", "double(id) AS score"
    )
    plan_lines = get_executed_plan(top_n_by_score(scores, ["uid"], 3)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_with_position_matches_row_number_across_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id % 40) AS grp", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_position(df, "grp", [F.desc("id")])
    window_exprs = (
        "row_number() OVER (PARTITION BY grp ORDER BY id DESC)",
        "count(*) OVER (PARTITION BY grp)",
    )
    expected = df.selectExpr("*", *window_exprs)
    assert sorted(ranked.select("grp", "id", "position", "total").collect()) == sorted(
        expected.collect()
    )
    assert len(count_rows_per_partition(ranked.filter("grp = 0"))) > 1


def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded = explode_range(
        spark.range(1).withColumn("size", F.lit(1_000_001)), "size", "number"
    )
    assert tuple(exploded.selectExpr("count(*)", "sum(number)").first()) == (
        1_000_001,
        1_000_001 * 500_001,
    )
    assert max(count_rows_per_partition(exploded)) < 300_000


def test_hot_user_self_join_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "LANE_SIZE", 10)
    entries = create_df(
        spark,
        "appid bigint, via string, entity int",
        [(1, "crawler", item) for item in range(600)],
    )
    left, right = (entries.withColumnRenamed("entity", col_name) for col_name in "ab")
    joined = pairs.join_on_via(left, right, pairs.find_hot_vias(entries))
    partition_sizes = count_rows_per_partition(joined)
    assert (
        sum(partition_sizes) == 600**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("hits", [1, 100])
def test_user_pair_generation_skips_hot_items(spark, hits):
    """Pairing a hot item's 200,000 raters would produce 20 billion rows.

    Each user also shares a second item with exactly one other user.
    """
    iid_expr = (
        f"explode(array(concat('hit', id div 2 % {hits}), string(id div 2))) AS iid"
    )
    ratings = spark.range(200_000).selectExpr(
        "1L AS appid", "string(id) AS uid", iid_expr, "3 AS rating"
    )
    pair_sums = pairs.CoRatings(ratings, pairs.USERS).sums_beyond_busiest()
    for user_pairs in (
        pair_sums,
        overlaps.find_overlapping_pairs(ratings, pairs.USERS, 0.25),
    ):
        assert collect_by_key(user_pairs.groupBy("n").count(), "n", "count") == {
            2: 100_000
        }


def test_item_neighbours_avoid_pair_explosion_for_hot_user(spark):
    """Pairing the crawler's 100,000 items would produce 5 billion rows.

    Each item also shares a second rater with exactly one other item.
    """
    uid_expr = "explode(array('crawler', string(id div 2))) AS uid"
    ratings = materialize(
        spark.range(100_000).selectExpr(
            "1L AS appid", uid_expr, "lpad(id, 5, '0') AS iid", "3 AS rating"
        )
    )
    neighbours = neighbourhoods.find_item_neighbours(ratings, measures.JACCARD, k=2)
    expected_condition = "IF(rank = 1, int(b) = (int(a) ^ 1) AND score = 1, int(b) = IF(int(a) < 2, 2, 0) AND score = 1 / 3)"
    assert collect_by_key(
        neighbours.groupBy(F.expr(expected_condition).alias("right")).count(),
        "right",
        "count",
    ) == {True: 200_000}


def test_similar_items_with_freshness_avoid_pair_explosion_for_hot_user(spark):
    """The crawler's 60,000 items would produce 1.8 billion pairs. Items with higher IDs are newer."""
    base_items = spark.range(60_000).selectExpr(
        "1L AS appid", "lpad(id, 5, '0') AS iid", "timestamp_seconds(id) AS starttime"
    )
    items = base_items.selectExpr(
        "*", "timestamp(NULL) AS endtime", "false AS inactive"
    )
    ratings = materialize(
        base_items.selectExpr("appid", "'crawler' AS uid", "iid", "3 AS rating")
    )
    data = TrainingData(ratings, items, ratings, AS_OF, freshness=Freshness(1, 10**8))
    recommendation_counts = (
        neighbourhoods.similar_items(data, measures.JACCARD, n=1)
        .groupBy("simiid")
        .count()
    )
    assert collect_by_key(recommendation_counts, "simiid", "count") == {
        "59999": 59_999,
        "59998": 1,
    }


def test_user_neighbours_avoid_pair_explosion_for_two_hot_items(spark):
    """The hot items' 60,000 raters would produce 1.8 billion pairs.

    Each user also shares a third item with exactly one other user.
    """
    iid_expr = "explode(array('hit', 'other hit', string(id div 2))) AS iid"
    ratings = materialize(
        spark.range(60_000).selectExpr(
            "1L AS appid", "lpad(id, 5, '0') AS uid", iid_expr, "3 AS rating"
        )
    )
    neighbours = neighbourhoods.find_user_neighbours(ratings, measures.JACCARD, k=2)
    expected_condition = "IF(rank = 1, int(b) = (int(a) ^ 1) AND score = 1, int(b) = IF(int(a) < 2, 2, 0) AND score = 0.5)"
    assert collect_by_key(
        neighbours.groupBy(F.expr(expected_condition).alias("right")).count(),
        "right",
        "count",
    ) == {True: 120_000}


def test_user_profile_matches_only_its_type_subsets_despite_hot_type(spark):
    candidates = spark.range(5000).selectExpr(
        "1L appid", "0L slot", "string(id) iid", "array('common', string(id)) itypes"
    )
    type_weights = [(1, "me", itype, 0.25) for itype in ("common", "1", "2", "unknown")]
    model = create_df(
        spark, "appid bigint, uid string, itype string, weight double", type_weights
    )
    requests = model.limit(1).selectExpr(
        "appid", "uid", "uid AS ask", "0L AS slot", "3 AS n", "array() AS wanted"
    )
    matched = content.matching_subsets(
        requests, content._group_by_type_set(candidates, 3), model, depth=3, levels=2
    )
    assert sorted(row.subset for row in matched.collect()) == [
        "1:1",
        "1:16:common",
        "1:2",
        "1:26:common",
        "6:common",
    ]


def test_ratings_plan_prunes_unused_columns(spark, sample_dir):
    data = AppData(spark, sample_dir)
    plan = get_executed_plan(build_app_ratings(data.users, data.items, data.actions))
    assert not any(
        unexpected in plan
        for unexpected in ("attributes", "latlng", "price", "SortAggregate")
    )


def test_top_n_per_row_matches_full_sort():
    rng = np.random.default_rng(0)
    for scale in (1e-9, 1.0, 1e15):
        row_ids = np.sort(rng.integers(0, 10**6, 30).repeat(rng.integers(1, 20, 30)))
        scores = rng.integers(-3, 4, len(row_ids)) * rng.choice(
            [scale, 1.0], len(row_ids)
        )
        sorted_indices = sorted(
            range(len(row_ids)),
            key=lambda index: (row_ids[index], -scores[index], index),
        )
        expected = [
            index
            for _, group in groupby(sorted_indices, key=row_ids.__getitem__)
            for index in list(group)[:4]
        ]
        assert list(arrays.top_n_per_row(row_ids, scores, 4)) == expected
