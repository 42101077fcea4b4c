"""Tests that peer grouping is used only when it reduces computation."""

from tastemill.operators import pairs, partners
from tastemill.sources.scratch import materialize


def test_single_hot_item_per_app_skips_peer_grouping_at_min_overlap_two(spark):
    ratings = materialize(
        spark.range(8000).selectExpr(
            "id % 2 AS appid", "string(id) uid", "'hit' iid", "3 rating"
        )
    )
    co_ratings = pairs.CoRatings(ratings, pairs.USERS)
    assert [
        partners._should_group_peers(co_ratings, min_overlap) for min_overlap in (1, 2)
    ] == [True, False]
