"""Tests that matching user profiles to items keeps shuffle volume low."""

from tastemill.operators import content
from tastemill.sources.scratch import materialize
from tests.support import create_df, session_settings, sum_shuffle_metric


def test_subsets_are_shuffled_once_regardless_of_item_type_count(spark):
    candidates_df = spark.range(5).selectExpr(
        "1L appid", "0L slot", "string(id) iid", "array('a', 'b', 'c', 'd') itypes"
    )
    model = create_df(
        spark,
        "appid bigint, uid string, itype string, weight double",
        [(1, "me", t, 0.25) for t in "abcd"],
    )
    requests_df = spark.range(200).selectExpr(
        "1L appid", "'me' uid", "id ask", "0L slot", "3 n", "array() wanted"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = content.matching_subsets(
            materialize(requests_df),
            content._group_by_type_set(candidates_df, 3),
            model,
            depth=3,
            levels=4,
        )
        assert sum_shuffle_metric(matched_df, "shuffleRecordsWritten") < 200 * 20
        assert len(matched_df.collect()) == 200 * 15
