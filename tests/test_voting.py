"""Tests for exact score aggregation over a compact representation of the candidate items."""

from dataclasses import replace

from tastemill.operators.neighbourhoods import weighted_sum
from tests.support import create_df, sum_shuffle_metric, make_training_data


def test_excluding_rated_items_adds_no_shuffle_records(spark):
    data = make_training_data(
        spark,
        {f"u{user}": {f"i{user % 7}": 2, f"i{user % 5}": 4} for user in range(35)},
    )
    similarity_rows = [
        (1, f"i{a}", f"i{b}", 1 / (a + b)) for b in range(7) for a in range(b)
    ]
    similarities_df = create_df(
        spark, "appid bigint, a string, b string, score double", similarity_rows
    )
    unseen_df, unfiltered_df = (
        weighted_sum(data, similarities_df, unseen_only=unseen_only)
        for unseen_only in (True, False)
    )
    assert sum_shuffle_metric(unseen_df, "shuffleRecordsWritten") == sum_shuffle_metric(
        unfiltered_df, "shuffleRecordsWritten"
    )
    assert sorted(unseen_df.collect()) == sorted(
        weighted_sum(replace(data, seen=data.ratings), similarities_df).collect()
    )
