"""Tests that pair sums are aggregated within tiles, without shuffling the pairs."""

import random

import pytest

from tastemill.functions.measures import MEASURES
from tastemill.operators import pairs
from tastemill.sources.scratch import materialize
from tests.support import session_settings, sum_shuffle_metric, make_training_data


@pytest.mark.parametrize("measure", ["pearson", "log_likelihood"])
def test_similarities_shuffle_ratings_instead_of_pairs(spark, measure):
    ratings = spark.range(1000).selectExpr(
        "1L appid", "string(id div 5) uid", "string(id % 5) iid", "id % 5 rating"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pair_count_df = pairs.similarities(
            materialize(ratings), pairs.USERS, MEASURES[measure], 2
        ).selectExpr("count(score)")
        assert sum_shuffle_metric(pair_count_df, "shuffleRecordsWritten") < 2000
        assert pair_count_df.collect()[0][0] == 200 * 199 // 2


@pytest.mark.parametrize(
    "method", ["all_sums", "sums_beyond_busiest", "sums_beyond_busy"]
)
def test_tiled_sums_match_join_based_sums(spark, monkeypatch, method):
    rng = random.Random(1)
    matrix = {
        f"u{u}": {f"i{rng.randrange(1 + 6 * i)}": rng.randint(1, 5) for i in range(5)}
        for u in range(30)
    }
    monkeypatch.setattr(pairs, "LANE_SIZE", 6)
    monkeypatch.setattr("tastemill.operators.pair_tiles.MAX_BLOCK_ENTRIES", 40)
    compute_sums = getattr(
        pairs.CoRatings(make_training_data(spark, matrix).ratings, pairs.USERS), method
    )
    tiled = compute_sums()
    monkeypatch.setattr("tastemill.operators.pair_tiles.MAX_LEVELS", 1)
    joined = compute_sums()
    assert tiled.dtypes == joined.dtypes
    assert sorted(tiled.collect()) == sorted(joined.collect())
