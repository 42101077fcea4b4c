"""Tests that top-k neighbours are selected in the tasks that generate the pairs, without shuffling the pairs."""

import random
from dataclasses import replace

import pytest

from tastemill.functions.measures import MEASURES
from tastemill.operators import neighbourhoods, pair_tiles, pairs, partners
from tastemill.sources.scratch import materialize
from tests.support import collect_by_key, sum_shuffle_metric, make_training_data


@pytest.fixture(scope="module")
def ratings(spark):
    rng = random.Random(1)
    matrix = {
        f"u{u}": {f"i{rng.randrange(1 + 15 * i)}": rng.randint(1, 5) for i in range(12)}
        for u in range(150)
    }
    return materialize(make_training_data(spark, matrix).ratings)


@pytest.fixture(autouse=True)
def many_blocks(monkeypatch):
    monkeypatch.setattr(pair_tiles, "MAX_BLOCK_ENTRIES", 300)


def assert_same_lists(actual, expected):
    assert actual.dtypes == expected.dtypes
    actual = materialize(actual)
    expected = materialize(expected)
    assert collect_by_key(actual, "a", "rank", "b") == collect_by_key(
        expected, "a", "rank", "b"
    )
    assert collect_by_key(actual, "a", "b", "score") == pytest.approx(
        collect_by_key(expected, "a", "b", "score"), abs=1e-12
    )


def test_item_neighbours_do_not_shuffle_pairs(ratings):
    assert (
        sum_shuffle_metric(
            neighbourhoods.find_item_neighbours(ratings, k=20), "shuffleRecordsWritten"
        )
        < 2000
    )


@pytest.mark.parametrize(
    "name", [name for name, measure in MEASURES.items() if measure.on_arrays]
)
def test_top_k_item_neighbours_match_all_pairs_ranking(ratings, name):
    measures = MEASURES[name], replace(MEASURES[name], on_arrays=None)
    assert_same_lists(
        *(
            neighbourhoods.find_item_neighbours(ratings, measure, 7, True)
            for measure in measures
        )
    )


def test_top_k_lists_are_merged_across_bands(ratings, monkeypatch):
    single_band_neighbours = neighbourhoods.find_item_neighbours(ratings, k=7)
    monkeypatch.setattr("tastemill.operators.shortlists.BAND_BLOCKS", 2)
    assert_same_lists(
        neighbourhoods.find_item_neighbours(ratings, k=7), single_band_neighbours
    )


def test_user_neighbours_do_not_shuffle_pairs(ratings):
    assert (
        sum_shuffle_metric(
            neighbourhoods.find_user_neighbours(ratings, MEASURES["jaccard"]),
            "shuffleRecordsWritten",
        )
        < 2000
    )


@pytest.mark.parametrize(
    "name, threshold, rate", [("jaccard", 0.2, 1.0), ("pearson", None, 0.3)]
)
def test_top_k_user_neighbours_match_all_pairs_ranking(
    ratings, monkeypatch, name, threshold, rate
):
    monkeypatch.setattr(pairs, "LANE_SIZE", 20)
    measures = MEASURES[name], replace(MEASURES[name], on_arrays=None)
    assert_same_lists(
        *(
            neighbourhoods.find_user_neighbours(ratings, measure, 5, threshold, 2, rate)
            for measure in measures
        )
    )


def test_peer_grouping_is_skipped_when_most_users_are_distinct(ratings, monkeypatch):
    monkeypatch.setattr(pairs, "LANE_SIZE", 6)
    monkeypatch.setattr(partners, "GIANT_VIA", 20)
    monkeypatch.setattr(partners, "PAIRS_PER_RATING", 1)
    assert not partners._should_group_peers(pairs.CoRatings(ratings, pairs.USERS), 2)


def test_only_sampled_users_are_replicated_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(pair_tiles, "MAX_BLOCK_ENTRIES", 5000)
    columns = (
        "1L appid",
        "string(id div 5) uid",
        "string(xxhash64(id % 20000)) iid",
        "1 + id % 5 rating",
    )
    ratings = materialize(spark.range(40_000, numPartitions=1).selectExpr(*columns))
    sampled, unsampled = (
        neighbourhoods.find_user_neighbours(ratings, sampling_rate=rate)
        for rate in (0.2, 1.0)
    )
    assert (
        sum_shuffle_metric(sampled, "dataSize")
        < sum_shuffle_metric(unsampled, "dataSize") / 2
    )
