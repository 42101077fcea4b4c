"""Worked examples for ratings, similarities and neighbourhood recommenders."""

from dataclasses import replace

import pytest
from pytest import approx
from tastemill.functions import measures
from tastemill.functions.numeric import uniform
from tastemill.operators import neighbourhoods, pairs, ratings
from tastemill.plans import neighbourhoods as jobs
from tastemill.plans import similarity, similarity_sql
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    from_epoch_millis,
    run_sql,
    make_training_data,
    write_tables,
)

# Two rating matrices, keyed by user and then item.
FOUR_USERS = {
    "u0": {"i0": 1, "i1": 2, "i2": 3},
    "u1": {"i1": 4, "i2": 4, "i3": 2},
    "u2": {"i0": 3, "i1": 2, "i3": 1},
    "u3": {"i0": 2, "i2": 1, "i3": 5},
}
SPARSE_USERS = {
    "1": {"1": 3, "2": 3, "3": 4},
    "2": {"3": 4, "4": 2},
    "3": {"2": 2, "3": 2, "4": 3},
    "4": {"1": 5, "2": 4, "4": 2},
}


def make_score_map(matrix, score_rows):
    """Build an approximate {(uid, iid): score} mapping from one row per user in the matrix, skipping None scores."""
    item_ids = sorted({iid for user_ratings in matrix.values() for iid in user_ratings})
    scores_by_pair = {
        (uid, iid): score
        for uid, row in zip(matrix, score_rows)
        for iid, score in zip(item_ids, row)
    }
    return approx(
        {pair: score for pair, score in scores_by_pair.items() if score is not None}
    )


def scores(recommendations):
    return collect_by_key(recommendations, "uid", "iid", "score")


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("latest", {"a": 2, "b": 4, "c": 3}),
        ("highest", {"a": 4, "b": 4, "c": 5}),
        ("lowest", {"a": 1, "b": 1, "c": 3}),
    ],
)
def test_conflict_resolution_uses_only_actions_with_valid_ratings(
    spark, policy, expected
):
    history = [
        ("a", "rate", 3, 48),
        ("a", "rate", 4, 49),
        ("a", "rate", 2, 51),
        ("a", "rate", 1, 50),
        ("a", "rate", 10, 52),
        ("a", "share", 5, 53),
        ("b", "dislike", None, 7),
        ("b", "like", 2, 7),
        ("c", "conversion", None, -9),
        ("c", "view", None, -8),
        ("d", "rate", None, 1),
    ]
    rows = [
        dict(appid=1, uid="u", iid=iid, action=action, v=v, t=from_epoch_millis(t))
        for iid, action, v, t in history
    ]
    resolved = ratings.resolve_conflicts(
        ratings.convert_actions_to_ratings(create_df(spark, "user_actions", rows)),
        policy,
    )
    assert collect_by_key(resolved, "iid", "rating") == expected


def test_invalid_rating_settings_raise_value_error(spark):
    actions = create_df(spark, "user_actions", [])
    with pytest.raises(ValueError, match="action values"):
        ratings.convert_actions_to_ratings(actions, {"view": 6})
    with pytest.raises(ValueError, match="conflict policy"):
        ratings.resolve_conflicts(ratings.convert_actions_to_ratings(actions), "newest")


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (
            measures.PEARSON.or_zero().regularized(10),
            [0, -1 / 6, -1 / 6, 1 / 6, 1 / 6, -1 / 6],
        ),
        (
            measures.PEARSON.or_zero().regularized(20, 0.5),
            [5 / 11, 4 / 11, 4 / 11, 6 / 11, 6 / 11, 4 / 11],
        ),
        (
            measures.COSINE,
            [0.894427191, 0.707106781, 0.707106781, 0.983869910, 1, 0.585490554],
        ),
        (measures.COOCCURRENCE, [2] * 6),
    ],
)
def test_item_similarities(spark, measure, expected):
    similarities = pairs.similarities(
        make_training_data(spark, FOUR_USERS).ratings, pairs.ITEMS, measure
    )
    actual = collect_by_key(similarities, "a", "b", "score")
    assert [actual[pair] for pair in sorted(actual)] == approx(expected)


def test_weighted_sum_scores_rated_items_when_unseen_only_is_false(spark):
    recommendations = neighbourhoods.weighted_sum(
        make_training_data(spark, FOUR_USERS), unseen_only=False
    )
    expected = [
        [-3, 3, 0.5, -2 / 3],
        [-3, 3, 1, 0],
        [-1, 1, -2 / 3, -0.5],
        [-3, 3, -3.5, -1.5],
    ]
    assert scores(recommendations) == make_score_map(FOUR_USERS, expected)


def test_only_nonzero_similarities_count_as_support(spark):
    data = make_training_data(spark, FOUR_USERS)
    blended = neighbourhoods.blend_known_ratings(
        data, neighbourhoods.weighted_sum(data, min_rated_similar=3)
    )
    expected = [[1, 2, 3, -2 / 3], [None, 4, 4, 2], [3, 2, -2 / 3, 1], [2, None, 1, 5]]
    assert scores(blended) == make_score_map(FOUR_USERS, expected)


def test_seen_pairs_can_differ_from_rated_pairs(spark):
    seen = create_df(
        spark,
        "appid bigint, uid string, iid string",
        [(1, "u0", "i1"), (1, "u0", "gone"), (2, "u1", "i1")],
    )
    recommendations = neighbourhoods.weighted_sum(
        replace(make_training_data(spark, FOUR_USERS), seen=seen), n=1
    )
    assert collect_by_key(recommendations, "uid", "iid") == {
        "u0": "i2",
        "u1": "i1",
        "u2": "i1",
        "u3": "i1",
    }


def test_item_knn_counts_a_rated_item_as_its_own_neighbour(spark):
    data = make_training_data(spark, SPARSE_USERS)
    recommendations = neighbourhoods.recommend_item_knn(
        data, neighbourhoods.find_item_neighbours(data.ratings, include_self=True)
    )
    expected = [
        [3.2995765, 3.2180138, 3.4408236, 3.2805154],
        [3, 3, 3.338186, 2.661814],
        [2.3333333, 2.2486327, 2.2486327, 2.5027347],
        [3.8016937, 3.905135, 3.8779385, 3.4595158],
    ]
    assert scores(recommendations) == make_score_map(SPARSE_USERS, expected)


def test_user_knn_requires_two_neighbours_per_item(spark):
    data = make_training_data(
        spark, {**SPARSE_USERS, "1": {"1": 3, "2": 3, "3": 5}, "2": {"3": 1, "4": 2}}
    )
    neighbours = neighbourhoods.find_user_neighbours(
        data.ratings, measures.LOG_LIKELIHOOD, min_overlap=1
    )
    expected = [
        [None, 3, 1.3898838, 2.2805154],
        [4, 3, 3.5, 2.5],
        [4, 3.5, 2.559535, 2],
        [None, 2.5, 2.402577, 2.3898838],
    ]
    assert scores(
        neighbourhoods.recommend_user_knn(data, neighbours)
    ) == make_score_map(SPARSE_USERS, expected)


def test_user_knn_clamps_scores_and_drops_items_with_zero_total_weight(spark):
    data = make_training_data(
        spark,
        {
            "fan": {"x": 4, "y": 2, "z": 3},
            "foe": {"x": 2, "y": 4},
            "opposite": {"z": 3},
        },
    )
    neighbour_rows = [
        (1, "me", "fan", 1.0),
        (1, "me", "foe", -0.9),
        (1, "me", "opposite", -1.0),
    ]
    recommendations = neighbourhoods.recommend_user_knn(
        data,
        create_df(
            spark, "appid bigint, a string, b string, score double", neighbour_rows
        ),
    )
    assert scores(recommendations) == {("me", "x"): 4, ("me", "y"): 2}


def test_incremental_pair_sums_match_full_rebuild_after_user_deletion(
    spark, awkward_dir, tmp_path, out
):
    tables = awkward.tables()
    updated_dir = write_tables(
        tmp_path / "later", **{**tables, "app_users": tables["app_users"][::2]}
    )
    similarity.refresh_pair_stats(spark, awkward_dir, out.folder)
    similarity.refresh_pair_stats(spark, updated_dir, out.folder)
    assert similarity.refresh_pair_stats(spark, updated_dir, out.folder).isEmpty()

    stored_sums = pairs.ITEMS.named(
        similarity.stored_pair_sums(out).read().filter("n > 0").drop("generation")
    ).toArrow()
    assert_same_rows(
        stored_sums,
        run_sql(updated_dir, similarity_sql.pair_sums()).select(
            stored_sums.column_names
        ),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approximate_two_hop_pool_sizes_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = spark.createDataFrame(run_sql(data_dir, similarity_sql.EXACT_TWO_HOP_POOLS))
    estimated = similarity.two_hop_reach_approx(spark, data_dir)
    assert collect_by_key(estimated, "appid", "uid", "own_items") == collect_by_key(
        exact, "appid", "uid", "own_items"
    )
    exact_sizes = collect_by_key(exact, "appid", "uid", "pool_size")
    assert collect_by_key(estimated, "appid", "uid", "pool_size") == approx(
        exact_sizes, rel=0.02
    )
