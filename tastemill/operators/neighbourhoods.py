"""Neighbourhood-based collaborative filtering: item similarity, and item-based and user-based recommendations.

Recommenders return ``appid``, ``uid``, ``iid``, ``score``, ``rank``; item similarity returns ``appid``,
``iid``, ``simiid``, ``score``, ``rank``. Only eligible items are recommended, but all items contribute to scores.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import TOP_N, SEED
from tastemill.functions.measures import LOG_LIKELIHOOD, PEARSON, Measure
from tastemill.functions.numeric import round_score, uniform
from tastemill.operators import pairs
from tastemill.operators.pairs import ITEMS, PAIR_KEY, USERS, CoRatings
from tastemill.operators.partners import find_neighbour_candidates, try_direct_top_k
from tastemill.operators.ranking import top_n_by_score, top_n
from tastemill.operators.ratings import TrainingData
from tastemill.operators.voting import Ballot, best_by_votes
from tastemill.sources.scratch import materialize

# Item correlations use items whose rater count is within SUPPORT_BOUNDS, with PRIOR_COUNT as the shrinkage pseudocount.
SUPPORT_BOUNDS = (3, 10_000)
PRIOR_COUNT = 10

# The smallest positive similarity after rounding.
MIN_POSITIVE_SCORE = 1e-9


def apply_shrinkage(
    measure: Measure = PEARSON, prior_count: float = PRIOR_COUNT, prior: float = 0.0
) -> Measure:
    """Shrink ``measure`` toward ``prior`` for pairs with few common raters, treating undefined values as 0."""
    return measure.or_zero().regularized(prior_count, prior)


def select_nearest_neighbours(
    directed_pairs: DataFrame, k: int | None = None, threshold: float | None = None
) -> DataFrame:
    """Return the top ``k`` neighbours ``b`` of each ``a`` among those scoring at least ``threshold``."""
    candidates = directed_pairs.select(*PAIR_KEY, "score")
    if threshold is not None:
        candidates = candidates.filter(round_score(F.col("score")) >= threshold)
    return (
        candidates
        if k is None
        else top_n(
            candidates, ["a", "appid"], [round_score(F.col("score")).desc(), "b"], k
        )
    )


def similar_items(
    data: TrainingData,
    measure: Measure = LOG_LIKELIHOOD,
    n: int = TOP_N,
    support: tuple[int, int] | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return each item's ``n`` most similar eligible items, applying any smooth freshness decay before ranking."""
    decay = [data.freshness.smooth(data.at).alias("factor")] if data.freshness else []
    eligible = data.eligible.select("appid", F.col("iid").alias("entity"), *decay)
    candidates = find_neighbour_candidates(
        CoRatings(data.ratings, ITEMS, support, count_raters=True), measure, n, eligible
    )
    scores = select_nearest_neighbours(candidates, threshold=threshold).toDF(
        "appid", "iid", "simiid", "score"
    )
    score = round_score(F.col("score"))
    if data.freshness:
        scores = scores.join(
            eligible.withColumnRenamed("entity", "simiid"), ["appid", "simiid"]
        )
        score *= F.col("factor")
    return top_n_by_score(
        scores.select("appid", "iid", "simiid", score.alias("score")),
        ["iid", "appid"],
        n,
        "simiid",
    )


def find_correlated_items(data: TrainingData, n: int = TOP_N) -> DataFrame:
    """Run `similar_items` with shrunk Pearson correlation on items within `SUPPORT_BOUNDS`."""
    return similar_items(data, apply_shrinkage(), n, SUPPORT_BOUNDS)


def _to_item_candidates(directed_pairs: DataFrame) -> DataFrame:
    return directed_pairs.selectExpr("appid", "a AS via", "b AS iid", "score AS value")


def _aggregate_neighbour_scores(
    data: TrainingData,
    links: DataFrame,
    candidates: DataFrame,
    agg_spec: Ballot,
    n: int,
    unseen_only: bool,
) -> DataFrame:
    """Aggregate neighbour scores into each user's top ``n`` items.

    Weighted means are clamped to the app's rating scale, as negative similarities can push them out of range.
    """
    rating_bounds = None
    if agg_spec.combine == "mean":
        rating_bounds = data.ratings.groupBy("appid").agg(
            F.expr("min(rating) AS low"), F.expr("max(rating) AS high")
        )
    if data.freshness:
        candidates = data.with_freshness_factor(candidates)
    return best_by_votes(
        links,
        candidates,
        agg_spec,
        n,
        data.seen_pairs if unseen_only else None,
        rating_bounds,
        data.eligible,
    )


def _score_from_rated_items(
    data: TrainingData,
    candidates: DataFrame,
    agg_spec: Ballot,
    n: int,
    unseen_only: bool,
) -> DataFrame:
    """Score candidates from each user's rated items.

    If only rated items count as seen, they are excluded using the links, to avoid shuffling them twice.
    """
    links = data.ratings.selectExpr("appid", "uid", "iid AS via", "rating AS value")
    if unseen_only and data.seen is None:
        agg_spec = replace(agg_spec, unlinked_only=True)
        unseen_only = False
    return _aggregate_neighbour_scores(
        data, links, candidates, agg_spec, n, unseen_only
    )


def compute_weighted_sum_similarities(
    ratings: DataFrame,
    measure: Measure = PEARSON,
    prior_count: float = PRIOR_COUNT,
    prior: float = 0.0,
    min_overlap: int = 1,
    support: tuple[int, int] = SUPPORT_BOUNDS,
) -> DataFrame:
    """Compute item similarities for `weighted_sum`. It ignores zero similarities, so they may be omitted."""
    if measure is PEARSON and prior == 0:
        # Pairs with a single common rater have no correlation, so skip generating them.
        min_overlap = max(min_overlap, 2)
    return pairs.similarities(
        ratings,
        ITEMS,
        apply_shrinkage(measure, prior_count, prior),
        min_overlap,
        support,
    )


def weighted_sum(
    data: TrainingData,
    similarities: DataFrame | None = None,
    n: int = TOP_N,
    min_rated_similar: int = 1,
    unseen_only: bool = True,
) -> DataFrame:
    """Score each item as ``sum(s * rating) / sum(|s|)`` over the user's rated items with non-zero similarity ``s``.

    ``similarities`` has a ``score`` for pairs ``a`` < ``b`` and defaults to their shrunk correlation.
    """
    if similarities is None:
        similarities = compute_weighted_sum_similarities(data.ratings)
    candidates = materialize(
        _to_item_candidates(
            pairs.symmetrize(
                similarities.select(*PAIR_KEY, "score").filter("score != 0")
            )
        )
    )
    agg_spec = Ballot("offers", "signed_mean", min_votes=min_rated_similar)
    return _score_from_rated_items(data, candidates, agg_spec, n, unseen_only)


def blend_known_ratings(
    data: TrainingData, unrated_lists: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Rank each user's known ratings, flagged as ``rated``, together with the predictions for their unrated items."""
    eligible = data.with_freshness_factor(data.only_eligible(data.ratings))
    known_ratings = eligible.selectExpr(
        "appid", "uid", "iid", "rating * factor AS score", "true AS rated"
    )
    predictions = unrated_lists.selectExpr(
        "appid", "uid", "iid", "score", "false AS rated"
    )
    return top_n_by_score(known_ratings.unionByName(predictions), ["uid", "appid"], n)


def find_item_neighbours(
    ratings: DataFrame,
    measure: Measure = LOG_LIKELIHOOD,
    k: int | None = 100,
    include_self: bool = False,
) -> DataFrame:
    """Return each item's ``k`` most similar items.

    With ``include_self``, the item itself is also a candidate, scored by the same measure.
    """
    co_ratings = CoRatings(ratings, ITEMS, count_raters=True)
    if (
        neighbours := try_direct_top_k(
            co_ratings, measure, k, include_self=include_self
        )
    ) is not None:
        return neighbours
    candidates = find_neighbour_candidates(co_ratings, measure, k)
    if include_self:
        candidates = candidates.unionByName(
            pairs.compute_self_similarities(ratings, ITEMS, measure).select(
                candidates.columns
            )
        )
    return select_nearest_neighbours(candidates, k)


def recommend_item_knn(
    data: TrainingData,
    neighbours: DataFrame,
    n: int = TOP_N,
    k: int = 10,
    threshold: float = MIN_POSITIVE_SCORE,
    boolean: bool = False,
    unseen_only: bool = False,
) -> DataFrame:
    """Score each item from the user's ``k`` most similar rated items that have it as a neighbour.

    The score is their similarity-weighted mean rating, which requires at least two such items. With ``boolean``
    it is the sum of the similarities.
    """
    candidates = _to_item_candidates(
        select_nearest_neighbours(neighbours, threshold=threshold)
    )
    agg_spec = (
        Ballot("offers", "sum", strongest=k)
        if boolean
        else Ballot("offers", "mean", min_votes=2, strongest=k)
    )
    return _score_from_rated_items(data, candidates, agg_spec, n, unseen_only)


def find_user_neighbours(
    ratings: DataFrame,
    measure: Measure = PEARSON,
    k: int | None = 10,
    threshold: float | None = None,
    min_overlap: int = 2,
    sampling_rate: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's most similar users, sampling a ``sampling_rate`` fraction of users as candidates."""
    if not 0 < sampling_rate <= 1:
        raise ValueError(
            f"sampling rate must be above 0 and at most 1: {sampling_rate}"
        )
    is_sampled = (
        uniform(seed, "appid", "b") < sampling_rate if sampling_rate < 1 else None
    )
    co_ratings = CoRatings(ratings, USERS, partners=is_sampled, count_raters=True)
    if (
        neighbours := try_direct_top_k(co_ratings, measure, k, min_overlap)
    ) is not None:
        return (
            neighbours
            if threshold is None
            else neighbours.filter(round_score(F.col("score")) >= threshold)
        )
    candidates = find_neighbour_candidates(
        co_ratings, measure, k, min_overlap=min_overlap
    )
    return select_nearest_neighbours(candidates, k, threshold)


def recommend_user_knn(
    data: TrainingData,
    neighbours: DataFrame,
    n: int = TOP_N,
    boolean: bool = False,
    unseen_only: bool = False,
) -> DataFrame:
    """Score each item from the user's neighbours who rated it, aggregating as in `recommend_item_knn`."""
    links = materialize(
        neighbours.selectExpr("appid", "a AS uid", "b AS via", "score AS value")
    )
    candidates = data.ratings.selectExpr(
        "appid", "uid AS via", "iid", "rating AS value"
    )
    agg_spec = (
        Ballot("links", "sum") if boolean else Ballot("links", "mean", min_votes=2)
    )
    return _aggregate_neighbour_scores(
        data, links, candidates, agg_spec, n, unseen_only
    )
