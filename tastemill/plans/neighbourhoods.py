"""Jobs that train neighbourhood models on raw actions and publish one ranked list per user or item.

``measure`` is a key of `MEASURES`, and ``common`` holds keyword arguments passed to `TrainingRun`.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import SEED
from tastemill.functions.measures import MEASURES
from tastemill.operators import neighbourhoods
from tastemill.operators.neighbourhoods import (
    MIN_POSITIVE_SCORE,
    PRIOR_COUNT,
    SUPPORT_BOUNDS,
)
from tastemill.plans.training_run import TrainingRun

WEEK_SECONDS = 7 * 24 * 3600


def train_weighted_sum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "pearson",
    prior_count: float = PRIOR_COUNT,
    prior: float = 0.0,
    min_overlap: int = 1,
    support: tuple[int, int] = SUPPORT_BOUNDS,
    min_rated_similar: int = 1,
    unseen_only: bool = True,
    **common,
) -> DataFrame:
    """Publish each user's top unrated items, predicted from their own ratings of correlated items."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    similarities = neighbourhoods.compute_weighted_sum_similarities(
        run.data.ratings, MEASURES[measure], prior_count, prior, min_overlap, support
    )
    recommendations = neighbourhoods.weighted_sum(
        run.data, similarities, run.n, min_rated_similar, unseen_only
    )
    return run.publish("weighted_sum", recommendations, "itypes")


def train_weighted_sum_merged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_rated_similar: int = 3,
    **common,
) -> DataFrame:
    """Publish lists that rank users' known ratings together with sufficiently supported predictions for other items."""
    run = TrainingRun(spark, data_dir, out_dir, seen_actions=(), **common)
    predictions = neighbourhoods.weighted_sum(
        run.data, n=run.n, min_rated_similar=min_rated_similar
    )
    return run.publish(
        "weighted_sum_merged",
        neighbourhoods.blend_known_ratings(run.data, predictions, run.n),
        "rated",
    )


def train_similar_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "pearson",
    prior_count: float = PRIOR_COUNT,
    prior: float = 0.0,
    support: tuple[int, int] = SUPPORT_BOUNDS,
    **common,
) -> DataFrame:
    """Publish each item's most similar items by correlation, with shrinkage for pairs that have few co-raters."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    shrunk_measure = neighbourhoods.apply_shrinkage(
        MEASURES[measure], prior_count, prior
    )
    return run.publish(
        "similar_items",
        neighbourhoods.similar_items(run.data, shrunk_measure, run.n, support),
        "itypes",
    )


def train_similar_log_likelihood(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "log_likelihood",
    threshold: float | None = None,
    **common,
) -> DataFrame:
    """Publish each item's most similar items by ``measure``; the default, log-likelihood, ignores rating values."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    similar_items = neighbourhoods.similar_items(
        run.data, MEASURES[measure], run.n, threshold=threshold
    )
    return run.publish(f"similar_{measure}", similar_items)


def train_similar_fresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "log_likelihood",
    **common,
) -> DataFrame:
    """Publish similar items, favouring recent ones by applying time decay to scores before selecting the top N."""
    run = TrainingRun(
        spark,
        data_dir,
        out_dir,
        **{"freshness": 5, "freshness_unit": WEEK_SECONDS, **common},
    )
    return run.publish(
        "similar_fresh",
        neighbourhoods.similar_items(run.data, MEASURES[measure], run.n),
    )


def train_item_knn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "log_likelihood",
    k: int = 10,
    precomputed: int | None = 100,
    threshold: float = MIN_POSITIVE_SCORE,
    unseen_only: bool = False,
    **common,
) -> DataFrame:
    """Publish ratings predicted from each user's ``k`` nearest rated items, and the ``item_neighbours`` used."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    similarities = neighbourhoods.find_item_neighbours(
        run.data.ratings, MEASURES[measure], precomputed, include_self=True
    )
    neighbours = run.out.table("item_neighbours").replace(similarities)
    recommendations = neighbourhoods.recommend_item_knn(
        run.data, neighbours, run.n, k, threshold, unseen_only=unseen_only
    )
    return run.publish("item_knn", recommendations)


def train_item_knn_boolean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "log_likelihood",
    k: int = 10,
    precomputed: int | None = 100,
    threshold: float = MIN_POSITIVE_SCORE,
    unseen_only: bool = True,
    **common,
) -> DataFrame:
    """Publish the unseen items most similar to those in each user's history, ignoring rating values."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    similarities = neighbourhoods.find_item_neighbours(
        run.data.ratings, MEASURES[measure], precomputed
    )
    neighbours = run.out.table("other_item_neighbours").replace(similarities)
    recommendations = neighbourhoods.recommend_item_knn(
        run.data, neighbours, run.n, k, threshold, boolean=True, unseen_only=unseen_only
    )
    return run.publish("item_knn_boolean", recommendations)


def train_user_knn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "pearson",
    k: int = 10,
    threshold: float | None = None,
    min_overlap: int = 2,
    unseen_only: bool = False,
    **common,
) -> DataFrame:
    """Publish ratings predicted from each user's ``k`` most similar users."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    neighbours = neighbourhoods.find_user_neighbours(
        run.data.ratings, MEASURES[measure], k, threshold, min_overlap
    )
    return run.publish(
        "user_knn",
        neighbourhoods.recommend_user_knn(
            run.data, neighbours, run.n, unseen_only=unseen_only
        ),
    )


def train_user_knn_sampled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "pearson",
    k: int | None = 10,
    threshold: float | None = None,
    sampling_rate: float = 0.3,
    seed: int = SEED,
    **common,
) -> DataFrame:
    """Publish predictions for all users like `train_user_knn`, but sample the candidate neighbours to reduce cost."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    neighbours = neighbourhoods.find_user_neighbours(
        run.data.ratings,
        MEASURES[measure],
        k,
        threshold,
        sampling_rate=sampling_rate,
        seed=seed,
    )
    return run.publish(
        "user_knn_sampled",
        neighbourhoods.recommend_user_knn(run.data, neighbours, run.n),
    )


def train_user_threshold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "pearson",
    threshold: float = MIN_POSITIVE_SCORE,
    unseen_only: bool = False,
    **common,
) -> DataFrame:
    """Publish ratings predicted from all users who meet the similarity ``threshold``, with no neighbour limit."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    neighbours = neighbourhoods.find_user_neighbours(
        run.data.ratings, MEASURES[measure], k=None, threshold=threshold
    )
    return run.publish(
        "user_threshold",
        neighbourhoods.recommend_user_knn(
            run.data, neighbours, run.n, unseen_only=unseen_only
        ),
    )


def train_user_boolean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "jaccard",
    k: int | None = 10,
    threshold: float | None = None,
    unseen_only: bool = True,
    **common,
) -> DataFrame:
    """Publish unseen items from the users with the most similar interaction histories, ignoring rating values."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    neighbours = neighbourhoods.find_user_neighbours(
        run.data.ratings, MEASURES[measure], k, threshold
    )
    recommendations = neighbourhoods.recommend_user_knn(
        run.data, neighbours, run.n, boolean=True, unseen_only=unseen_only
    )
    return run.publish("user_boolean", recommendations)
