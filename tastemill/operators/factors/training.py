"""Train latent factors from ratings: one row per ``appid``, ``side`` (user or item) and ``entity_id`` with a rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SEED
from tastemill.functions.numeric import is_finite, round_score, uniform
from tastemill.operators.factors import learners
from tastemill.operators.factors.alternation import Alternation, Learner
from tastemill.sources.scratch import materialize_summary, materialize

FACTOR_KEY = ("appid", "side", "entity_id")

RANK = 8
BIASED_RANK = 3
REG = 0.1
ITERATIONS = 5


def is_valid_vector(features: Column, rank: int = RANK) -> Column:
    """Check whether a vector consists of exactly ``rank`` finite numbers."""
    return F.coalesce(
        (F.array_size(features) == rank) & F.forall(features, is_finite), F.lit(False)
    )


def _random_init(rank: int, seed: int, around: float = 0.0) -> list[Column]:
    return [
        uniform(seed, "appid", "iid", F.lit(dimension)) + (around - 0.5)
        for dimension in range(rank)
    ]


def _fit(
    ratings: DataFrame,
    learner: Learner,
    init_values: Sequence[Column],
    sweeps: int | None,
) -> DataFrame:
    """Train for ``sweeps`` iterations, or until the loss converges if ``sweeps`` is None."""
    alternation = Alternation(ratings, learner)
    items = alternation.start(lambda df: df.withColumn("values", F.array(*init_values)))
    items = (
        alternation.converge(items)
        if sweeps is None
        else alternation.sweep(items, sweeps)
    )
    return alternation.parameters(items, users_fitted_to=items)


def als(
    ratings: DataFrame,
    rank: int = RANK,
    reg: float = REG,
    sweeps: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit ``features`` whose dot products approximate the ratings, using alternating least squares."""
    fitted = _fit(
        ratings,
        learners.LeastSquares(reg),
        _random_init(rank, seed, around=0.6),
        sweeps,
    )
    return fitted.withColumnRenamed("values", "features")


def als_implicit(
    ratings: DataFrame,
    rank: int = RANK,
    reg: float = REG,
    alpha: float = 10.0,
    sweeps: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit implicit-feedback ``features`` that separate rated from unrated pairs, using ratings as confidence."""
    fitted = _fit(
        ratings,
        learners.ImplicitFeedback(reg, alpha),
        _random_init(rank, seed, around=0.3),
        sweeps,
    )
    return fitted.withColumnRenamed("values", "features")


def als_warm_start(
    ratings: DataFrame,
    stored: DataFrame,
    rank: int = RANK,
    reg: float = REG,
    sweeps: int = 3,
) -> DataFrame:
    """Warm-start `als` from stored item vectors; items without a valid one start at 0.5 in every dimension.

    Training is deterministic. Each iteration updates users first, so the final items are fitted to the final users.
    """
    valid_items = stored.filter(
        (F.col("side") == "item") & is_valid_vector(F.col("features"), rank)
    )

    def initialize_items(df: DataFrame) -> DataFrame:
        joined = df.join(
            valid_items.selectExpr("appid", "entity_id AS iid", "features"),
            ["appid", "iid"],
            "left",
        )
        return joined.withColumn(
            "values", F.expr(f"coalesce(features, array_repeat(0.5D, {rank:d}))")
        )

    alternation = Alternation(ratings, learners.LeastSquares(reg))
    previous_items = alternation.sweep(alternation.start(initialize_items), sweeps - 1)
    fitted = alternation.parameters(
        alternation.sweep(previous_items), users_fitted_to=previous_items
    )
    return fitted.withColumnRenamed("values", "features")


def _fit_mean_centered(
    ratings: DataFrame, learner: Learner, init_values: Sequence[Column], sweeps: int
) -> DataFrame:
    means = materialize_summary(
        ratings.groupBy("appid").agg(F.expr("avg(rating) AS app_mean"))
    )
    centered = ratings.join(means, "appid").withColumn(
        "rating", F.expr("rating - app_mean")
    )
    fitted = _fit(centered, learner, [F.lit(0.0), *init_values], sweeps)
    return fitted.join(means, "appid").withColumn("bias", F.expr("values[0]"))


def biased_mf(
    ratings: DataFrame,
    rank: int = BIASED_RANK,
    reg: float = REG,
    sweeps: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit ``app_mean``, ``bias`` and ``features``; a prediction is the mean plus both biases plus the dot product."""
    fitted = _fit_mean_centered(
        ratings, learners.Biased(reg), _random_init(rank, seed), sweeps
    )
    return fitted.selectExpr(
        *FACTOR_KEY, "app_mean", "bias", f"slice(values, 2, {rank:d}) AS features"
    )


def svdpp(
    ratings: DataFrame,
    rank: int = BIASED_RANK,
    reg: float = REG,
    sweeps: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit SVD++: `biased_mf` where each item's implicit factors ``y`` contribute to every user who rated it.

    ``implied`` is that term, sum(y) / sqrt(m) over a user's m items; their full vector is ``features + implied``.
    """
    init_values = [*_random_init(rank, seed), *[F.lit(0.0)] * rank]
    fitted = _fit_mean_centered(
        ratings, learners.SvdPlusPlus(reg, rank), init_values, sweeps
    )
    vector = f"slice(values, 2, {rank:d})"
    implicit = f"slice(values, {rank + 2:d}, {rank:d})"
    return fitted.selectExpr(
        *FACTOR_KEY,
        "app_mean",
        "bias",
        f"IF(side = 'item', {vector}, zip_with({vector}, {implicit}, (whole, part) -> whole - part)) AS features",
        f"IF(side = 'item', {implicit}, NULL) AS y",
        f"IF(side = 'user', {implicit}, NULL) AS implied",
    )


def climf(
    ratings: DataFrame,
    rank: int = RANK,
    reg: float = 2.0,
    min_relevant: int = 3,
    sweeps: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit CLiMF ``features`` that optimize the reciprocal rank of relevant items (rated at least ``min_relevant``).

    ``reg`` is applied once per vector rather than once per rating, so it is larger than in the other models.
    Every user and item with a rating gets a vector. Items with no relevant ratings get zeros, as the objective implies.
    Users with no relevant ratings get the mean vector of their app's fitted users, and so its average ranking.
    """
    relevant = ratings.filter(F.col("rating") >= min_relevant)
    fitted = _fit(
        relevant, learners.ReciprocalRank(reg, rank), _random_init(rank, seed), sweeps
    )
    fitted = materialize(
        fitted.selectExpr(*FACTOR_KEY, f"slice(values, 1, {rank:d}) AS features")
    )
    mean_vector = F.array(
        *(round_score(F.avg(F.col("features")[dimension])) for dimension in range(rank))
    )
    means = (
        fitted.filter("side = 'user'")
        .groupBy("appid", "side")
        .agg(mean_vector.alias("usual"))
    )
    entities = ratings.selectExpr(
        "appid", "stack(2, 'user', uid, 'item', iid) AS (side, entity_id)"
    ).distinct()
    joined = entities.join(fitted, list(FACTOR_KEY), "left").join(
        materialize_summary(means), ["appid", "side"], "left"
    )
    return joined.selectExpr(
        *FACTOR_KEY,
        f"coalesce(features, usual, array_repeat(0D, {rank:d})) AS features",
    )


def as_plain_vectors(factors: DataFrame) -> DataFrame:
    """Augment ``features`` with any mean, bias and implicit terms, so the dot product alone is the prediction."""
    if "bias" not in factors.columns:
        return factors
    vector = (
        "zip_with(features, implied, (own, part) -> own + part)"
        if "implied" in factors.columns
        else "features"
    )
    features = f"IF(side = 'user', concat({vector}, array(app_mean + bias, 1D)), concat(features, array(1D, bias)))"
    return factors.selectExpr(*FACTOR_KEY, f"{features} AS features")
