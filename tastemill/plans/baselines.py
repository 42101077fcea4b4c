"""Jobs that publish the popularity, recency and random baselines. ``common`` settings are passed to `TrainingRun`."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import SEED
from tastemill.operators import baselines
from tastemill.plans.training_run import TrainingRun


def train_popular(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    unseen_only: bool = True,
    **common
) -> DataFrame:
    """Publish the most popular unrated items for each user. Popularity is the sum of an item's ratings."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    return run.publish("popular", baselines.popular(run.data, run.n, unseen_only))


def train_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **common
) -> DataFrame:
    """Publish each app's newest items as the recommendations for all of its users."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    return run.publish(
        "latest", baselines.latest(run.tables.users, run.eligible, run.n)
    )


def train_similar_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **common
) -> DataFrame:
    """Publish the newest other items as similar items for every item, including source items outside ``itypes``."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    return run.publish(
        "similar_latest",
        baselines.similar_latest(run.tables.items, run.eligible, run.n),
    )


def train_random(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    **common
) -> DataFrame:
    """Publish random items for every user, as a baseline that any trained model should outperform."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    return run.publish(
        "random", baselines.random_items(run.tables.users, run.eligible, run.n, seed)
    )


def train_similar_random(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    **common
) -> DataFrame:
    """Publish a random sample of other items as similar items for every item."""
    run = TrainingRun(spark, data_dir, out_dir, **common)
    return run.publish(
        "similar_random", baselines.similar_random(run.items, run.eligible, run.n, seed)
    )
