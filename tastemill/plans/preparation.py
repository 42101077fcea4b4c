"""Jobs that derive each engine's training input from raw actions, using per-engine settings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import AS_OF
from tastemill.operators import ratings, reach
from tastemill.session import run_concurrently
from tastemill.sources.appdata import AppData
from tastemill.sources.warehouse import Warehouse


def prepare_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``engine_ratings`` (one row per engine, user and item) and ``engine_items``, and return the ratings."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    engine_ratings = ratings.engine_ratings(
        data.engines, data.users, data.items, data.actions
    )
    items = data.items.select(
        "appid", "iid", "itypes", "starttime", "endtime", "inactive"
    )
    engine_items = ratings.get_engine_items(data.engines, items)
    writes = [
        partial(out.table("engine_ratings").replace, engine_ratings),
        partial(out.table("engine_items").replace, engine_items),
    ]
    return run_concurrently(spark, writes)[0]


def seen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pairs that each engine treats as seen and can exclude from its recommendations."""
    data = AppData(spark, data_dir)
    return ratings.engine_seen(data.engines, data.users, data.items, data.actions)


def candidate_counts(
    spark: SparkSession, data_dir: str, *, at: datetime = AS_OF
) -> DataFrame:
    """Count eligible unseen items per user, to identify users with too few candidates for unseen-only lists."""
    data = AppData(spark, data_dir)
    eligible_items = ratings.filter_eligible_items(data.items, at)
    return reach.count_unseen_candidates(
        data.users, eligible_items, ratings.get_seen_pairs(data.actions)
    )
