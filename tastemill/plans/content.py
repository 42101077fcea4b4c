"""Content-based jobs that learn user preferences for item types and generate recommendations from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import TOP_N
from tastemill.operators import content, serving
from tastemill.plans.training_run import TrainingRun
from tastemill.sources.appdata import AppData
from tastemill.sources.scratch import materialize
from tastemill.sources.warehouse import Warehouse

_MODEL_TABLE = "content_profiles"


def feature_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the item types each engine can use as features. Engines with none go to ``engines_without_features``."""
    data = AppData(spark, data_dir)
    vocabulary = content.engine_vocabulary(data.engines, data.items)
    engines = data.engines.select("engineid", "appid", "itypes")
    engines_without_features = engines.join(
        vocabulary.filter("position = 1"), "engineid", "left_anti"
    )
    Warehouse(spark, out_dir).table("engines_without_features").replace(
        engines_without_features
    )
    return vocabulary


def _publish_model(
    data: AppData, out: Warehouse, features: list[str] | None = None
) -> DataFrame:
    return out.table(_MODEL_TABLE).replace(
        content.fit_model(data.users, data.items, data.actions, features)
    )


def train_content_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: list[str] | None = None,
) -> DataFrame:
    """Publish ``content_profiles``, which contains each user's item type weights and each app's vocabulary.

    Apps with no item types to train on are written to ``apps_without_features``.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    model = _publish_model(data, out, features)
    apps = data.users.select("appid").union(data.items.select("appid")).distinct()
    out.table("apps_without_features").replace(
        apps.join(model.filter("uid IS NULL"), "appid", "left_anti")
    )
    return content.user_profiles(model)


def train_content_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n: int = TOP_N,
    itypes: Sequence[str] = (),
    features: list[str] | None = None,
    engineids: Sequence[int] = (),
) -> DataFrame:
    """Publish the ``n`` active items that best match each user's profile, filtered to ``itypes`` if given."""
    run = TrainingRun(spark, data_dir, out_dir, itypes=itypes, engineids=engineids)
    model = content.fit_model(run.tables.users, run.items, run.tables.actions, features)
    return run.publish("content", content.recommend(materialize(model), run.items, n))


def serve_content_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve recommendation requests by scoring the published profiles against the catalog at request time.

    Items added since training are also scored. If the warehouse has no profiles, they are trained first.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    model = (
        out.table(_MODEL_TABLE).read()
        if out.table(_MODEL_TABLE).exists()
        else _publish_model(data, out)
    )
    requests = serving.valid_requests(
        serving.with_engine(data.requests, data.engines), "itemrec"
    )
    return content.serve_requests(requests, model, data.items)
