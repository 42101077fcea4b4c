"""Lookup, reporting and maintenance jobs for the stored users, items and actions."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import AS_OF
from tastemill.functions.catalog import (
    available_for_listing,
    available_for_serving,
    available_for_training,
)
from tastemill.operators import entities, nearby
from tastemill.operators.ratings import get_engine_items
from tastemill.session import run_concurrently
from tastemill.sources.appdata import AppData
from tastemill.sources.scratch import materialize
from tastemill.sources.warehouse import APP_PARTITION_COLUMNS, Warehouse


def _get_source_tables(data: AppData) -> dict[str, DataFrame]:
    return {
        "app_users": data.users,
        "catalog_items": data.items,
        "user_actions": data.actions,
    }


def app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's users, items and actions."""
    data = AppData(spark, data_dir)
    counts = data.apps.join(
        entities.count_rows_per_app(_get_source_tables(data)), "appid", "left"
    )
    columns = {
        "app_users": "user_count",
        "catalog_items": "item_count",
        "user_actions": "action_count",
    }
    return counts.groupBy("appid").agg(
        *(
            F.expr(f"sum(IF(table_name = '{table}', count, 0)) AS {column}")
            for table, column in columns.items()
        )
    )


def purge_deleted_apps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the user, item and action tables without the rows of deleted apps, and return the row counts.

    Unaffected tables aren't rewritten. The apps are recorded in ``purged_apps``, which also filters out the actions
    that were submitted, streamed or loaded for them. No files are deleted: ``purge_leftovers`` lists the files that
    still contain their rows.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    out.build_on(data_dir)
    counts = entities.count_rows_per_app(_get_source_tables(data)).join(
        data.apps.selectExpr("appid", "true AS live"), "appid", "left"
    )
    counts = materialize(
        counts.selectExpr(
            "table_name",
            "appid",
            "count AS rows_before",
            "IF(live, count, 0) AS rows_after",
        )
    )
    deleted = counts.filter("rows_after = 0")

    def purge_table(name: str) -> DataFrame:
        return out.table(name, APP_PARTITION_COLUMNS).replace(
            entities.filter_existing_apps(data.read_whole(name), data.apps)
        )

    affected_tables = [
        row.table_name for row in deleted.select("table_name").distinct().collect()
    ]
    if affected_tables:
        scans = (data.users, data.items, *data.action_parts())
        app_files = reduce(
            DataFrame.union,
            (df.selectExpr("appid", "_metadata.file_path AS file") for df in scans),
        )
        out.table("purge_leftovers").append(
            app_files.distinct().join(data.apps, "appid", "left_anti")
        )
        run_concurrently(
            spark, (partial(purge_table, name) for name in affected_tables)
        )
        out.table("purged_apps").append_missing(
            deleted.select("appid").distinct(), "appid"
        )
    return counts


def catalog_availability(
    spark: SparkSession, data_dir: str, *, at: datetime = AS_OF
) -> DataFrame:
    """Flag whether each engine's items are available for training, serving and catalog queries as of ``at``."""
    data, as_of = AppData(spark, data_dir), F.lit(at)
    return get_engine_items(data.engines, data.items).select(
        "engineid",
        "iid",
        available_for_training(as_of).alias("for_training"),
        available_for_serving(as_of).alias("for_serving"),
        available_for_listing(as_of).alias("for_listing"),
    )


def items_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``n`` catalog items nearest to each request's location, within its radius if it has one."""
    data = AppData(spark, data_dir)
    return nearby.find_nearest_items(
        data.requests.join(data.engines.select("engineid", "appid"), "engineid"),
        data.items,
    )


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored users and items requested by GET calls."""
    data = AppData(spark, data_dir)
    return entities.fetch_entities(data.calls, data.apps, data.users, data.items)


def lookup_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the user's actions on the requested items, for each request."""
    data = AppData(spark, data_dir)
    return entities.fetch_actions(data.requests, data.engines, data.actions)


def lookup_item_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all actions on each item in a similar-item request, with the item's users ranked by id."""
    data = AppData(spark, data_dir)
    return entities.fetch_item_actions(
        data.requests, data.engines.filter("kind = 'itemsim'"), data.actions
    )


def recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's items newest first, skipping those not in the catalog."""
    data = AppData(spark, data_dir)
    return entities.rank_by_recency(data.requests, data.engines, data.items)


def flatten_attributes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    names: Sequence[str] = ("title", "brand", "colour", "description"),
) -> DataFrame:
    """Publish ``flat_items``, the catalog with the given custom attributes flattened into separate columns."""
    items = AppData(spark, data_dir).items
    flat_items = (
        Warehouse(spark, out_dir)
        .table("flat_items", APP_PARTITION_COLUMNS)
        .replace(entities.spread_attributes(items, names))
    )
    return flat_items.drop(*set(items.columns) - {"appid", "iid"})
