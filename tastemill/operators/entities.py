"""Upserts, deletes and lookups for the stored user, item and action tables.

A write replaces the whole entity, so omitted fields are lost. Deletes do not cascade to an entity's actions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.catalog import ATTRIBUTE_PREFIX, null_if_empty
from tastemill.operators.ingest import RECORD_BUILDERS, validate_calls, with_app
from tastemill.operators.ranking import latest_per_key, with_position
from tastemill.operators.skew import join_summary

ID_COLUMNS = {"users": "uid", "items": "iid"}
CALL_ORDER = ("received", "call_id")
CHANGE_COLUMNS = (*CALL_ORDER, "deleted")


def entity_key(resource: str) -> list[str]:
    """Return the primary key columns of ``users`` or ``items``."""
    return ["appid", ID_COLUMNS[resource]]


def entity_changes(calls: DataFrame, apps: DataFrame, resource: str) -> DataFrame:
    """Return the accepted upserts and the deletes for users or items: their columns plus `CHANGE_COLUMNS`."""
    upserts = RECORD_BUILDERS[resource](validate_calls(calls, apps, [resource]))
    delete_calls = with_app(
        calls.filter(f"verb = 'DELETE' AND resource = '{resource}'"), apps
    )
    tombstones = delete_calls.filter(
        "appid IS NOT NULL AND entity_id IS NOT NULL"
    ).selectExpr(
        "appid", f"entity_id AS {ID_COLUMNS[resource]}", *CALL_ORDER, "true AS deleted"
    )
    return records_to_changes(upserts).unionByName(tombstones, allowMissingColumns=True)


def records_to_changes(records: DataFrame) -> DataFrame:
    """Convert accepted users or items to change records."""
    return records.selectExpr("*", "ct AS received", "false AS deleted")


def insert_missing(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert the incoming entities missing from ``stored``, deduplicated to the highest ``line_id`` per key."""
    inserts = latest_per_key(incoming, key, ["line_id"]).join(
        stored.select(*key), list(key), "left_anti"
    )
    return stored.unionByName(inserts.drop("line_id"), allowMissingColumns=True)


def last_changes(changes: DataFrame, resource: str) -> DataFrame:
    """Return the latest change for each entity, by received time and then by call id."""
    return latest_per_key(changes, entity_key(resource), CALL_ORDER)


def delete_entities(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows that match ``keys``; passing only an ``appid`` column removes whole apps."""
    return stored.join(keys, keys.columns, "left_anti")


def upsert_entities(
    stored: DataFrame, latest: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply one change per entity: insert it, overwrite it, or delete it if the change is marked ``deleted``."""
    upserts = latest.filter("NOT deleted").select(stored.columns)
    return delete_entities(stored, latest.select(*key)).unionByName(upserts)


def update_entities(
    stored: DataFrame, latest: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Overwrite the stored entities that have a record in ``latest`` and flag them ``updated``; never insert."""
    value_columns = [name for name in stored.columns if name not in key]
    updates = latest.select(*key, F.struct(*value_columns).alias("record"))
    merged = stored.join(updates, list(key), "left").select(
        *key,
        F.coalesce("record", F.struct(*value_columns)).alias("kept"),
        F.isnotnull("record").alias("updated"),
    )
    return merged.select(*key, "kept.*", "updated")


def filter_existing_apps(stored: DataFrame, apps: DataFrame) -> DataFrame:
    """Remove the rows of apps that no longer exist."""
    return stored.join(apps.select("appid"), "appid", "left_semi")


def union_entities(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union users and items into one table, keyed by ``resource``, ``appid`` and ``entity_id``."""
    common_columns = ("ct", "itypes", "latlng", "inactive", "attributes")
    users = users.withColumn("itypes", F.expr("CAST(NULL AS array<string>)"))
    return users.selectExpr(
        "'users' AS resource", "appid", "uid AS entity_id", *common_columns
    ).unionByName(
        items.selectExpr(
            "'items' AS resource", "appid", "iid AS entity_id", *common_columns
        )
    )


def fetch_entities(
    calls: DataFrame, apps: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the stored user or item for each GET call that matches one."""
    join_key = ["resource", "appid", "entity_id"]
    stored = union_entities(users, items)
    lookups = with_app(calls.filter("verb = 'GET'"), apps).select("call_id", *join_key)
    return lookups.join(stored, join_key).select("call_id", *stored.columns)


def _requested_items(requests: DataFrame, engines: DataFrame) -> DataFrame:
    with_appid = requests.join(engines.select("engineid", "appid"), "engineid")
    return with_appid.selectExpr(
        "request_id", "appid", "uid", "explode(array_distinct(iids)) AS iid"
    )


def fetch_actions(
    requests: DataFrame, engines: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return all actions by each request's user on the requested items."""
    history = _requested_items(requests, engines).join(actions, ["appid", "uid", "iid"])
    return history.select("request_id", "uid", "iid", "action", "t", "v")


def fetch_item_actions(
    requests: DataFrame, engines: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return all actions on any requested item, with each user's ``user_rank`` among that item's users.

    Ranking a popular item's users is spread across many tasks to avoid skew.
    """
    item_keys = _requested_items(requests, engines).select("appid", "iid").distinct()
    history = join_summary(
        actions, item_keys, ["appid", "iid"], "left_semi"
    ).withColumn("item", F.struct("appid", "iid"))
    ranks = with_position(history.select("item", "uid").distinct(), "item", ["uid"])
    return history.join(ranks, ["item", "uid"]).selectExpr(
        "appid",
        "iid",
        "position AS user_rank",
        "uid",
        "action",
        "t",
        "latlng",
        "v",
        "price",
    )


def rank_by_recency(
    requests: DataFrame, engines: DataFrame, items: DataFrame
) -> DataFrame:
    """Rank each request's items by start time, latest first, dropping unknown items."""
    matched = _requested_items(requests, engines).join(
        items.select("appid", "iid", "starttime"), ["appid", "iid"]
    )
    by_recency = Window.partitionBy("request_id").orderBy(
        F.desc_nulls_last("starttime"), "iid"
    )
    return matched.select(
        "request_id", F.row_number().over(by_recency).alias("rank"), "iid", "starttime"
    )


def spread_attributes(entities: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named attributes into prefixed columns, and leave the rest in ``other_attributes``."""
    columns = {
        ATTRIBUTE_PREFIX + name: F.col("attributes").getItem(name) for name in names
    }
    other_attributes = null_if_empty(
        F.map_filter("attributes", lambda name, _: ~name.isin(*names))
    )
    return entities.withColumns({**columns, "other_attributes": other_attributes}).drop(
        "attributes"
    )


def gather_attributes(entities: DataFrame) -> DataFrame:
    """Merge the non-null prefixed columns back into ``attributes``; the inverse of `spread_attributes`."""
    prefixed_columns = [
        name for name in entities.columns if name.startswith(ATTRIBUTE_PREFIX)
    ]
    names = F.array(
        *(F.lit(name.removeprefix(ATTRIBUTE_PREFIX)) for name in prefixed_columns)
    )
    values = F.array(
        *(F.col("`{}`".format(name.replace("`", "``"))) for name in prefixed_columns)
    )
    non_null = F.map_filter(
        F.map_from_arrays(names, values), lambda _, value: value.isNotNull()
    )
    attributes = null_if_empty(
        F.map_concat(non_null, F.coalesce("other_attributes", F.create_map()))
    )
    return entities.withColumn("attributes", attributes).drop(
        "other_attributes", *prefixed_columns
    )


def count_rows_per_app(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row ``count`` per ``table_name`` and ``appid``, omitting apps with no rows in a table."""
    counts = (
        df.groupBy("appid").count().withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
