"""Input tables of the recommendation service. Schemas are declared here and never inferred."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.sources.folders import exists, is_file
from tastemill.sources.warehouse import Warehouse

_LATLNG = "latlng struct<lat:double,lng:double>"
_COMMON_ENTITY_FIELDS = f"{_LATLNG}, inactive boolean, attributes map<string,string>"

SCHEMAS = {
    "apps": "appid bigint, appkey string, display string, timezone string",
    "engines": (
        "engineid bigint, appid bigint, engine_name string, kind string, itypes array<string>, algorithm string, "
        "training_disabled boolean, view_value int, like_value int, dislike_value int, conversion_value int, "
        "conflict_policy string, unseen_only boolean, seen_actions array<string>, freshness int, "
        "freshness_unit bigint, serendipity int, dedup_attribute string, goal string"
    ),
    "app_users": f"appid bigint, uid string, ct timestamp, {_COMMON_ENTITY_FIELDS}",
    "catalog_items": (
        "appid bigint, iid string, ct timestamp, itypes array<string>, starttime timestamp, endtime timestamp, "
        f"price double, profit double, {_COMMON_ENTITY_FIELDS}"
    ),
    "user_actions": f"appid bigint, action string, uid string, iid string, t timestamp, {_LATLNG}, v int, price double",
    "api_calls": (
        "call_id bigint, received timestamp, verb string, resource string, entity_id string, form map<string,string>"
    ),
    "pixel_hits": "hit_id bigint, received timestamp, url string",
    "rec_requests": (
        "request_id bigint, received timestamp, engineid bigint, uid string, iids array<string>, n int, "
        f"itypes array<string>, {_LATLNG}, radius double, unit string, attributes array<string>"
    ),
    "stored_scores": "engineid bigint, subject string, iid string, score double, itypes array<string>",
    "stored_factors": "appid bigint, side string, entity_id string, features array<double>",
    "file_lines": "line_id bigint, batch_id bigint, appid bigint, file_name string, line string",
    "eval_saves": (
        "save_id bigint, evalid bigint, metricid bigint, algoid bigint, iteration int, splitset string, "
        "score double, iterations int, tuneid bigint, tune_loop int, paramset int"
    ),
}

# Maps each API resource to the table that stores it.
STORED_TABLES = {
    "users": "app_users",
    "items": "catalog_items",
    "actions": "user_actions",
}

# Tables that jobs ingest actions into, keyed by the id column used to deduplicate submissions across them.
INGESTED_ACTION_TABLES = {
    "call_id": ("submitted_actions", "streamed_actions"),
    "hit_id": ("pixel_actions", "streamed_pixel_actions"),
    None: ("loaded_actions", "migrated_actions"),
}


@cache
def _get_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _table_property(name: str) -> cached_property:
    return cached_property(lambda app_data: app_data.read(name))


def read_logged_actions(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read the accepted actions from a streaming log. Files of rejected submissions are pruned from the scan."""
    log_df = spark.read.schema(
        f"{id_column} bigint, {SCHEMAS['user_actions']}, outcome string"
    ).parquet(path)
    return log_df.filter("outcome = 'accepted'").drop("outcome")


@dataclass(frozen=True)
class AppData:
    """Reader for a folder that stores each input table as ``<name>.parquet``, either a file or a folder of files.

    If the folder is also used as a warehouse, a table published there overrides the source table, and the actions
    include everything submitted, streamed or loaded there. This lets one job's output feed the next job. A warehouse
    with an origin folder uses that folder's tables as its source tables.
    """

    spark: SparkSession
    folder: str

    apps = _table_property("apps")
    engines = _table_property("engines")
    users = _table_property("app_users")
    items = _table_property("catalog_items")
    calls = _table_property("api_calls")
    hits = _table_property("pixel_hits")
    requests = _table_property("rec_requests")
    scores = _table_property("stored_scores")
    factors = _table_property("stored_factors")
    lines = _table_property("file_lines")
    saves = _table_property("eval_saves")

    @cached_property
    def actions(self) -> DataFrame:
        """The union of stored and ingested actions."""
        return self.actions_from(lambda df: df)

    @cached_property
    def _store(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    @cached_property
    def _origin(self) -> "AppData | None":
        folder = self._store.origin()
        return folder and AppData(self.spark, folder)

    def read(self, name: str) -> DataFrame:
        """Read a table, selecting only the columns in its declared schema."""
        return self.read_whole(name).selectExpr(*_get_schema(name).names)

    def read_whole(self, name: str) -> DataFrame:
        """Read a table, including any extra columns added by the job that published it."""
        published_table = self._store.table(name)
        return (
            published_table.read() if published_table.exists() else self.delivered(name)
        )

    def delivered(self, name: str) -> DataFrame:
        """Read a source table, ignoring any version published by this folder's jobs."""
        if self._origin:
            return self._origin.read(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def added_actions(self, id_column: str | None) -> list[DataFrame]:
        """Read the `INGESTED_ACTION_TABLES` for ``id_column`` that exist in this folder or its origin."""
        action_dfs = self._origin.added_actions(id_column) if self._origin else []
        for table in map(self._store.table, INGESTED_ACTION_TABLES[id_column]):
            if not exists(self.spark, table.path):
                continue
            if table.exists():
                action_dfs.append(table.read())
            elif exists(self.spark, f"{table.path}/_spark_metadata"):
                action_dfs.append(
                    read_logged_actions(self.spark, table.path, id_column)
                )
        return action_dfs

    def action_parts(self) -> list[DataFrame]:
        """Return one DataFrame per action table."""
        return [
            self.read("user_actions"),
            *(
                df
                for id_column in INGESTED_ACTION_TABLES
                for df in self.added_actions(id_column)
            ),
        ]

    def actions_from(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``filter_fn`` to each of the `action_parts` and union the results, deduplicating submissions."""
        actions = filter_fn(self.read("user_actions"))
        purged_apps = self._store.table("purged_apps")
        empty_df = actions.limit(0)
        for id_column in INGESTED_ACTION_TABLES:
            action_dfs = [
                empty_df.unionByName(filter_fn(df), True)
                for df in self.added_actions(id_column)
            ]
            if id_column and len(action_dfs) > 1:
                action_dfs = [
                    reduce(DataFrame.unionByName, action_dfs).dropDuplicates(
                        [id_column]
                    )
                ]
            for df in action_dfs:
                df = (
                    df.join(purged_apps.read(), "appid", "left_anti")
                    if purged_apps.exists()
                    else df
                )
                actions = actions.union(df.select(actions.columns))
        return actions

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        if self._origin:
            return self._origin.stream(name, files_per_batch)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{name}.parquet"
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}" if is_file(self.spark, path) else path
        )
