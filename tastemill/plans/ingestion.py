"""Jobs that parse raw API calls and pixel hits into users, items and actions, and update the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import entities, ingest, pixel
from tastemill.operators.ranking import latest_per_key
from tastemill.session import run_concurrently
from tastemill.sources.appdata import STORED_TABLES, AppData
from tastemill.sources.scratch import materialize
from tastemill.sources.warehouse import APP_PARTITION_COLUMNS, Warehouse


def _ingest(data: AppData, out: Warehouse, resource: str) -> DataFrame:
    """Validate a resource's calls and append those not yet ingested to its submissions or quarantine table."""
    # Actions have no custom attributes, so the raw form is not needed once they are accepted.
    pruned_form = F.expr("IF(resource = 'actions' AND size(faults) = 0, NULL, form)")
    validated = materialize(
        ingest.validate_calls(data.calls, data.apps, [resource]).withColumn(
            "form", pruned_form
        )
    )
    accepted = ingest.RECORD_BUILDERS[resource](validated)
    rejected = ingest.rejected_calls(validated)
    writes = [
        partial(
            out.table(f"submitted_{resource}", APP_PARTITION_COLUMNS).append_missing,
            accepted,
            "call_id",
        ),
        partial(out.table(f"refused_{resource}").append_missing, rejected, "call_id"),
    ]
    return run_concurrently(data.spark, writes)[0]


def ingest_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate submitted users and write ``submitted_users`` (one row per accepted call) and ``refused_users``."""
    return _ingest(AppData(spark, data_dir), Warehouse(spark, out_dir), "users")


def ingest_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate submitted items and write ``submitted_items`` (one row per accepted call) and ``refused_items``."""
    return _ingest(AppData(spark, data_dir), Warehouse(spark, out_dir), "items")


def ingest_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate submitted actions and append them idempotently to ``submitted_actions`` or ``refused_actions``."""
    return _ingest(AppData(spark, data_dir), Warehouse(spark, out_dir), "actions")


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each rejected submission with its invalid fields; ``refused_calls`` also stores the raw forms."""
    data = AppData(spark, data_dir)
    rejected = ingest.rejected_calls(ingest.validate_calls(data.calls, data.apps))
    return (
        Warehouse(spark, out_dir)
        .table("refused_calls")
        .replace(rejected)
        .drop("received", "form")
    )


def ingest_pixel_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route pixel hits to ``pixel_users``, ``pixel_items``, ``pixel_actions`` and ``refused_hits``.

    Returns one row per hit with an ``accepted`` flag and, for accepted hits, the parsed payload.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    validated = materialize(pixel.validate_hits(data.hits, data.apps))

    def write_accepted(resource: str) -> DataFrame:
        records = out.table(f"pixel_{resource}", APP_PARTITION_COLUMNS).replace(
            ingest.RECORD_BUILDERS[resource](validated, "hit_id")
        )
        return records.withColumn("resource", F.lit(resource))

    write_rejected = partial(
        out.table("refused_hits").replace, pixel.get_rejected_hits(validated)
    )
    outcomes, *accepted = run_concurrently(
        spark,
        [
            write_rejected,
            *(partial(write_accepted, resource) for resource in ingest.RESOURCES),
        ],
    )
    for records in accepted:
        outcomes = outcomes.unionByName(records, allowMissingColumns=True)
    payload_columns = (
        "appid",
        "uid",
        "iid",
        "action",
        "t",
        "v",
        "itypes",
        "latlng",
        "attributes",
    )
    return outcomes.selectExpr(
        "hit_id", "resource", "reason IS NULL AS accepted", *payload_columns
    )


def _sync_entities(data: AppData, out: Warehouse, resource: str) -> DataFrame:
    table_name = STORED_TABLES[resource]
    latest = materialize(
        entities.last_changes(
            entities.entity_changes(data.calls, data.apps, resource), resource
        )
    )
    merged = entities.upsert_entities(
        data.read(table_name), latest, entities.entity_key(resource)
    )
    return out.table(table_name, APP_PARTITION_COLUMNS).replace(merged)


def sync_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply user upserts and deletes in the order received, and publish ``app_users``."""
    return _sync_entities(AppData(spark, data_dir), Warehouse(spark, out_dir), "users")


def sync_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply item upserts and deletes in the order received, and publish ``catalog_items``."""
    return _sync_entities(AppData(spark, data_dir), Warehouse(spark, out_dir), "items")


def sync_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the union of the current stored actions and the accepted calls, counting each call once.

    Only the calls are written, as in `ingest_actions`. Jobs that use ``out_dir`` as their data directory read both.
    """
    out = Warehouse(spark, out_dir)
    out.build_on(data_dir)
    _ingest(AppData(spark, data_dir), out, "actions")
    return AppData(spark, out.folder).actions


def _update_existing(data: AppData, out: Warehouse, resource: str) -> DataFrame:
    table_name = STORED_TABLES[resource]
    key = entities.entity_key(resource)
    records = ingest.RECORD_BUILDERS[resource](
        ingest.validate_calls(data.calls, data.apps, [resource])
    )
    latest = latest_per_key(records, key, ["ct", "call_id"])
    return out.table(table_name, APP_PARTITION_COLUMNS).replace(
        entities.update_entities(data.read(table_name), latest, key)
    )


def update_known_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``catalog_items`` with submissions applied as updates only: unknown items are ignored."""
    return _update_existing(
        AppData(spark, data_dir), Warehouse(spark, out_dir), "items"
    )


def update_known_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``app_users`` with submissions applied as updates only: unknown users are ignored."""
    return _update_existing(
        AppData(spark, data_dir), Warehouse(spark, out_dir), "users"
    )
