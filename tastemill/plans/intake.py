"""Job that consolidates users, items and actions from all sources into one warehouse and trains on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import entities
from tastemill.operators.ranking import latest_per_key
from tastemill.plans import files, neighbourhoods, streams
from tastemill.session import run_concurrently
from tastemill.sources.appdata import STORED_TABLES, AppData
from tastemill.sources.scratch import materialize
from tastemill.sources.warehouse import APP_PARTITION_COLUMNS, Warehouse
from tastemill.streaming.entities import (
    change_log_table,
    log_call_changes,
    log_hit_changes,
)


def train_from_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    **settings,
) -> DataFrame:
    """Ingest stored tables, files, streamed calls and pixel hits, then train the item similarity model on the result.

    Afterwards any other job can use ``out_dir`` as its data directory. Streams resume from their checkpoints and the
    other sources are read in their current state, so reruns pick up new data without ingesting anything twice.
    ``settings`` are passed to `train_similar_items`.
    """
    out = Warehouse(spark, out_dir)
    ingest_all_sources(AppData(spark, data_dir), out, files_per_batch)
    return neighbourhoods.train_similar_items(spark, out.folder, out.folder, **settings)


def ingest_all_sources(
    data: AppData, out: Warehouse, files_per_batch: int | None = None
) -> None:
    """Update the users, items and actions in ``out`` from all sources in ``data``.

    Files only insert users and items missing from the stored tables. Calls and hits are then applied in the order
    received, with calls applied before hits when timestamps tie. Each source has its own quarantine table.
    """
    out.build_on(data.folder)
    stream_config = streams.StreamConfig(data, out, files_per_batch)
    resources = list(entities.ID_COLUMNS)
    call_change_logs = {
        name: change_log_table(out.table(f"{name}_changed_by_calls"), name)
        for name in resources
    }
    hit_change_logs = {
        name: change_log_table(out.table(f"{name}_changed_by_hits"), name)
        for name in resources
    }
    quarantine = out.table("refused_entity_calls")
    file_kinds = ("users", "items", "item_documents", "actions", "legacy_actions")
    tasks = [
        *(partial(files.LOADERS[kind], data.lines, out) for kind in file_kinds),
        partial(
            stream_config.handle,
            "entity_calls",
            "api_calls",
            log_call_changes(data.apps, call_change_logs, quarantine),
        ),
        partial(
            stream_config.handle,
            "entity_hits",
            "pixel_hits",
            log_hit_changes(data.apps, hit_change_logs),
        ),
        *(
            partial(
                stream_job,
                data.spark,
                data.folder,
                out.folder,
                files_per_batch=files_per_batch,
            )
            for stream_job in (streams.stream_actions, streams.stream_pixel_actions)
        ),
    ]
    users, items, documents, *_ = run_concurrently(data.spark, tasks)
    file_records = {
        "users": users,
        "items": documents.unionByName(items, allowMissingColumns=True),
    }

    def publish(resource: str) -> None:
        table_name = STORED_TABLES[resource]
        key = entities.entity_key(resource)
        calls = call_change_logs[resource].read().withColumn("by_hit", F.lit(False))
        hits = hit_change_logs[resource].read().withColumn("by_hit", F.lit(True))
        latest = materialize(
            latest_per_key(
                calls.unionByName(hits), key, ["received", "by_hit", "call_id"]
            )
        )
        base_records = entities.insert_missing(
            data.delivered(table_name), file_records[resource], key
        )
        out.table(table_name, APP_PARTITION_COLUMNS).replace(
            entities.upsert_entities(base_records, latest, key)
        )

    run_concurrently(data.spark, (partial(publish, resource) for resource in resources))
