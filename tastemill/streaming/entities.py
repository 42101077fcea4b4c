"""Streaming updates to users and catalog items from API calls."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tastemill.operators import entities, ingest, pixel
from tastemill.session import run_concurrently
from tastemill.sources.warehouse import KeyedTable, Table
from tastemill.streaming.sinks import BatchHandler


class EntityLog:
    """A change log that tracks the current state of users or items.

    Each entity records the latest call that changed it, and deletes are retained as tombstones, so a
    late-arriving older call can neither overwrite nor restore it.
    """

    def __init__(self, table: Table, resource: str):
        self.resource = resource
        self._log = change_log_table(table, resource)

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize the log from ``snapshot_df`` unless it already exists. Snapshot rows count as older than any call."""
        if not self._log.table.exists():
            default_change_columns = (
                "timestamp(NULL) AS received",
                "bigint(NULL) AS call_id",
                "false AS deleted",
            )
            self._log.table.replace(
                snapshot_df.selectExpr("*", *default_change_columns)
            )

    def apply(self, calls: DataFrame, apps: DataFrame, tag: str) -> None:
        """Merge the upserts and deletes in ``calls`` into the log."""
        self._log.merge(entities.entity_changes(calls, apps, self.resource), tag)

    def read(self) -> DataFrame:
        """Return the current entities, excluding tombstones and change metadata."""
        return self._log.read().filter("NOT deleted").drop(*entities.CHANGE_COLUMNS)


def merge_entities(
    apps: DataFrame, logs: list[EntityLog], quarantine: Table
) -> BatchHandler:
    """Return a handler that merges calls into the entity logs and appends rejected calls to ``quarantine``."""

    def process_batch(calls: DataFrame, tag: str) -> None:
        validated_df = ingest.validate_calls(
            calls, apps, [log.resource for log in logs]
        )
        quarantine_rejected = partial(
            quarantine.append, ingest.rejected_calls(validated_df), tag
        )
        run_concurrently(
            calls.sparkSession,
            [
                quarantine_rejected,
                *(partial(log.apply, calls, apps, tag) for log in logs),
            ],
        )

    return process_batch


def log_call_changes(
    apps: DataFrame, logs: Mapping[str, KeyedTable], quarantine: Table
) -> BatchHandler:
    """Return a handler that merges upserts and deletes into each resource's change log, with no initial snapshot."""

    def process_batch(calls: DataFrame, tag: str) -> None:
        rejected_df = ingest.rejected_calls(
            ingest.validate_calls(calls, apps, list(logs))
        )
        merge_tasks = (
            partial(log.merge, entities.entity_changes(calls, apps, resource), tag)
            for resource, log in logs.items()
        )
        run_concurrently(
            calls.sparkSession,
            [partial(quarantine.append, rejected_df, tag), *merge_tasks],
        )

    return process_batch


def log_hit_changes(apps: DataFrame, logs: Mapping[str, KeyedTable]) -> BatchHandler:
    """Return a handler that merges users and items from pixel hits into the logs, using ``hit_id`` as ``call_id``."""

    def process_batch(hits: DataFrame, tag: str) -> None:
        validated_df = pixel.validate_hits(
            hits.withColumnRenamed("hit_id", "call_id"), apps, list(logs)
        )
        changes = {
            resource: entities.records_to_changes(
                ingest.RECORD_BUILDERS[resource](validated_df)
            )
            for resource in logs
        }
        merge_tasks = (
            partial(log.merge, changes[resource], tag) for resource, log in logs.items()
        )
        run_concurrently(hits.sparkSession, merge_tasks)

    return process_batch


def change_log_table(table: Table, resource: str) -> KeyedTable:
    """Return a keyed table that keeps the latest change for each user or item."""
    return KeyedTable(table, partial(entities.last_changes, resource=resource))
