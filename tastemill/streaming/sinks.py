"""Helpers for starting streaming queries that resume from their checkpoints.

With a ``trigger_interval`` such as ``"30 seconds"``, a query runs until it is stopped. Without one, it
processes all currently available input and then terminates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemill.sources.warehouse import Warehouse

# Takes a micro-batch and an idempotency tag that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], None]


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def append_to_log(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    partition_by: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every row exactly once to the Parquet folder ``name`` using Spark's built-in file sink."""
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    return _start_query(
        writer.option("path", f"{warehouse.folder}/{name}"),
        warehouse,
        name,
        trigger_interval,
    )


def for_each_batch(
    df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, for processing that needs more than a plain append."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{name}-{batch_id}")
    )
    return _start_query(writer, warehouse, name, trigger_interval)


def with_forced_evaluation(handler: BatchHandler) -> BatchHandler:
    """Materialize every batch, even a replay that ``handler`` skips, since streaming state commits only on evaluation."""

    def materialize_and_process(batch_df: DataFrame, tag: str) -> None:
        batch_df.persist().count()
        try:
            handler(batch_df, tag)
        finally:
            batch_df.unpersist()

    return materialize_and_process


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its error if it fails. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
