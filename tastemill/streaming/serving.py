"""Micro-batch handler for serving recommendation requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.operators import serving
from tastemill.sources.warehouse import Table
from tastemill.streaming.sinks import BatchHandler


def serve_requests(
    engines: DataFrame,
    load_model: Callable[[DataFrame], DataFrame],
    items: DataFrame,
    responses_table: Table,
    unanswered_table: Table,
) -> BatchHandler:
    """Return a handler that serves requests, calling ``load_model`` on each batch to get the current model."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        requests = serving.with_engine(batch_df, engines)
        responses = serving.answer(requests, load_model(batch_df), items).persist()
        try:
            responses_table.append(responses, tag)
            unanswered_table.append(serving.unanswered(requests, responses), tag)
        finally:
            responses.unpersist()

    return process_batch
