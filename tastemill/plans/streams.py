"""Structured Streaming jobs over the input tables.

Each job processes all available input and returns its output table. When restarted with the same
``out_dir``, it resumes from its checkpoint. All jobs accept the `StreamConfig` settings as ``**pace``.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tastemill.operators import ingest, pixel
from tastemill.operators.entities import union_entities
from tastemill.operators.ratings import convert_actions_to_ratings, filter_actions
from tastemill.session import run_concurrently, get_partition_count
from tastemill.sources.appdata import AppData, read_logged_actions
from tastemill.sources.livemodels import ModelRegistry
from tastemill.sources.warehouse import APP_PARTITION_COLUMNS, Warehouse
from tastemill.streaming import entities, ratings, serving, sinks

STATE_GROUPS_PER_TASK = 128


@dataclass(frozen=True)
class StreamConfig:
    """A streaming job's input, output, micro-batch limit (``files_per_batch``) and trigger interval (``every``).

    Setting ``every`` keeps the job running after the available input is processed.
    """

    data: AppData
    out: Warehouse
    files_per_batch: int | None = None
    every: str | None = None

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.data.stream(table, self.files_per_batch)

    def log(
        self, name: str, validated: DataFrame, source_id_col: str, rejection: Column
    ) -> DataFrame:
        """Append validation results to the log ``name``, partitioned by ``outcome``; return its accepted actions."""
        outcomes = ingest.action_outcomes(validated, source_id_col, rejection)
        sinks.await_termination(
            sinks.append_to_log(outcomes, self.out, name, ["outcome"], self.every)
        )
        return read_logged_actions(
            self.out.spark, f"{self.out.folder}/{name}", source_id_col
        )

    def handle(self, name: str, table: str, handler: sinks.BatchHandler) -> None:
        """Run the streaming query ``name``, passing each micro-batch of an input table to ``handler``."""
        sinks.await_termination(
            sinks.for_each_batch(
                self.source(table), handler, self.out, name, self.every
            )
        )


def stream_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **pace
) -> DataFrame:
    """Validate incoming action calls and append them to ``streamed_actions``; ``outcome`` marks rejected rows."""
    stream = StreamConfig(AppData(spark, data_dir), Warehouse(spark, out_dir), **pace)
    validated = ingest.validate_calls(
        stream.source("api_calls"), stream.data.apps, ["actions"]
    )
    return stream.log(
        "streamed_actions", validated, "call_id", ingest.rejection_details()
    )


def stream_pixel_actions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **pace
) -> DataFrame:
    """Validate incoming pixel hits and append them to ``streamed_pixel_actions``; ``outcome`` marks rejected rows."""
    stream = StreamConfig(AppData(spark, data_dir), Warehouse(spark, out_dir), **pace)
    validated = pixel.validate_hits(stream.source("pixel_hits"), stream.data.apps)
    return stream.log(
        "streamed_pixel_actions", validated, "hit_id", pixel.hit_rejection_struct()
    )


def stream_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **pace
) -> DataFrame:
    """Apply incoming create and delete calls to ``streamed_users`` and ``streamed_items``."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    users, items = (
        entities.EntityLog(out.table(f"streamed_{name}", APP_PARTITION_COLUMNS), name)
        for name in ("users", "items")
    )
    run_concurrently(
        spark,
        [partial(users.start_from, data.users), partial(items.start_from, data.items)],
    )
    handler = entities.merge_entities(
        data.apps, [users, items], out.table("refused_streamed_entities")
    )
    StreamConfig(data, out, **pace).handle("entities", "api_calls", handler)
    return union_entities(users.read(), items.read())


def stream_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **pace
) -> DataFrame:
    """Upsert ratings from incoming actions into ``streamed_ratings``, handling late and duplicate actions."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    rating_table = ratings.rating_table(out.table("streamed_ratings"))
    StreamConfig(data, out, **pace).handle(
        "ratings",
        "user_actions",
        ratings.upsert_ratings(data.users, data.items, rating_table),
    )
    return rating_table.read()


def stream_popular_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_groups: int | None = None,
    **pace,
) -> DataFrame:
    """Update ``item_popularity`` from incoming actions; a changed rating replaces its previous contribution.

    Rating state is split into ``state_groups`` groups, and a micro-batch reads only the groups it affects. Aim for a
    few thousand ratings per group. The default count scales with the number of shuffle partitions. The count is
    persisted on the first run and cannot be changed afterwards.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    stream = StreamConfig(data, out, **pace)
    settings = out.table("item_popularity_settings")
    if not settings.exists():
        num_groups = state_groups or STATE_GROUPS_PER_TASK * get_partition_count(spark)
        settings.replace(
            spark.range(num_groups, num_groups + 1, numPartitions=1).toDF(
                "state_groups"
            )
        )
    incoming_ratings = filter_actions(
        convert_actions_to_ratings(stream.source("user_actions")),
        data.items,
        data.users,
    )
    deltas = ratings.compute_popularity_deltas(
        incoming_ratings, settings.read().first().state_groups
    )
    popularity = ratings.popularity_table(out.table("item_popularity"))
    sinks.await_termination(
        sinks.for_each_batch(
            deltas,
            sinks.with_forced_evaluation(popularity.merge),
            out,
            "popularity",
            stream.every,
        )
    )
    return popularity.read()


def stream_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **pace
) -> DataFrame:
    """Write responses for all request kinds to ``streamed_answers``, reading the live model for each micro-batch."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    responses = out.table("streamed_answers")
    unanswered = out.table("streamed_unanswered")
    registry = ModelRegistry(out)
    handler = serving.serve_requests(
        data.engines,
        partial(registry.read, data.scores),
        data.items,
        responses,
        unanswered,
    )
    StreamConfig(data, out, **pace).handle("requests", "rec_requests", handler)
    return responses.read()
