"""Streams end with the same rows as their SQL, however the input arrives and wherever they are stopped."""

import random
from contextlib import nullcontext
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.defaults import AS_OF
from tastemill.plans import ingestion_sql, serving_sql, streams, streams_sql
from tastemill.sources import warehouse
from tastemill.sources.appdata import SCHEMAS
from tastemill.sources.livemodels import ModelRegistry
from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    from_epoch_millis,
    collect_ranked_items,
    run_as_futures,
    run_sql,
)

# Each job's source, its expected rows, and the table, if any, whose commit of the second batch fails once.
STREAMS = {
    streams.stream_actions: ("api_calls", ingestion_sql.ACCEPTED_ACTIONS, None),
    streams.stream_pixel_actions: ("pixel_hits", ingestion_sql.PIXEL_ACTIONS, None),
    streams.stream_entities: (
        "api_calls",
        streams_sql.CURRENT_ENTITIES,
        "streamed_items",
    ),
    streams.stream_ratings: (
        "user_actions",
        streams_sql.CURRENT_RATINGS,
        "streamed_ratings",
    ),
    streams.stream_popular_items: (
        "user_actions",
        streams_sql.ITEM_POPULARITY,
        "item_popularity",
    ),
    streams.stream_requests: (
        "rec_requests",
        serving_sql.ALL_ANSWERS,
        "streamed_unanswered",
    ),
}


def setup_stream_source(folder, source, tables):
    """Write the static tables, and return a function that adds one more file to the source."""
    (folder / f"{source}.parquet").mkdir(parents=True)
    for name in SCHEMAS.keys() - {source}:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )

    def add_file(number, rows):
        pq.write_table(
            create_arrow_table(source, rows),
            folder / f"{source}.parquet" / f"{number}.parquet",
        )

    return add_file


@pytest.fixture(scope="module")
def after_a_crash(spark, tmp_path_factory):
    failing = {table for *_, table in STREAMS.values()}
    append = warehouse.Table.append
    root = tmp_path_factory.mktemp("streams")

    def append_or_crash(table, rows, tag, *fold):
        name = table.path.rpartition("/")[2]
        if name in failing and tag.endswith("-1"):
            failing.remove(name)
            raise OSError("made-up crash")
        return append(table, rows, tag, *fold)

    def run(job):
        source = STREAMS[job][0]
        tables = awkward.tables()
        folder = root / job.__name__
        rows = random.Random(0).sample(tables[source], len(tables[source]))
        add_file = setup_stream_source(folder, source, tables)
        start = partial(job, spark, str(folder), str(folder / "out"), files_per_batch=1)
        add_file(0, rows[0::3])
        add_file(1, rows[1::3])
        with (
            pytest.raises(StreamingQueryException, match="made-up crash")
            if STREAMS[job][2]
            else nullcontext()
        ):
            start()
        add_file(2, rows[2::3])
        start()
        return start().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse.Table, "append", append_or_crash)
        patch.setattr(warehouse, "MAX_PIECES", 2)
        return run_as_futures({job: partial(run, job) for job in STREAMS})


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_a_crash_and_restarts_change_nothing(
    job, after_a_crash, awkward_dir
):
    assert_same_rows(after_a_crash[job].result(), run_sql(awkward_dir, STREAMS[job][1]))


def test_each_batch_is_answered_from_the_model_live_then(spark, tmp_path, out):
    tables = {
        "engines": [{"engineid": 1, "appid": 1, "kind": "itemrec"}],
        "catalog_items": [{"appid": 1, "iid": "old"}, {"appid": 1, "iid": "new"}],
        "stored_scores": [(1, "me", "old", 1.0, [])],
    }
    add_file = setup_stream_source(tmp_path / "in", "rec_requests", tables)

    def ask(number):
        add_file(
            number,
            [
                {
                    "request_id": number,
                    "received": AS_OF,
                    "engineid": 1,
                    "uid": "me",
                    "n": 5,
                }
            ],
        )
        return collect_ranked_items(
            streams.stream_requests(spark, str(tmp_path / "in"), out.folder),
            "request_id",
        )

    assert ask(1) == {1: ["old"]}
    ModelRegistry(out).publish(
        create_df(spark, "stored_scores", [(1, "me", "new", 1.0, [])]), [1], AS_OF
    )
    assert ask(2) == {1: ["old"], 2: ["new"]}


def test_a_batch_replayed_after_its_popularity_was_written_counts_once(
    spark, tmp_path, out, monkeypatch
):
    tables = {"app_users": [(1, "me")], "catalog_items": [(1, "thing")]}
    add_file = setup_stream_source(tmp_path / "in", "user_actions", tables)
    merge = warehouse.KeyedTable.merge

    def rate(number, stars):
        add_file(
            number,
            [
                {
                    "appid": 1,
                    "uid": "me",
                    "iid": "thing",
                    "action": "rate",
                    "v": stars,
                    "t": from_epoch_millis(number),
                }
            ],
        )
        return list(
            map(
                tuple,
                streams.stream_popular_items(
                    spark, str(tmp_path / "in"), out.folder
                ).collect(),
            )
        )

    def merge_then_crash(*arguments):
        merge(*arguments)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(warehouse.KeyedTable, "merge", merge_then_crash)
        rate(1, stars=5)
    assert rate(2, stars=2) == [(1, "thing", 1, 2)]
