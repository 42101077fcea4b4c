"""Tests that rerunning a job against the same warehouse ingests new data. App keys and files are synthetic."""

import pyarrow.parquet as pq
import pytest

from tastemill.defaults import AS_OF
from tastemill.operators import pair_updates
from tastemill.plans import catalog, ingestion, intake, similarity, streams
from tastemill.plans.baselines import train_popular
from tastemill.sources import warehouse
from tastemill.sources.appdata import SCHEMAS, AppData
from tests.support import (
    create_arrow_table,
    collect_by_key,
    from_epoch_millis,
    collect_ranked_items,
)


@pytest.fixture
def add(spark, tmp_path):
    """Return a function that appends a Parquet file to each given table and returns the data directory.

    The directory is seeded with one app, two users and two items.
    """

    def append_rows(**tables):
        for name, rows in tables.items():
            table_dir = tmp_path / "data" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(name, rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        return str(tmp_path / "data")

    append_rows(**dict.fromkeys(SCHEMAS, []))
    items = [(1, iid, AS_OF, ["stored"]) for iid in "ab"]
    append_rows(
        apps=[(1, "test-key", "shop", "UTC")],
        app_users=[(1, "ann"), (1, "bob")],
        catalog_items=items,
    )
    return append_rows


def make_like(uid, iid, epoch_millis=0, appid=1):
    return appid, "like", uid, iid, from_epoch_millis(epoch_millis)


def make_call(call_id, resource, verb="POST", entity_id=None, **form):
    return (
        call_id,
        from_epoch_millis(0),
        verb,
        resource,
        entity_id,
        {"appkey": "test-key", **form},
    )


def make_hit(hit_id, path, query):
    return hit_id, from_epoch_millis(0), f"/p/{path}.png?appkey=test-key&{query}"


def test_sync_actions_picks_up_new_source_rows(spark, add, out):
    data_dir = add(
        user_actions=[make_like("ann", "a")],
        api_calls=[make_call(1, "actions", uid="bob", iid="a", action="view")],
    )
    assert ingestion.sync_actions(spark, data_dir, out.folder).count() == 2
    synced = ingestion.sync_actions(
        spark, add(user_actions=[make_like("ann", "b")]), out.folder
    )
    assert collect_by_key(synced, "uid", "iid", "action") == {
        ("ann", "a"): "like",
        ("ann", "b"): "like",
        ("bob", "a"): "view",
    }


def test_next_model_includes_streamed_calls_and_hits_exactly_once(spark, add):
    calls = [make_call(1, "actions", uid="bob", iid="a", action="view")]
    data_dir = add(
        api_calls=calls, pixel_hits=[make_hit(1, "actions/u2i/like", "uid=ann&iid=b")]
    )
    for job in (
        streams.stream_actions,
        ingestion.ingest_actions,
        streams.stream_pixel_actions,
    ):
        job(spark, data_dir, data_dir)
    assert AppData(spark, data_dir).actions.count() == 2
    assert collect_by_key(train_popular(spark, data_dir), "uid", "iid", "score") == {
        ("ann", "a"): 3,
        ("bob", "b"): 4,
    }


def test_single_stream_logs_accepted_and_rejected_submissions(spark, add, out):
    assert streams.stream_actions(spark, add(), out.folder).isEmpty()
    calls = [
        make_call(1, "actions", uid="bob", iid="a", action="view"),
        make_call(2, "actions", uid="bob", action="view"),
    ]
    hits = [
        make_hit(1, "actions/u2i/like", "uid=ann&iid=b"),
        make_hit(2, "elsewhere", ""),
        make_hit(3, "users", "uid=cy"),
    ]
    data_dir = add(api_calls=calls, pixel_hits=hits)
    assert collect_by_key(
        streams.stream_actions(spark, data_dir, out.folder), "call_id", "iid"
    ) == {1: "a"}
    assert collect_by_key(
        streams.stream_pixel_actions(spark, data_dir, out.folder), "hit_id", "iid"
    ) == {1: "b"}
    call_log, hit_log = (
        spark.read.parquet(f"{out.folder}/streamed_{name}")
        for name in ("actions", "pixel_actions")
    )
    assert collect_by_key(call_log, "call_id", "outcome", "refusal.faults") == {
        (1, "accepted"): None,
        (2, "refused"): ["iid"],
    }
    assert collect_by_key(hit_log, "hit_id", "refusal.reason") == {
        1: None,
        2: "unknown path",
    }


def test_all_sources_merge_into_one_store_across_runs(spark, add, out):
    lines = [
        ("users.tsv", "cy\t1\t0"),
        ("items.tsv", "a\tloaded\t1\tNONE\t0\tNONE\tNONE"),
        ("items.tsv", "c\tearly\t1\tNONE\t0\tNONE\tNONE"),
        ("items.json", '{"_id": "1_c", "appid": 1, "ct": 0, "itypes": ["late"]}'),
        ("actions.tsv", "like\tcy\ta\t0\tNONE"),
        (
            "old_actions.json",
            '{"appid": 1, "action": 2, "uid": "1_cy", "iid": "1_d", "t": 0}',
        ),
    ]
    data_dir = add(
        user_actions=[make_like("ann", "a"), make_like("bob", "a")],
        file_lines=[(line_id, 1, 1, *line) for line_id, line in enumerate(lines)],
        api_calls=[
            make_call(7, "items", iid="d", itypes="called"),
            make_call(8, "actions", uid="ann", iid="d", action="view"),
        ],
        pixel_hits=[
            make_hit(1, "items", "iid=d&itypes=hit"),
            make_hit(2, "actions/u2i/view", "uid=dee&iid=d"),
        ],
    )
    assert intake.train_from_all_sources(spark, data_dir, out.folder).isEmpty()

    add(
        pixel_hits=[make_hit(3, "users", "uid=dee")],
        api_calls=[make_call(9, "items", "DELETE", "b")],
    )
    model = intake.train_from_all_sources(
        spark, add(user_actions=[make_like("ann", "c")]), out.folder
    )
    assert collect_ranked_items(model, "iid", "simiid") == {"a": ["d"], "d": ["a"]}
    store = AppData(spark, out.folder)
    assert collect_by_key(store.items, "iid", "itypes") == {
        "a": ["stored"],
        "c": ["late"],
        "d": ["hit"],
    }
    assert tuple(catalog.app_counts(spark, out.folder).first()) == (1, 4, 3, 7)


def test_pair_sum_refresh_processes_only_users_with_new_actions(
    spark, add, out, monkeypatch
):
    history = [make_like("ann", "a"), make_like("ann", "b"), make_like("bob", "a")]
    similarity.refresh_pair_stats(spark, add(user_actions=history), out.folder)
    processed_keys = []
    pair_sum_changes = pair_updates.pair_sum_changes

    def spy_pair_sum_changes(old_ratings, new_ratings, axis):
        processed_keys.extend(collect_by_key(new_ratings, "uid", "iid", "rating"))
        return pair_sum_changes(old_ratings, new_ratings, axis)

    monkeypatch.setattr(pair_updates, "pair_sum_changes", spy_pair_sum_changes)
    changed = similarity.refresh_pair_stats(
        spark, add(user_actions=[make_like("bob", "b")]), out.folder
    )
    assert list(map(tuple, changed.collect())) == [
        (1, "a", "b", 2, 8, 8, 32, 32, 32, False)
    ]
    assert sorted(processed_keys) == [("bob", "a"), ("bob", "b")]


def test_purge_rewrites_only_affected_tables_and_reports_leftover_files(
    spark, add, out
):
    catalog.purge_deleted_apps(
        spark,
        add(user_actions=[make_like("ann", "a"), make_like("ann", "a", appid=2)]),
        out.folder,
    )
    assert (
        out.table("user_actions").read().count() == 1
        and not out.table("app_users").exists()
    )
    assert collect_by_key(out.table("purge_leftovers").read(), "appid", "file")[
        2
    ].endswith("user_actions.parquet/1.parquet")
