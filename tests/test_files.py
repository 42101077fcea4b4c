"""Text formats. The malformed lines in here are made up for the tests."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill.operators import models
from tastemill.operators.ratings import build_app_ratings
from tastemill.plans import files
from tastemill.plans.files_sql import PACKED_MODELS
from tastemill.sources import learnerfiles, textfiles
from tastemill.sources.appdata import AppData
from tests.support import (
    assert_same_rows,
    collect_by_key,
    from_epoch_millis,
    collect_ranked_items,
    run_sql,
    session_settings,
)


@pytest.fixture
def load(spark, tmp_path, out):
    """Return a function that writes {file name: lines} as text files and runs the loader for the given kind."""

    def write_and_load(kind, lines_by_file):
        for name, lines in lines_by_file.items():
            folder = tmp_path / "in" / "batch_id=1" / "appid=7" / f"file_name={name}"
            folder.mkdir(parents=True)
            (folder / "part").write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
        return files.load_files(spark, str(tmp_path / "in"), out.folder, kind=kind)

    return write_and_load


def read_reject_reasons(out, table_name):
    return collect_by_key(out.table(table_name).read(), "line", "reason")


def test_user_lines_are_parsed_without_unescaping_or_trimming(load, out):
    expected_rejects = {
        "": "too few fields",
        "u\t1": "too few fields",
        "\t1\t5": "bad uid",
        "u\t-1\t5": "bad appid",
        "u\t1\t5\r": "bad ct",
    }
    users = load(
        "users",
        {"users.tsv": ['"NONE\\ \t007\t-5\textra', "NONE\t1\t0", *expected_rejects]},
    )
    assert sorted(
        map(
            tuple,
            users.selectExpr("line_id", "appid", "uid", "unix_millis(ct)").collect(),
        )
    ) == [
        (1, 7, '"NONE\\ ', -5),
        (2, 1, "NONE", 0),
    ]
    assert read_reject_reasons(out, "bad_users_lines") == expected_rejects


def test_item_lines_support_lists_and_nulls(load, out):
    expected_rejects = {
        "i\ta\t1\tnone\t5\tNONE\tNONE": "bad starttime",
        "i\ta\t1\t5\tNONE\t5\ttrue": "bad ct",
        "i\ta\t1\t5\t5\t5\t1": "bad inactive",
    }
    items = load(
        "items",
        {
            "items.tsv": [
                "i\t,b,, a,b\t1\tNONE\t5\t9\tTRUE",
                "j\t\t1\t1\t5\tNONE\tNONE",
                *expected_rejects,
            ]
        },
    )
    assert collect_by_key(items, "iid", "itypes") == {"i": ["b", " a", "b"], "j": []}
    assert collect_by_key(items, "starttime", "endtime", "inactive") == {
        (None, from_epoch_millis(9)): True,
        (from_epoch_millis(1), None): None,
    }
    assert read_reject_reasons(out, "bad_items_lines") == expected_rejects


def test_lines_are_numbered_in_file_order_across_splits(spark, load):
    lines = [f"view\tu\ti\t{line_id}\tNONE" for line_id in range(1, 301)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actions = load("actions", {"actions.tsv": lines})
    assert collect_by_key(actions, "appid", "line_id", "t") == {
        (7, line_id): from_epoch_millis(line_id) for line_id in range(1, 301)
    }


def test_item_documents_require_valid_json_and_field_types(load, out):
    base_doc = {"_id": "1_1_x", "appid": 1, "ct": 5, "itypes": []}
    custom_attributes = {
        "ca_a": "flat",
        "ca_ca_b": "kept",
        "ca_n": 1,
        "attributes": {"a": "nested", "ca_b": 2},
    }
    valid_docs = [
        {**base_doc, "price": None},
        {
            **base_doc,
            "_id": "1_y",
            "lnglat": [10, 20.5],
            "price": 1e2,
            **custom_attributes,
        },
    ]
    invalid_fields = dict(
        appid="1",
        ct=5.0,
        itypes=["a", None],
        endtime=10**13,
        lnglat=[1],
        price="1",
        attributes=[],
    )
    expected_rejects = {
        json.dumps({**base_doc, name: value}): f"bad {name}"
        for name, value in invalid_fields.items()
    }
    expected_rejects |= {
        json.dumps({**base_doc, "_id": "11_x"}): "_id is not of this app"
    }
    trailing_garbage_lines = [
        json.dumps(base_doc) + suffix for suffix in ("x", "]", ",1", "{}")
    ]
    expected_rejects |= dict.fromkeys(
        [*trailing_garbage_lines, "[]", "{", ""], "not a JSON object"
    )

    items = load(
        "item_documents",
        {"items.json": [*map(json.dumps, valid_docs), *expected_rejects]},
    )
    assert collect_by_key(items, "iid", "price", "latlng") == {
        ("1_x", None): None,
        ("y", 100): {"lat": 20.5, "lng": 10},
    }
    assert collect_by_key(items, "iid", "attributes") == {
        "1_x": None,
        "y": [("a", "nested"), ("ca_b", "kept")],
    }
    assert read_reject_reasons(out, "bad_item_documents") == expected_rejects


def test_only_numeric_action_codes_are_recoded(load, out):
    cases = [
        (0, 4, ("rate", 4, True)),
        (1, 1, ("like", None, True)),
        (1, 0, ("dislike", None, True)),
        (1, 2, ("1", 2, False)),
        (1, None, ("1", None, False)),
        (2, 3, ("view", 3, True)),
        (3, None, ("viewDetails", None, True)),
        (4, None, ("conversion", None, True)),
        (9, None, ("9", None, False)),
        ("2", None, ("2", None, False)),
        (0, 2**31, None),
        (True, None, None),
    ]
    lines = [
        json.dumps(dict(appid=1, uid="1_1_u", iid="2_i", t=0, action=action, v=v))
        for action, v, _ in cases
    ]
    migrated = (
        load("legacy_actions", {"old_actions.json": lines}).orderBy("line_id").collect()
    )
    assert [(row.action, row.v, row.recoded) for row in migrated] == [
        expected for *_, expected in cases if expected
    ]
    assert {(row.uid, row.iid) for row in migrated} == {("1_u", "2_i")}
    report = collect_by_key(out.table("migration_report").read(), "recoded_to", "count")
    assert report == {None: 4} | dict.fromkeys(
        ["rate", "like", "dislike", "view", "viewDetails", "conversion"], 1
    )


INDEXES = {
    "users_index.tsv": ["1\tann", "1\tlater", "2\tbob\textra"],
    "items_index.tsv": ["1\ta\tx,y", "2\tb\t", "3\ta\tz", "01\tc\tx"],
}


def test_prediction_import_maps_indexes_to_ids(load, out):
    prediction_lines = [
        "1\t[1:0.5,2:2.0E-4,3:0.75,01:-1,2:NaN,9:1]",
        "2\t[1:1]",
        "1 [1:1]",
        "1\t[]",
    ]
    predictions = load("predictions", {**INDEXES, "predicted.tsv": prediction_lines})
    assert collect_ranked_items(predictions, "uid") == {"ann": ["a", "b", "c"]}
    assert collect_by_key(predictions, "iid", "score") == {
        "a": 0.75,
        "b": 2e-4,
        "c": -1,
    }
    model = models.unpack_lists(out.table("imported_predictions").read())
    assert collect_by_key(model, "iid", "itypes") == {"a": ["z"], "b": [], "c": ["x"]}
    assert read_reject_reasons(out, "skipped_predictions") == {
        "2\tbob\textra": "malformed line",
        "1 [1:1]": "malformed line",
        "2\t[1:1]": "unknown user index",
        "2:NaN": "bad score",
        "9:1": "unknown item index",
    }


def test_imported_similarities_are_symmetric(load, out):
    expected_rejects = {
        "1\t3\t0.9": "same item twice",
        "1\t9\t0.9": "unknown item index",
        "1\t2\t.5": "bad score",
        "1\t2": "malformed line",
    }
    similarities = load(
        "similarities",
        {
            **INDEXES,
            "similar.tsv": ["1\t2\t0.1", "2\t3\t0.4", "01\t1\t0.2", *expected_rejects],
        },
    )
    assert collect_ranked_items(similarities, "iid", "simiid") == {
        "a": ["b", "c"],
        "b": ["a"],
        "c": ["a"],
    }
    assert read_reject_reasons(out, "skipped_similarities") == expected_rejects


def test_exported_rows_round_trip_or_are_quarantined(spark, awkward_dir, out):
    data = AppData(spark, awkward_dir)
    files.export_appdata(spark, awkward_dir, out.folder)
    quarantined_counts = collect_by_key(
        out.table("unexportable_rows").read().groupBy("file_name").count(),
        "file_name",
        "count",
    )
    for kind, original in {
        "users": data.users,
        "items": data.items,
        "actions": data.actions,
    }.items():
        reloaded = files.load_files(
            spark, f"{out.folder}/exported_appdata", out.folder, kind=kind
        ).drop("line_id")
        rejects = out.table(f"bad_{kind}_lines").read()
        file_name = f"{kind}.tsv"
        truncated_timestamps = {
            name: F.timestamp_millis(F.unix_millis(name))
            for name, dtype in reloaded.dtypes
            if dtype == "timestamp"
        }
        original = original.withColumns(truncated_timestamps).select(reloaded.columns)
        assert rejects.isEmpty() and reloaded.exceptAll(original).isEmpty()
        assert original.exceptAll(reloaded).count() == quarantined_counts[file_name]


@pytest.mark.parametrize(
    ("export", "folder", "file_format"),
    [
        (files.export_appdata, "exported_appdata", "text"),
        (files.export_model, "exported_models", "parquet"),
    ],
)
def test_direct_read_returns_only_latest_export(
    spark, sample_dir, awkward_dir, out, export, folder, file_format
):
    export(spark, sample_dir, out.folder)
    latest_count = export(spark, awkward_dir, out.folder).count()
    assert (
        spark.read.load(f"{out.folder}/{folder}", file_format).count() == latest_count
    )
    assert latest_count == export(spark, awkward_dir).count()


def test_imports_predictions_written_alongside_exported_indexes(
    spark, awkward_dir, out
):
    lines = files.export_learner_files(spark, awkward_dir, out.folder)
    rating_row = lines.filter("file_name = 'ratings.csv'").first()
    user_idx, item_idx, _ = rating_row.line.split(",")
    predictions_dir = Path(
        out.folder, "learner_files", "engineid=4", "appid=1", "file_name=predicted.tsv"
    )
    predictions_dir.mkdir()
    (predictions_dir / "part").write_text(f"{user_idx}\t[{item_idx}:0.5]\n")
    imported = files.load_files(
        spark, f"{out.folder}/learner_files", kind="predictions"
    )
    assert collect_by_key(imported, "uid", "iid", "score") == {
        (rating_row.uid, rating_row.iid): 0.5
    }


def test_models_round_trip_through_json_export(spark, awkward_dir):
    exported = files.export_model(spark, awkward_dir, file_format="json")
    assert_same_rows(exported.toArrow(), run_sql(awkward_dir, PACKED_MODELS))


def test_indexed_ratings_map_back_to_original_ratings(spark, awkward_dir, out):
    data = AppData(spark, awkward_dir)
    files.prepare_learner_input(spark, awkward_dir, out.folder)
    restored = out.table("indexed_ratings").read()
    for entity_type in ("user", "item"):
        index = (
            out.table(f"{entity_type}s_index")
            .read()
            .withColumnRenamed("idx", f"{entity_type}_idx")
        )
        restored = restored.join(index, ["appid", f"{entity_type}_idx"])
    index = learnerfiles.read_index(
        textfiles.read_lines(spark, f"{out.folder}/learner_indexes"), "users_index.tsv"
    )
    text_index = index.rows.selectExpr("batch_id", "bigint(index)", "entity.id")
    assert index.rejects.isEmpty() and not text_index.isEmpty()
    assert text_index.subtract(
        out.table("users_index").read().select("appid", "idx", "uid")
    ).isEmpty()
    expected = build_app_ratings(data.users, data.items, data.actions)
    assert_same_rows(restored.select(expected.columns).toArrow(), expected.toArrow())
