from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastemill.defaults import AS_OF
from tastemill.sources import folders, scratch, warehouse
from tastemill.sources.livemodels import ModelRegistry
from tests.support import collect_by_key, create_df


def ids(table):
    return sorted(row.id for row in table.read().collect())


def scores(spark, **item_by_engine):
    return create_df(
        spark,
        "stored_scores",
        [
            (int(engine[1:]), "me", iid, 1.0, [])
            for engine, iid in item_by_engine.items()
        ],
    )


def test_failed_write_leaves_table_unchanged(spark, out):
    table = out.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('made-up failure'), id) AS id"
            )
        )
    assert ids(table) == [0, 1, 2]


def test_self_referencing_overwrite_keeps_previous_snapshot_readable(spark, out):
    table = out.table("numbers")
    snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 2] and snapshot_df.count() == 3


def test_empty_partitioned_table_preserves_schema(spark, out):
    empty_df = spark.range(0).selectExpr("id", "'x' AS `odd.name`")
    assert out.table("nothing", ["id"]).replace(empty_df).dtypes == empty_df.dtypes
    with pytest.raises(FileNotFoundError):
        out.table("never_written").read()


def test_replayed_merge_is_idempotent_after_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PIECES", 2)
    totals = warehouse.KeyedTable(
        out.table("totals"), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for tag in "aabcc":
        totals.merge(spark.range(2).withColumn("n", F.lit(1)), tag)
    assert collect_by_key(totals.read(), "id", "n") == {0: 3, 1: 3}
    assert len(totals.table.manifest().live) == 1


def test_snapshots_remain_readable_after_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PIECES", 2)
    table = out.table("numbers")
    snapshots = [table.append(spark.range(i, i + 1)) for i in range(3)]
    assert len(table.manifest().live) == 1 and [df.count() for df in snapshots] == [
        1,
        2,
        3,
    ]


def test_small_appends_do_not_rewrite_large_table(spark, out, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PIECES", 2)
    table = out.table("numbers")
    table.append(spark.range(3, 50_000))
    (large_segment,) = table.manifest().live
    for i in range(3):
        table.append(spark.range(i, i + 1))
    assert table.manifest().live[:-1] == [large_segment] and ids(table) == list(
        range(50_000)
    )


def test_atomic_file_creation_rejects_second_writer(spark, tmp_path):
    folders.create_file_atomically(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        folders.create_file_atomically(spark, f"{tmp_path}/1.json", "second")
    assert folders.read_last_match(spark, f"{tmp_path}/*.json") == "first"


def test_cleanup_skips_folders_not_owned_by_current_process(spark, tmp_path):
    assert not folders.remove_own_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_publish_updates_only_specified_engines(spark, out):
    registry = ModelRegistry(out)
    retrained_at = AS_OF + timedelta(hours=1)
    external_scores_df = scores(spark, e1="outside", e2="outside", e3="outside")
    registry.publish(scores(spark, e1="first", e2="first"), [1, 2], AS_OF)
    registry.publish(scores(spark, e1="second"), [1], retrained_at)
    assert collect_by_key(registry.read(external_scores_df), "engineid", "iid") == {
        1: "second",
        2: "first",
        3: "outside",
    }
    assert collect_by_key(registry.trainings.read(), "engineid", "trained_at") == {
        1: retrained_at,
        2: AS_OF,
    }

    registry.publish(scores(spark), [2], retrained_at)
    assert collect_by_key(registry.read(external_scores_df), "engineid", "iid") == {
        1: "second",
        3: "outside",
    }
    assert len(list(Path(out.folder, "models").iterdir())) == 2


def test_model_from_previous_process_is_retired_but_not_deleted(
    spark, out, monkeypatch
):
    registry = ModelRegistry(out)
    registry.publish(scores(spark, e1="first"), [1], AS_OF)
    first_run = registry.trainings.read().first().run
    monkeypatch.setattr(folders, "_own_folders", set())
    registry.publish(scores(spark, e1="second"), [1], AS_OF)
    assert collect_by_key(registry.retired.read(), "run", "retired_at") == {
        first_run: AS_OF
    }
    assert Path(out.folder, "models", first_run).exists()
