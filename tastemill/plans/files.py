"""Jobs that load text files and document dumps into tables, and export tables for other systems.

The loaders take a DataFrame of lines, such as the one `tastemill.sources.textfiles.read_lines` returns for a directory.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import AS_OF, TOP_N
from tastemill.operators import models
from tastemill.operators.ratings import (
    build_app_ratings,
    get_seen_pairs,
    filter_eligible_items,
    get_engine_items,
    engine_ratings,
    engine_seen,
)
from tastemill.session import run_concurrently
from tastemill.sources import documents, learnerfiles, textfiles
from tastemill.sources.appdata import AppData
from tastemill.sources.livemodels import ModelRegistry
from tastemill.sources.textfiles import ValidationResult
from tastemill.sources.warehouse import APP_PARTITION_COLUMNS, Table, Warehouse

_INDEX_COLUMNS = {"users": ["uid"], "items": ["iid", "itypes"]}


def _store(result: ValidationResult, table: Table, quarantine: Table) -> DataFrame:
    writes = [
        partial(table.replace, result.rows),
        partial(quarantine.replace, result.rejects),
    ]
    return run_concurrently(table.spark, writes)[0]


def load_tab_separated(lines: DataFrame, out: Warehouse, kind: str) -> DataFrame:
    """Load ``users``, ``items`` or ``actions`` files into ``loaded_<kind>`` and ``bad_<kind>_lines``."""
    parsed = textfiles.parse_lines(lines, f"{kind}.tsv")
    return _store(
        parsed,
        out.table(f"loaded_{kind}", APP_PARTITION_COLUMNS),
        out.table(f"bad_{kind}_lines"),
    )


def load_item_documents(lines: DataFrame, out: Warehouse) -> DataFrame:
    """Load a dump of item documents into ``loaded_item_documents`` and ``bad_item_documents``."""
    parsed = documents.parse_items(lines)
    return _store(
        parsed,
        out.table("loaded_item_documents", APP_PARTITION_COLUMNS),
        out.table("bad_item_documents"),
    )


def migrate_legacy_actions(lines: DataFrame, out: Warehouse) -> DataFrame:
    """Migrate legacy action documents to use action names, and write them to ``migrated_actions``.

    Invalid lines go to ``bad_legacy_actions``, and ``migration_report`` counts the rows recoded to each action.
    """
    actions, rejects = documents.parse_legacy_actions(lines)
    recoded = ValidationResult(documents.recode_legacy_actions(actions), rejects)
    migrated = _store(
        recoded,
        out.table("migrated_actions", APP_PARTITION_COLUMNS),
        out.table("bad_legacy_actions"),
    )
    out.table("migration_report").replace(
        migrated.groupBy(F.expr("IF(recoded, action, NULL) AS recoded_to")).count()
    )
    return migrated


def import_predictions(lines: DataFrame, out: Warehouse, n: int = TOP_N) -> DataFrame:
    """Import a learner's predictions, one list per line, into ``imported_predictions`` and ``skipped_predictions``."""
    predictions, rejects = learnerfiles.read_predictions(lines, n)
    packed = ValidationResult(
        models.pack_lists(predictions.drop("batch_id"), ["line_id", "appid", "uid"]),
        rejects,
    )
    model = _store(
        packed, out.table("imported_predictions"), out.table("skipped_predictions")
    )
    return models.unpack_lists(model).select(
        "line_id", "rank", "appid", "uid", "iid", "score"
    )


def import_similarities(lines: DataFrame, out: Warehouse, n: int = TOP_N) -> DataFrame:
    """Import a learner's item similarities into ``imported_similarities`` and ``skipped_similarities``."""
    similarities, rejects = learnerfiles.read_similarities(lines, n)
    packed = ValidationResult(
        models.pack_lists(similarities, ["iid", "batch_id"]), rejects
    )
    model = _store(
        packed, out.table("imported_similarities"), out.table("skipped_similarities")
    )
    return models.unpack_lists(model).select(
        "batch_id", "iid", "rank", "simiid", "score"
    )


LOADERS: dict[str, Callable[[DataFrame, Warehouse], DataFrame]] = {
    "users": partial(load_tab_separated, kind="users"),
    "items": partial(load_tab_separated, kind="items"),
    "actions": partial(load_tab_separated, kind="actions"),
    "item_documents": load_item_documents,
    "legacy_actions": migrate_legacy_actions,
    "predictions": import_predictions,
    "similarities": import_similarities,
}


def load_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kind: str,
    numbered: bool = False,
) -> DataFrame:
    """Run the loader for one ``kind`` of file on the text files in ``data_dir``."""
    if kind not in LOADERS:
        raise ValueError(f"kind must be one of {sorted(LOADERS)}: {kind!r}")
    return LOADERS[kind](
        textfiles.read_lines(spark, data_dir, numbered), Warehouse(spark, out_dir)
    )


def export_appdata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each app's users, items and actions as TSV to ``exported_appdata``, and read the export back.

    Each export overwrites the previous one and can be loaded with `load_files`. Rows that the format can't represent
    go to ``unexportable_rows``.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    tables = {
        "users.tsv": data.users,
        "items.tsv": data.items,
        "actions.tsv": data.actions,
    }
    formatted = [
        textfiles.format_lines(df, file_name) for file_name, df in tables.items()
    ]
    combined = ValidationResult(
        *(reduce(DataFrame.union, parts) for parts in zip(*formatted))
    )
    export = partial(
        out.export, "exported_appdata", combined.rows, ("appid", "file_name"), "text"
    )
    return run_concurrently(
        spark,
        [export, partial(out.table("unexportable_rows").replace, combined.rejects)],
    )[0]


def export_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the live models to ``exported_models``, partitioned by engine, with one ranked list per subject.

    ``file_format`` is any Spark format that supports arrays, such as ``parquet``, ``orc`` or ``json``.
    """
    out = Warehouse(spark, out_dir)
    live_models = ModelRegistry(out).read(AppData(spark, data_dir).scores)
    return out.export(
        "exported_models",
        models.to_parallel_arrays(live_models),
        ("engineid",),
        file_format,
    )


def prepare_learner_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign dense indexes to users and items for a matrix learner, and count the ratings per user and item.

    Writes ``users_index`` and ``items_index``, plus ``indexed_ratings`` and ``indexed_seen``, which use those indexes.
    Both indexes are also exported to ``learner_indexes`` in the importers' text format, one batch per app, excluding
    ids that the format can't represent.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)

    def write_index(side: str, entities: DataFrame, id_column: str) -> DataFrame:
        index = out.table(f"{side}s_index").replace(
            models.index_ids(entities, id_column)
        )
        return index.selectExpr("appid", id_column, f"idx AS {side}_idx")

    def write_indexed_pairs(
        name: str, pairs: DataFrame, *value_columns: str
    ) -> DataFrame:
        indexed = pairs.join(users, ["appid", "uid"]).join(items, ["appid", "iid"])
        return out.table(name).replace(
            indexed.select("appid", "user_idx", "item_idx", *value_columns)
        )

    def write_index_files() -> None:
        writable = (
            out.table(f"{name}_index").read().filter(textfiles.is_writable(*columns))
            for name, columns in _INDEX_COLUMNS.items()
        )
        lines = learnerfiles.format_index_files(*writable, ["appid"]).withColumn(
            "batch_id", F.col("appid")
        )
        out.export("learner_indexes", lines, ("batch_id", "appid", "file_name"), "text")

    def count_ratings(side: str, index: DataFrame) -> DataFrame:
        keys = ["appid", f"{side}_idx"]
        counts = index.join(ratings.groupBy(keys).count(), keys, "left").toDF(
            "appid", "idx", "entity_id", "count"
        )
        return counts.selectExpr(
            "appid",
            f"'{side}' AS side",
            "entity_id",
            "idx",
            "coalesce(count, 0) AS ratings",
        )

    index_writes = [
        partial(write_index, "user", data.users.select("appid", "uid"), "uid"),
        partial(
            write_index, "item", data.items.select("appid", "iid", "itypes"), "iid"
        ),
    ]
    users, items = run_concurrently(spark, index_writes)
    matrix_writes = [
        partial(
            write_indexed_pairs,
            "indexed_ratings",
            build_app_ratings(data.users, data.items, data.actions),
            "rating",
        ),
        partial(write_indexed_pairs, "indexed_seen", get_seen_pairs(data.actions)),
    ]
    ratings, *_ = run_concurrently(spark, [*matrix_writes, write_index_files])
    return count_ratings("user", users).union(count_ratings("item", items))


def export_learner_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    at: datetime = AS_OF,
) -> DataFrame:
    """Export training files for an external learner to ``learner_files``, one directory per ``external`` engine.

    ``users_index.tsv`` and ``items_index.tsv`` index the engine's users and items, and the importers read them
    unchanged. ``ratings.csv``, ``seen.csv`` and ``recommend_items.csv`` (the items eligible as of ``at``) use those
    indexes. Users and items that the format can't represent go to ``unindexed_rows``. Returns the exported lines,
    read back and joined to their original ids.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    engines = data.engines.filter("algorithm = 'external'")
    partition_columns = ["engineid", "appid"]
    users = textfiles.validate_writable_rows(
        data.users.join(engines.select(partition_columns), "appid"), "users.tsv"
    )
    items = textfiles.validate_writable_rows(
        get_engine_items(engines, data.items.drop("attributes")), "items.tsv"
    )
    steps = [
        partial(
            models.index_ids,
            users.rows.select(*partition_columns, "uid"),
            "uid",
            "engineid",
        ),
        partial(models.index_ids, items.rows, "iid", "engineid"),
        partial(
            out.table("unindexed_rows").replace,
            users.rejects.union(items.rejects).distinct(),
        ),
    ]
    users, items, _ = run_concurrently(spark, steps)
    user_index = users.selectExpr("engineid", "uid", "idx AS user")
    item_index = items.selectExpr(*partition_columns, "iid", "idx AS item")

    def format_csv(file_name: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            *partition_columns, F.lit(file_name), F.concat_ws(",", *columns)
        )

    def build_indexed_pairs(build_pairs: Callable[..., DataFrame]) -> DataFrame:
        pairs = build_pairs(engines, data.users, data.items, data.actions)
        return pairs.join(user_index, ["engineid", "uid"]).join(
            item_index, ["engineid", "iid"]
        )

    files = [
        learnerfiles.format_index_files(users, items, partition_columns),
        format_csv(
            "ratings.csv", build_indexed_pairs(engine_ratings), "user", "item", "rating"
        ),
        format_csv("seen.csv", build_indexed_pairs(engine_seen), "user", "item"),
        format_csv("recommend_items.csv", filter_eligible_items(items, at), "idx"),
    ]
    lines = out.export(
        "learner_files",
        reduce(DataFrame.union, files),
        (*partition_columns, "file_name"),
        "text",
    )
    parsed = lines.withColumn(
        "f", F.expr(r"split(line, IF(file_name LIKE '%.tsv', '\t', ','))")
    ).selectExpr(
        "*",
        "IF(file_name IN ('users_index.tsv', 'ratings.csv', 'seen.csv'), bigint(f[0]), NULL) AS user",
        "IF(file_name = 'users_index.tsv', NULL, bigint(f[int(file_name IN ('ratings.csv', 'seen.csv'))])) AS item",
        "IF(file_name = 'ratings.csv', int(f[2]), NULL) AS rating",
        "IF(file_name = 'items_index.tsv', f[2], NULL) AS itypes_text",
    )
    with_ids = parsed.join(user_index, ["engineid", "user"], "left").join(
        item_index, [*partition_columns, "item"], "left"
    )
    return with_ids.select(
        "engineid", "file_name", "uid", "iid", "rating", "itypes_text", "line"
    )
