"""Helpers for building small test tables and comparing results with DuckDB."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.defaults import AS_OF
from tastemill.operators import content
from tastemill.operators.ratings import TrainingData
from tastemill.sources.appdata import SCHEMAS

STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def from_epoch_millis(millis: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from dicts (missing columns become null) or tuples with a value for every column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_training_data(
    spark: SparkSession, ratings_by_user: dict[str, dict[str, int]]
) -> TrainingData:
    """Build training data for a single app from the given ratings, with every item eligible for recommendation."""
    rating_rows = [
        (1, uid, iid, rating)
        for uid, user_ratings in ratings_by_user.items()
        for iid, rating in user_ratings.items()
    ]
    return TrainingData(
        create_df(
            spark, "app_users", [{"appid": 1, "uid": uid} for uid in ratings_by_user]
        ),
        create_df(
            spark,
            "catalog_items",
            [
                {"appid": 1, "iid": iid, "itypes": []}
                for iid in {row[2] for row in rating_rows}
            ],
        ),
        create_df(
            spark, "appid bigint, uid string, iid string, rating int", rating_rows
        ),
        AS_OF,
    )


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect the last column into a dict keyed by the preceding columns, asserting that keys are unique."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    values_by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows), "keys repeat"
    return values_by_key


def collect_ranked_items(df: DataFrame, key_col: str, item_col: str = "iid") -> dict:
    """Collect each key's items in rank order, asserting that ranks are consecutive from 1."""
    items_by_key: dict = {}
    for (key, rank), item in sorted(
        collect_by_key(df, key_col, "rank", item_col).items()
    ):
        items_by_key.setdefault(key, []).append(item)
        assert rank == len(items_by_key[key])
    return items_by_key


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _to_python_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64()).to_pylist()
        )
    if pa.types.is_map(column.type):
        return [entries and sorted(entries) for entries in column.to_pylist()]
    return column.to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats to nine decimal places."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_rows(table: pa.Table) -> tuple[list[str], np.ndarray]:
        columns = [_to_python_values(table[name]) for name in exact_cols]
        columns += [table[name].is_null().to_pylist() for name in float_cols]
        rows = sorted(
            zip(
                map(repr, zip(*columns)),
                *(table[name].to_pylist() for name in float_cols),
            ),
            key=itemgetter(0),
        )
        return [row[0] for row in rows], np.array(
            [row[1:] for row in rows], dtype=float
        )

    (actual_keys, actual_floats), (expected_keys, expected_floats) = sort_rows(
        actual
    ), sort_rows(expected)
    assert actual_keys == expected_keys, sorted(set(actual_keys) ^ set(expected_keys))[
        :6
    ]
    np.testing.assert_allclose(actual_floats, expected_floats, rtol=1e-14, atol=1.5e-9)


def run_as_futures(actions: dict[str, Callable]) -> dict[str, Future]:
    """Run independent actions concurrently and return completed futures holding their results or exceptions."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute the DataFrame and sum a metric, such as ``dataSize``, over the shuffle exchanges in its physical plan."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
