"""Incremental updates to the rating matrix and item popularity from a stream of actions."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tastemill.functions.numeric import hash_bucket
from tastemill.operators.arrays import pickle_module_by_value
from tastemill.operators.ratings import (
    RATING_ENCODING_BASE,
    latest_ratings,
    convert_actions_to_ratings,
    encode_time_and_rating,
    filter_actions,
)
from tastemill.sources.warehouse import KeyedTable, Table
from tastemill.streaming.sinks import BatchHandler

_RATING_KEYS = ["appid", "uid", "iid"]
_STATE_SCHEMA = pa.schema(
    {"appid": pa.int64(), "uid": pa.string(), "iid": pa.string(), "stamp": pa.int64()}
)


def rating_table(table: Table) -> KeyedTable:
    """Return a keyed table that keeps the latest rating by event time ``t``, regardless of arrival order."""
    return KeyedTable(table, latest_ratings)


def popularity_table(table: Table) -> KeyedTable:
    """Return a keyed table that sums deltas into each item's rater count (``raters``) and rating total (``score``)."""
    agg_exprs = ("sum(raters) AS raters", "sum(score) AS score")
    return KeyedTable(
        table, lambda df: df.groupBy("appid", "iid").agg(*map(F.expr, agg_exprs))
    )


def upsert_ratings(
    users: DataFrame, items: DataFrame, ratings: KeyedTable
) -> BatchHandler:
    """Return a handler that converts each batch of actions to ratings and upserts them into ``ratings``."""
    return lambda actions, tag: ratings.merge(
        filter_actions(convert_actions_to_ratings(actions), items, users), tag
    )


def compute_popularity_deltas(rated_actions: DataFrame, num_buckets: int) -> DataFrame:
    """Convert a stream of rated actions into a stream of deltas to each item's ``raters`` and ``score``.

    The latest rating for each user-item pair is kept in Spark's streaming state, hashed by pair into ``num_buckets``
    groups. A batch loads only the groups it touches, and hot users or items do not skew group sizes.
    """
    bucket = hash_bucket(F.struct(*_RATING_KEYS), F.lit(num_buckets)).alias("group")
    encoded_df = rated_actions.select(
        *_RATING_KEYS, encode_time_and_rating().alias("stamp"), bucket
    )
    return encoded_df.groupBy("group").applyInPandasWithState(
        _update_rating_state,
        outputStructType="appid bigint, iid string, raters bigint, score bigint",
        stateStructType="ratings binary",
        outputMode="update",
        timeoutConf="NoTimeout",
    )


def _update_rating_state(
    _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the maximum ``stamp`` per user-item pair in the group's state and emit deltas for new or changed ratings."""
    stored = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _STATE_SCHEMA.empty_table()
    )
    incoming = pa.concat_tables(
        pa.table([pdf[name] for name in _STATE_SCHEMA.names], schema=_STATE_SCHEMA)
        for pdf in arrivals
    )
    combined = pa.concat_tables(
        [stored.append_column("before", stored["stamp"]), incoming],
        promote_options="default",
    )
    merged = combined.group_by(_RATING_KEYS, use_threads=False).aggregate(
        [("stamp", "max"), ("before", "max")]
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _STATE_SCHEMA) as writer:
        writer.write(
            merged.select([*_RATING_KEYS, "stamp_max"]).rename_columns(
                _STATE_SCHEMA.names
            )
        )
    state.update((sink.getvalue().to_pybytes(),))
    is_new = merged["before_max"].is_null().to_numpy()
    score_delta = (
        merged["stamp_max"].to_numpy() % RATING_ENCODING_BASE
        - merged["before_max"].fill_null(0).to_numpy() % RATING_ENCODING_BASE
    )
    deltas = {name: merged[name].to_numpy() for name in ("appid", "iid")} | {
        "raters": is_new * 1,
        "score": score_delta,
    }
    yield pd.DataFrame(
        {name: values[score_delta != 0] for name, values in deltas.items()}
    )


pickle_module_by_value(__name__)
