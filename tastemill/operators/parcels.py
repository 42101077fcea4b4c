"""Serialize sparse matrix blocks as compressed ``parcel`` values, which cost a few bytes per entry to send to many tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import hash_bucket
from tastemill.operators.arrays import encode, run_starts, pickle_module_by_value
from tastemill.operators.skew import group_round_robin, with_block_counts

# Approximate number of rows a task buffers before serializing them into bundles.
BUNDLED_ROWS = 500_000

_BLOCK_KEY = ["appid", "block"]
_PACKED_BLOCK_SCHEMA = "appid bigint, block int, parcel binary"
_DISTINCT_IDS_SUFFIX = "_distinct"


def plan_blocks(df: DataFrame, min_block_size: int, max_block_size: int) -> DataFrame:
    """Return each app's row count (``size``) and the number of ``blocks`` to split its rows into."""
    return with_block_counts(
        df.groupBy("appid").agg(F.expr("count(*) AS size")),
        min_block_size,
        max_block_size,
    )


def bundle(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group each partition's rows by the integer ``keys`` and compress each group into a few ``bundle`` values.

    For narrow rows this makes the shuffle several times smaller and leaves almost nothing to sort on the reduce side.
    """

    def serialize_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [(key, "ascending") for key in keys]
        )
        starts = np.unique(
            np.concatenate([run_starts(table[key].to_numpy()) for key in keys])
        )
        payload = table.drop_columns(keys)
        sizes = np.diff(starts, append=len(table))
        compressed = [
            _compress(payload.slice(*run), use_dictionary=False)
            for run in zip(starts, sizes)
        ]
        return (
            table.select(keys)
            .take(starts)
            .append_column("bundle", pa.array(compressed, pa.binary()))
            .to_batches()
        )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BUNDLED_ROWS:
                yield from serialize_batches(buffer)
                buffer = []
        if buffer:
            yield from serialize_batches(buffer)

    dtypes = dict(df.dtypes)
    return df.mapInArrow(
        serialize_partition,
        ", ".join([*(f"{key} {dtypes[key]}" for key in keys), "bundle binary"]),
    )


def _compress(table: pa.Table, **write_options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", write_statistics=False, **write_options
    )
    return sink.getvalue().to_pybytes()


def _decompress(compressed: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(compressed.as_buffer())).read(
        use_threads=False
    )


def deserialize_bundles(bundles: pa.Table) -> pa.Table:
    """Decompress one or more bundles into a single table, without the key columns."""
    return pa.concat_tables(map(_decompress, bundles["bundle"]))


def pack_blocks(
    df: DataFrame,
    apps: DataFrame,
    partition_col: str,
    sort_cols: Sequence[str],
    allowed_ids: DataFrame | None = None,
) -> DataFrame:
    """Hash-partition rows by ``partition_col`` into one ``parcel`` per ``appid`` and ``block``.

    ``apps`` supplies the number of ``blocks``. Each block is sorted by the id columns in ``sort_cols``, which `EncodedIds`
    reads. ``allowed_ids`` lists the ``partition_col`` values to keep; filtering here avoids shuffling the rows for a join.
    """

    def pack_block(bundles: pa.Table, allowed: pa.Table | None) -> pa.Table:
        block = deserialize_bundles(bundles) if len(bundles) else bundles
        if len(block) and allowed is not None:
            block = block.filter(
                pc.is_in(block[partition_col], allowed[partition_col].combine_chunks())
            )
        packed = pa.array(
            [_serialize_block(block, sort_cols)] if len(block) else [], pa.binary()
        )
        return (
            bundles.select(_BLOCK_KEY)
            .slice(0, len(packed))
            .append_column("parcel", packed)
        )

    def with_block_id(input_df: DataFrame) -> DataFrame:
        # The filter is always true. It preserves a join condition when Spark constant-folds ``appid``.
        bucketed = (
            input_df.join(apps, "appid")
            .withColumn("block", hash_bucket(partition_col, "blocks"))
            .filter("block < blocks")
        )
        return bucketed.select(*input_df.columns, "block")

    blocks = group_round_robin(
        bundle(with_block_id(df.dropna(subset=list(sort_cols))), _BLOCK_KEY),
        _BLOCK_KEY,
        "block",
    )
    if allowed_ids is None:
        return blocks.applyInArrow(
            lambda bundles: pack_block(bundles, None), _PACKED_BLOCK_SCHEMA
        )
    allowed_by_block = group_round_robin(
        with_block_id(allowed_ids.select("appid", partition_col)), _BLOCK_KEY, "block"
    )
    return blocks.cogroup(allowed_by_block).applyInArrow(
        pack_block, _PACKED_BLOCK_SCHEMA
    )


def _serialize_block(table: pa.Table, sort_cols: Sequence[str]) -> bytes:
    """Serialize a block as one Parquet row of lists. Sorting gives delta encoding shared id prefixes and small index gaps."""
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    ids = {}
    for name in sort_cols:
        ids[name + _DISTINCT_IDS_SUFFIX], indices = encode(columns[name])
        columns[name] = indices.astype(np.int32)
    sort_indices = np.lexsort([columns[name] for name in reversed(sort_cols)])
    list_columns = {
        name: values.take(sort_indices) for name, values in columns.items()
    } | ids
    encodings = dict.fromkeys(sort_cols, "DELTA_BINARY_PACKED")
    encodings |= {
        name: "DELTA_BYTE_ARRAY"
        for name in ids
        if ids[name].type in (pa.string(), pa.large_string())
    }
    return _compress(
        pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
        ),
        column_encoding={
            f"{name}.list.element": encoding for name, encoding in encodings.items()
        },
        use_dictionary=[
            f"{name}.list.element" for name in list_columns if name not in encodings
        ],
    )


def unpack_block(packed: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a ``parcel`` value into a record batch."""
    row = _decompress(packed)
    columns = {name: row[name][0].values for name in row.column_names}
    for name in row.column_names:
        if name + _DISTINCT_IDS_SUFFIX in columns:
            columns[name] = pa.DictionaryArray.from_arrays(
                columns[name], columns.pop(name + _DISTINCT_IDS_SUFFIX)
            )
    return pa.record_batch(columns)


class EncodedIds:
    """A block's dictionary-encoded id column: the distinct ``ids`` in code point order, and each row's ``index`` into them."""

    def __init__(self, column: pa.DictionaryArray):
        self.ids = column.dictionary
        self.index = column.indices.to_numpy().astype(np.int64)


def split_into_batches(
    group_ids: np.ndarray, sizes: np.ndarray, target_size: int
) -> list[np.ndarray]:
    """Batch the indices of nonzero ``sizes`` to about ``target_size``, keeping groups intact. ``group_ids`` must be sorted."""
    indices = np.flatnonzero(sizes)
    batch_ids = (np.cumsum(np.bincount(group_ids, sizes)) // target_size)[
        group_ids[indices]
    ]
    return (
        np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1)
        if len(indices)
        else []
    )


pickle_module_by_value(__name__)
