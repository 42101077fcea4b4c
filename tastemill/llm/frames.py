"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.words import text_batch_slices
from tastemill.sources.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000

# Number of consecutive part indexes per window partition (band) in the cumulative sum of sizes.
PARTS_PER_BAND = 4096


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Compute one value per text with an Arrow UDF. ``func`` receives bounded batches of whole, valid UTF-8 texts."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_batch_slices(texts)]
        )

    return F.arrow_udf(apply_in_batches, result_type)(F.make_valid_utf8(text))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to tables of complete groups, sorted by the integer ``key``. Group sizes must be bounded.

    Unlike a grouped map, which makes one call per group, this lets NumPy handle thousands of tiny groups at once.
    """

    def apply_to_complete_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[-1]):
                yield func(pa.Table.from_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield func(pa.Table.from_batches(buffer))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_to_complete_groups, schema)
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, keep: bool
) -> DataFrame:
    """Keep (semi join) or drop (anti join) the rows whose ``key`` is in ``keys``, which has one integer column.

    Up to `MAX_BROADCAST_KEYS` keys are broadcast to avoid shuffling the texts; larger key sets use a shuffle join.
    """
    keys = materialize(keys.toDF("listed_key"))
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    keyed_df = df.select(F.struct("*").alias("row"), key.alias("listed_key"))
    return keyed_df.join(
        keys, "listed_key", "left_semi" if keep else "left_anti"
    ).select("row.*")


def with_offsets(parts: DataFrame, order_by: list[str], size: str) -> DataFrame:
    """Add ``offset``, the total ``size`` of all preceding parts. The first ``order_by`` column is a zero-based index.

    The cumulative sum is computed within bands of parts and then across bands, so no single task processes all parts.
    """
    banded = parts.withColumn("band", F.expr(f"{order_by[0]} DIV {PARTS_PER_BAND}"))
    band_totals = banded.groupBy("band").agg(F.sum(size).alias("total"))
    band_offsets = band_totals.selectExpr(
        "band", "sum(total) OVER (ORDER BY band) - total AS earlier"
    )
    offset = f"earlier + sum({size}) OVER (PARTITION BY band ORDER BY {', '.join(order_by)}) - {size}"
    return (
        banded.join(band_offsets, "band")
        .withColumn("offset", F.expr(offset))
        .drop("band", "earlier")
    )
