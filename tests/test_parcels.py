"""Tests that rows are shuffled in compressed batches when packed into serialized blocks."""

import numpy as np
import pyarrow as pa

from tastemill.operators import parcels
from tastemill.sources.scratch import materialize
from tests.support import sum_shuffle_metric


def test_packing_is_lossless_and_shuffles_under_eight_bytes_per_row(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BUNDLED_ROWS", 15_000, raising=False)
    columns = (
        "id % 2 appid",
        "string(id div 100) uid",
        "string(id % 100) via",
        "double(id % 5) value",
    )
    df = materialize(spark.range(100_000, numPartitions=2).selectExpr(*columns))
    packed = parcels.pack_blocks(
        df, parcels.plan_blocks(df, 20_000, 20_000), "uid", ["uid", "via"]
    )
    assert sum_shuffle_metric(packed, "dataSize") < 8 * 100_000
    unpacked = (
        (block.appid, parcels.unpack_block(pa.scalar(bytes(block.parcel))))
        for block in packed.collect()
    )
    restored_rows = [
        (appid, *row.values()) for appid, batch in unpacked for row in batch.to_pylist()
    ]
    assert sorted(restored_rows) == sorted(map(tuple, df.collect()))


def test_serialized_sparse_block_uses_under_four_bytes_per_rating():
    rng = np.random.default_rng(0)
    user_ids, item_ids = (
        [f"id{i}" for i in rng.integers(0, num_ids, 50_000)]
        for num_ids in (4000, 30_000)
    )
    ratings = pa.table(
        {"entity": user_ids, "via": item_ids, "rating": rng.integers(1, 6, 50_000)}
    )
    serialized = parcels._serialize_block(ratings, ["entity", "via"])
    assert len(serialized) < 4 * len(ratings)
    sorted_ratings = ratings.sort_by([("entity", "ascending"), ("via", "ascending")])
    assert (
        parcels.unpack_block(pa.scalar(serialized)).to_pylist()
        == sorted_ratings.to_pylist()
    )
