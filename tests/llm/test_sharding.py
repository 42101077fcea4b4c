import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pytest import approx

from tastemill.llm import jobs, sharding
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    collect_row_counts,
    write_corpus,
)
from tests.support import collect_by_key


def assert_balanced_and_contiguous(sharded_df, num_shards):
    positions = sorted(collect_row_counts(sharded_df, "shard", "slot").elements())
    sizes = np.bincount([shard for shard, _ in positions], minlength=num_shards)
    assert len(sizes) == num_shards and np.ptp(sizes) <= 1
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_positions_match_sequential_fisher_yates_shuffle(spark):
    index, seed = F.col("id"), F.lit(11)
    positions_df = spark.range(200).withColumns(
        {
            "partner": sharding.swap_index(seed, index),
            "place": sharding.fisher_yates_position(index, F.lit(200), seed),
        }
    )
    order = list(range(200))
    for i, j in sorted(collect_by_key(positions_df, "id", "partner").items()):
        order[i], order[j] = order[j], order[i]
    assert collect_by_key(positions_df, "place", "id") == dict(enumerate(order))


def test_permutations_are_uniformly_distributed(spark):
    positions = [
        sharding.fisher_yates_position(
            F.lit(index).cast("bigint"), F.lit(4), F.col("id")
        )
        for index in range(4)
    ]
    permutation_counts = collect_row_counts(
        spark.range(24_000).select(F.concat_ws("", *positions).alias("order")), "order"
    )
    assert list(permutation_counts.values()) == approx([1000] * 24, abs=130)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def shuffle(df, seed):
        return sharding.shuffle_into_shards(df, 7, seed, bucket_rows=50)

    input_df = spark.range(3001)
    sharded_df = shuffle(input_df, seed=1)
    assert_balanced_and_contiguous(sharded_df, 7)
    order = collect_by_key(sharded_df, "shard", "slot", "id")
    assert (
        abs(
            np.corrcoef([order[position] for position in sorted(order)], range(3001))[
                0, 1
            ]
        )
        < 0.06
    )
    assert (
        collect_by_key(shuffle(input_df.repartition(5), seed=1), "shard", "slot", "id")
        == order
    )
    assert (
        len(
            collect_by_key(shuffle(input_df, seed=2), "shard", "slot", "id").items()
            & order.items()
        )
        < 10
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "slot", F.lit("replaced")
    )
    written_df = sharding.write_shards(
        docs_df, str(tmp_path / "shards"), 3, bucket_bytes=200_000
    )
    assert written_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert collect_row_counts(written_df, "doc_id", "text") == Counter(
        make_edge_case_rows()
    )
    assert_balanced_and_contiguous(written_df, 3)
    for file in Path(tmp_path, "shards").glob("shard=*/*.parquet"):
        assert np.all(np.diff(pq.ParquetFile(file).read(["slot"])["slot"]) > 0)
    assert sharding.write_shards(
        docs_df.limit(0), str(tmp_path / "nothing"), 3
    ).isEmpty()


def test_job_reports_metadata_for_written_rows(spark, tmp_path):
    result_df = jobs.shuffled_shards(
        spark, write_corpus(tmp_path, documents=[(1, "né"), (2, None), (3, "")])
    )
    expected = [
        (1, 4, zlib.crc32("né".encode()), "rows", None),
        (2, 1, 0, "rows", None),
        (3, 1, 0, "rows", None),
    ]
    assert (
        sorted(
            collect_row_counts(
                result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
            )
        )
        == expected
    )
    assert_balanced_and_contiguous(result_df, 8)
