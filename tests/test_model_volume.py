"""Tests that packing a model shuffles no more data than repartitioning its rows."""

from tastemill.operators import models
from tests.support import collect_ranked_items, sum_shuffle_metric


def test_pack_lists_does_not_wrap_rows_in_arrays_before_shuffle(spark):
    columns = (
        "string(id % 2000) uid",
        "int(id div 2000 + 1) rank",
        "string(id) iid",
        "sin(id) score",
    )
    recommendations = spark.range(20_000, numPartitions=10).selectExpr(*columns)
    packed = models.pack_lists(recommendations, ["uid"])
    assert sum_shuffle_metric(packed, "dataSize") <= sum_shuffle_metric(
        recommendations.repartition("uid"), "dataSize"
    )
    assert collect_ranked_items(
        models.unpack_lists(packed), "uid"
    ) == collect_ranked_items(recommendations, "uid")
