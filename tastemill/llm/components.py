"""Distributed connected components for graphs too large for one machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.arrays import pickle_module_by_value
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# Maximum number of edges a task contracts at once.
BLOCK_LINKS = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``vertex, root`` for each non-root vertex of ``input_edges(a, b)``; a root is its component's minimum.

    Tasks first contract bounded blocks of edges into stars, without a shuffle. Then small-star and large-star steps
    alternate until every component is a star around its smallest vertex (Kiveris et al. 2014), which converges in a few
    iterations even for a long chain. A high-degree vertex's edges are combined only in a partially aggregated minimum
    and a join that Spark can split for skew. Every step is materialized to shared storage.
    """
    input_edges = materialize(
        input_edges.filter("a != b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    blocks = input_edges.coalesce(max(math.ceil(input_edges.count() / BLOCK_LINKS), 1))
    edges = materialize(blocks.mapInArrow(_contract_blocks, "high bigint, low bigint"))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.toDF("vertex", "root")


def _contract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]])
        while buffer.shape[1] > BLOCK_LINKS:
            yield _contract_to_stars(buffer[:, :BLOCK_LINKS])
            buffer = buffer[:, BLOCK_LINKS:]
    yield _contract_to_stars(buffer)


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root vertex to the smallest vertex in its local component, using hooking and pointer jumping."""
    vertices, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = vertices != vertices[roots]
    return pa.record_batch({"high": vertices[is_leaf], "low": vertices[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (vertex, upper)")
    return (
        endpoints.groupBy("vertex")
        .agg(F.expr("max(upper) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(name, "lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    with_min = join_summary(edges, _min_neighbours(edges, "high"), ["high"])
    return with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    with_min = join_summary(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return with_min.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


pickle_module_by_value(__name__)
