"""Exact top-k inner product search with term-at-a-time scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemill.llm.words import sizes_to_offsets
from tastemill.operators.arrays import run_starts, pickle_module_by_value
from tastemill.operators.ranking import top_n_by_score, top_n
from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize

# Approximate maximum number of postings per index shard or query block.
MAX_BLOCK_POSTINGS = 2_000_000
# Shards are not split below this size just to increase parallelism.
MIN_SHARD_POSTINGS = 250_000
# Terms in at least this fraction of a shard's rows are stored as dense arrays to avoid a scatter-add.
DENSITY_THRESHOLD = 0.25


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise ``vectors(vec_id, embedding)`` into sparse integer vectors ``vec_id, terms, weights``.

    Component ``i`` becomes term ``i`` with weight ``floor(scale * x)``; zero weights are omitted. Vectors that are null
    or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    entries_sql = f"transform(embedding, (x, i) -> struct(bigint(i) AS term, floor({scale:d} * double(x)) AS weight))"
    sparse = vectors.filter(is_finite).selectExpr(
        "vec_id", f"filter({entries_sql}, entry -> entry.weight != 0) AS entries"
    )
    return sparse.selectExpr(
        "vec_id", "entries.term AS terms", "entries.weight AS weights"
    )


def top_k(queries: DataFrame, corpus: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top ``k`` corpus vectors by inner product as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and equal-length integer arrays ``terms`` (distinct) and ``weights``. The corpus is
    hash-partitioned by id into shards and the queries into blocks, both of bounded size. Each block is scored against
    each shard's inverted index in one task, emitting at most ``k`` rows per query and shard. Nothing is broadcast.

    Every row except those with the query's own id is a candidate, scoring 0 if no term is shared. Ties go to the
    smaller id. Duplicate candidates are kept; queries are deduplicated by id, keeping the row that sorts first.
    Rows with a null id or array are dropped. Other columns are ignored, and the result is empty if either input is.
    Weights large enough to risk a 64-bit overflow raise an error rather than produce an incorrect score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, corpus_postings = _stage_and_measure(_drop_invalid_vectors(corpus))
    queries, query_postings = _stage_and_measure(
        top_n(_drop_invalid_vectors(queries), ["vec_id"], ["terms", "weights"], 1)
    )
    n_tasks = get_partition_count(corpus.sparkSession)
    n_shards = max(
        math.ceil(corpus_postings / MAX_BLOCK_POSTINGS),
        min(corpus_postings // MIN_SHARD_POSTINGS, n_tasks),
        1,
    )
    n_blocks = max(math.ceil(query_postings / MAX_BLOCK_POSTINGS), 1)

    def group_by_cell(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ):
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_buckets}) AS {hash_col}",
            f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
        )
        cells = replicated.selectExpr(
            f"shard * {n_blocks} + block AS cell", "vec_id", "terms", "weights"
        )
        return cells.repartition(max(n_tasks, n_shards), "cell").groupBy("cell")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    grouped_queries = group_by_cell(queries, "block", n_blocks, "shard", n_shards)
    candidates = grouped_queries.cogroup(
        group_by_cell(corpus, "shard", n_shards, "block", n_blocks)
    )
    candidates = candidates.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    return top_n_by_score(candidates, ["query_id"], k, "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def _drop_invalid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(terms AS array<bigint>) AS terms",
        "CAST(weights AS array<bigint>) AS weights",
    )
    return typed.dropna().filter(
        "size(terms) = size(weights) AND forall(terms || weights, x -> x IS NOT NULL)"
    )


def _stage_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    staged = materialize(df)
    return staged, staged.selectExpr("coalesce(sum(size(terms) + 1), 0)").first()[0]


def _flatten(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = (
        pc.list_value_length(vectors["terms"]),
        pc.list_flatten(vectors["terms"]),
        pc.list_flatten(vectors["weights"]),
    )
    return tuple(column.to_numpy() for column in columns)


def _build_inverted_index(
    shard: pa.Table,
) -> tuple[dict[int, tuple[np.ndarray | slice, np.ndarray]], float]:
    """Return a map from term to postings (row indices, weights), and the maximum absolute weight."""
    sizes, terms, weights = _flatten(shard)
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(np.arange(len(shard)), sizes)[order]
    terms = terms[order]
    weights = weights[order]
    starts, index = run_starts(terms), {}
    for term, start, end in zip(
        terms[starts].tolist(), starts, [*starts[1:], len(terms)]
    ):
        index[term] = rows[start:end], weights[start:end]
        if end - start >= DENSITY_THRESHOLD * len(shard):
            dense = np.zeros(len(shard), np.int64)
            dense[rows[start:end]] = weights[start:end]
            index[term] = slice(None), dense
    return index, np.abs(weights.astype(float)).max(initial=0)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        ids, (index, max_abs_weight) = shard[
            "vec_id"
        ].to_numpy(), _build_inverted_index(shard)
        sizes, terms, weights = _flatten(block)
        offsets = sizes_to_offsets(sizes)
        for query_id, start, end in zip(
            block["vec_id"].to_pylist(), offsets, offsets[1:]
        ):
            if (
                np.abs(weights[start:end].astype(float)).sum() * max_abs_weight
                >= 2.0**63
            ):
                raise OverflowError(
                    f"the scores of query {query_id} may not fit in 64 bits"
                )
            scores = np.zeros(len(ids), np.int64)
            for term, weight in zip(terms[start:end].tolist(), weights[start:end]):
                if term in index:
                    rows, posting_weights = index[term]
                    scores[rows] += weight * posting_weights
            candidates = np.flatnonzero(ids != query_id)
            top_rows = candidates[_top_k_indices(scores[candidates], k)]
            results.append(
                np.stack(
                    [np.full(len(top_rows), query_id), ids[top_rows], scores[top_rows]]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without a full sort. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


pickle_module_by_value(__name__)
