"""Generate candidate pairs for a set similarity join using Chosen Path trees (Christiani, Pagh and Sivertsen 2018).

Each tree first splits on one MinHash token per set. Small nodes are compared exhaustively. In larger nodes, the most
central members (pivots) are compared with all others, then the node splits again on further MinHash tokens selected
per node. Two sets take the same branch with probability equal to their Jaccard similarity.

A node of near duplicates loses only a few members per token. To avoid a shuffle per token, each member is compared
with the node's majority signature in a single step and branches at the first token that differs.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import map_groups
from tastemill.llm.words import mix64
from tastemill.operators.arrays import run_starts, pickle_module_by_value
from tastemill.operators.ranking import top_n
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# Number of MinHash tokens per signature, each truncated to one byte.
SIGNATURE_LENGTH = 128
# Nodes up to this size are compared exhaustively.
LEAF_SIZE = 32
# Nodes up to this size have their whole subtree processed in one task; larger nodes are split across the cluster.
TASK_SIZE = 1024
# Number of members of a non-leaf node that are compared with all other members.
PIVOTS = 4
# Number of members sampled to compute the majority signature of a node that spans tasks.
MAJORITY_SAMPLE_SIZE = 64
# The tree count assumes two sets must match on this many tokens to be compared. For prose, one is usually enough.
PLANNED_DEPTH = 3
# Prune pairs whose signature agreement is more than this many standard deviations below the mean at the threshold.
DEVIATIONS = 4.5

# ``crowded`` flags pairs from a non-leaf node, whose members are compared only with its pivots.
PAIRS_SCHEMA = "doc_id bigint, n_shingles bigint, partner bigint, crowded boolean"


@dataclass(frozen=True)
class Forest:
    """A forest of independent trees, sized to find a pair at the Jaccard ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    seed: int

    @property
    def trees(self) -> int:
        miss_probability = max(1 - self.threshold**PLANNED_DEPTH, 1e-9)
        return max(math.ceil(math.log(1 - self.recall) / math.log(miss_probability)), 1)

    def minwise_tokens(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash set's initial node in every tree and its MinHash signature. Empty sets get zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        factors = (
            mix64(
                mix64(np.array([self.seed]))
                + np.arange(self.trees + SIGNATURE_LENGTH, dtype=np.uint64)
            )
            | 1
        )
        nodes = np.zeros((len(offsets) - 1, self.trees), np.uint64)
        for tree, factor in enumerate(factors[: self.trees]):
            nodes[non_empty, tree] = (
                np.minimum.reduceat(hashes * factor, starts) ^ factor
            )
        signatures = np.zeros((len(nodes), SIGNATURE_LENGTH), np.uint8)
        high_bits = (hashes >> 32).astype(np.uint32)
        for token, factor in enumerate(factors[self.trees :].astype(np.uint32)):
            signatures[non_empty, token] = np.minimum.reduceat(
                high_bits * factor, starts
            ).astype(np.uint8)
        return nodes.view(np.int64), signatures

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs whose sets could meet the Jaccard threshold."""
        stddev = math.sqrt(SIGNATURE_LENGTH * self.threshold * (1 - self.threshold))
        return (
            np.count_nonzero(left == right, axis=1)
            >= SIGNATURE_LENGTH * self.threshold - DEVIATIONS * stddev
        )


def candidate_pairs(
    forest: Forest, members: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return candidate pairs for exact comparison, with schema `PAIRS_SCHEMA`. The result may contain duplicates.

    ``members(node, doc_id)`` holds the trees' initial nodes, and ``signatures`` has ``doc_id, n_shingles, signature``.
    Large nodes are split, never truncated, so the pair count is linear rather than quadratic in cluster size.
    """
    subtrees, pairs = [], []
    while True:
        members = materialize(
            join_summary(
                members, members.groupBy("node").count().filter("count > 1"), ["node"]
            )
        )
        subtrees.append(members.filter(f"count <= {TASK_SIZE}").drop("count"))
        oversized = members.filter(f"count > {TASK_SIZE}")
        if not oversized.count():
            break
        pivot_pairs, members = _branch_across_tasks(
            forest, materialize(oversized.join(signatures, "doc_id"))
        )
        pairs.append(pivot_pairs)
    small_nodes = reduce(DataFrame.unionByName, subtrees).join(signatures, "doc_id")
    return reduce(
        DataFrame.unionByName,
        pairs,
        map_groups(
            small_nodes, "node", partial(_finish_subtrees, forest), PAIRS_SCHEMA
        ),
    )


def _branch_across_tasks(
    forest: Forest, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split nodes of any size by one level, returning the member-pivot pairs and the child nodes' members."""

    @F.arrow_udf("binary")
    def majority_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [
                _majority_signature(_signature_matrix(node.values)).tobytes()
                for node in samples
            ],
            pa.binary(),
        )

    @F.arrow_udf("child bigint, agreement bigint")
    def branch_udf(
        nodes: pa.Array, signatures: pa.Array, majority: pa.Array
    ) -> pa.Array:
        branches = _assign_branches(
            nodes.to_numpy(), _signature_matrix(signatures), _signature_matrix(majority)
        )
        return pa.StructArray.from_arrays(branches, ["child", "agreement"])

    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(forest.alike(_signature_matrix(left), _signature_matrix(right)))

    samples = top_n(
        members,
        ["node"],
        [F.xxhash64("node", "doc_id"), "signature"],
        MAJORITY_SAMPLE_SIZE,
    )
    majority = materialize(
        samples.groupBy("node").agg(
            majority_udf(F.collect_list("signature")).alias("usual")
        )
    )
    branches = members.join(majority, "node").withColumn(
        "step", branch_udf("node", "signature", "usual")
    )
    branches = materialize(
        branches.select("node", "doc_id", "n_shingles", "signature", "step.*")
    )
    most_central = top_n(
        branches, ["node"], [F.desc("agreement"), "doc_id", "signature"], PIVOTS
    )
    pivots = materialize(
        most_central.selectExpr("node", "doc_id AS partner", "signature AS other")
    )
    # A cluster has mostly the same pivots in every tree, so deduplicate to compare each member-pivot pair once.
    joined = join_summary(
        branches,
        pivots.groupBy("node").agg(F.collect_list("partner").alias("pivots")),
        ["node"],
    )
    doc_pivots = joined.groupBy("doc_id", "n_shingles", "signature").agg(
        F.flatten(F.collect_list("pivots")).alias("pivots")
    )
    doc_pivots = doc_pivots.withColumn(
        "partner", F.expr("explode(array_except(pivots, array(doc_id)))")
    )
    pairs = join_summary(
        doc_pivots, pivots.drop("node").distinct(), ["partner"]
    ).filter(is_similar_udf("signature", "other"))
    return pairs.selectExpr(
        "doc_id", "n_shingles", "partner", "true AS crowded"
    ), _assign_child_nodes(branches)


def _finish_subtrees(forest: Forest, members: pa.Table) -> pa.RecordBatch:
    """Expand subtrees breadth-first and return their candidate pairs. ``members`` must contain complete nodes."""
    ids = members["doc_id"].to_numpy()
    signatures = _signature_matrix(members["signature"].combine_chunks())
    nodes = members["node"].to_numpy()
    rows = np.arange(len(members))
    pairs = [np.zeros((3, 0), np.int64)]

    def add_candidates(left: np.ndarray, right: np.ndarray, via_pivot: bool) -> None:
        is_candidate = (ids[left] != ids[right]) & forest.alike(
            signatures[left], signatures[right]
        )
        pairs.append(
            np.stack([left, right, np.full(len(left), via_pivot)])[:, is_candidate]
        )

    while len(rows):
        order = np.lexsort((ids[rows], nodes))
        nodes, rows = nodes[order], rows[order]
        starts = run_starts(nodes)
        sizes = np.diff(starts, append=len(rows))
        leaf_indices = np.flatnonzero(np.repeat(sizes <= LEAF_SIZE, sizes))
        for lag in range(1, LEAF_SIZE):
            leaf_indices = leaf_indices[leaf_indices >= lag]
            leaf_indices = leaf_indices[
                nodes[leaf_indices] == nodes[leaf_indices - lag]
            ]
            add_candidates(
                rows[leaf_indices], rows[leaf_indices - lag], via_pivot=False
            )
        is_active = np.zeros(len(rows), bool)
        for start, size in zip(starts[sizes > LEAF_SIZE], sizes[sizes > LEAF_SIZE]):
            node = slice(start, start + size)
            node_sigs = signatures[rows[node]]
            nodes[node], agreement = _assign_branches(
                nodes[start : start + 1], node_sigs, _majority_signature(node_sigs)
            )
            pivots = rows[node][np.argsort(-agreement, kind="stable")[:PIVOTS]]
            add_candidates(
                np.repeat(rows[node], len(pivots)),
                np.tile(pivots, size),
                via_pivot=True,
            )
            is_active[node] = agreement < SIGNATURE_LENGTH
        nodes, rows = nodes[is_active], rows[is_active]
    left, right, via_pivot = np.concatenate(pairs, axis=1)
    sizes = members["n_shingles"].to_numpy()[left]
    return pa.record_batch(
        {
            "doc_id": ids[left],
            "n_shingles": sizes,
            "partner": ids[right],
            "crowded": via_pivot > 0,
        }
    )


def _assign_child_nodes(branches: DataFrame) -> DataFrame:
    """Assign child nodes to members that differ from the majority signature.

    An id with multiple signatures gets at most one child per node, which guarantees termination.
    """
    best = branches.groupBy("node", "doc_id").agg(
        F.max(F.struct("agreement", "child")).alias("step")
    )
    return best.filter(f"step.agreement < {SIGNATURE_LENGTH}").selectExpr(
        "step.child AS node", "doc_id"
    )


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, SIGNATURE_LENGTH)


def _majority_signature(signatures: np.ndarray) -> np.ndarray:
    """Return the most frequent value at each signature position."""
    counts = np.bincount(
        (signatures + 256 * np.arange(SIGNATURE_LENGTH)).ravel(),
        minlength=256 * SIGNATURE_LENGTH,
    )
    return counts.reshape(SIGNATURE_LENGTH, 256).argmax(axis=1).astype(np.uint8)


def _assign_branches(
    nodes: np.ndarray, signatures: np.ndarray, majority: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's child node and the number of its tokens that match the majority signature."""
    matches = signatures == majority
    priorities = mix64(
        mix64(nodes)[:, None] + np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
    )
    priorities = np.where(matches, np.iinfo(np.uint64).max, priorities)
    first_diff = np.arange(len(signatures)), priorities.argmin(axis=1)
    return mix64(priorities[first_diff] + signatures[first_diff]).view(
        np.int64
    ), np.count_nonzero(matches, axis=1)


pickle_module_by_value(__name__)
