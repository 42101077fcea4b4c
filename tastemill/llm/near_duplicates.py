"""Near-duplicate detection using Chosen Path candidates, exact Jaccard verification and connected components."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.chosen_path import Forest, candidate_pairs
from tastemill.llm.components import connected_components
from tastemill.llm.crowds import find_missing_edges
from tastemill.llm.frames import filter_by_keys, map_groups, map_texts
from tastemill.llm.words import (
    Words,
    sizes_to_offsets,
    to_list_array,
    mix64,
    text_batch_slices,
)
from tastemill.operators.arrays import from_matrix, pickle_module_by_value
from tastemill.operators.ranking import top_n
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# Approximate maximum number of shingles per block of exact comparisons.
BLOCK_SHINGLES = 1_000_000

_SKETCH_SCHEMA = "n_shingles bigint, low_sum bigint, high_sum bigint, nodes array<bigint>, signature binary"
# A shingle set is identified by its size and two independent 64-bit sums; collisions are negligible in practice.
_FINGERPRINT_COLUMNS = ["n_shingles", "low_sum", "high_sum"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` per row of ``docs(doc_id, text)``.

    Each document is represented as a set of 64-bit hashes of its ``shingle_words``-word shingles. Text is
    ASCII-lowercased and split on ASCII whitespace; a text with fewer words forms a single shingle. Two documents share
    an edge if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest ID in the connected
    component, and that document is marked ``kept``. Every edge is verified on the full shingle sets; ``recall``
    determines the number of search trees. Dense clusters of similar texts, where a tree is most likely to miss a pair,
    get an additional exact search.

    Null and blank texts have no shingles or edges. Long texts are not truncated. Rows that share an ID, including
    duplicate rows, form one vertex with the edges of all their texts. Rows with a null ID have no edges, get a null
    component and are kept. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1 and at least one word per shingle"
        )
    shingler = _ShingleSets(shingle_words, Forest(threshold, recall, seed))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = texts.select(
        "doc_id",
        map_texts(F.col("text"), shingler.sketch, _SKETCH_SCHEMA).alias("sketch"),
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"))

    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical = eligible.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("b"), F.count("*").alias("copies")
    )
    exact_edges = join_summary(
        eligible, canonical.filter("copies > 1"), _FINGERPRINT_COLUMNS
    ).selectExpr("doc_id AS a", "b")

    members = top_n(eligible, _FINGERPRINT_COLUMNS, ["doc_id"], 1).select(
        F.explode("nodes").alias("node"), "doc_id"
    )
    candidates = candidate_pairs(
        shingler.forest,
        members,
        eligible.select("doc_id", "n_shingles", "signature").distinct(),
    )
    partners = _group_candidates(candidates)
    edges = map_groups(
        _build_comparison_blocks(partners, texts),
        "block",
        shingler.confirm,
        "a bigint, b bigint",
    )

    roots = connected_components(edges.unionByName(exact_edges)).toDF("doc_id", "root")
    roots = _refine_dense_clusters(shingler, texts, partners, roots)
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all their columns.

    Rows that share an ID are deduplicated to the first in text order. All rows with a null ID are kept.
    """
    groups = near_duplicate_groups(docs, **settings).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), duplicate_ids.select("doc_id"), keep=False
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    same_id_docs = filter_by_keys(
        docs, F.col("doc_id"), duplicate_ids.filter("kept").select("doc_id"), keep=True
    )
    order = [F.asc_nulls_last("row.text"), F.to_json("row")]
    return unique_docs.union(
        top_n(
            same_id_docs.select(F.struct("*").alias("row")), ["row.doc_id"], order, 1
        ).select("row.*")
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Aggregate each document's ``partners``, dense-cluster ``pivots`` and comparison cost in shingles (``work``)."""
    pairs = candidates.repartition("doc_id").groupBy("doc_id", "n_shingles", "partner")
    partners = (
        pairs.agg(F.max("crowded").alias("crowded"))
        .groupBy("doc_id")
        .agg(
            F.collect_set("partner").alias("partners"),
            F.expr("collect_set(partner) FILTER (WHERE crowded) AS pivots"),
            F.expr("sum(n_shingles) + max(n_shingles) AS work"),
        )
    )
    return materialize(partners)


def _refine_dense_clusters(
    shingler: "_ShingleSets", texts: DataFrame, partners: DataFrame, roots: DataFrame
) -> DataFrame:
    """Update ``roots`` with an exact search of each dense cluster where a member and its pivot have different roots."""
    pairs = partners.select("doc_id", F.explode("pivots").alias("pivot")).join(
        roots, "doc_id", "left"
    )
    pairs = pairs.join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
    pairs = materialize(
        pairs.selectExpr(
            "doc_id",
            "coalesce(root, doc_id) AS a",
            "pivot",
            "coalesce(pivot_root, pivot) AS b",
        )
    )
    if pairs.filter("a != b").isEmpty():
        return roots
    clusters = (
        connected_components(pairs)
        .selectExpr("explode(array(vertex, root)) AS root", "root AS crowd")
        .distinct()
    )
    members = pairs.selectExpr(
        "stack(2, doc_id, a, pivot, b) AS (doc_id, root)"
    ).distinct()
    members = materialize(members.join(clusters, "root"))
    member_texts = filter_by_keys(
        texts, F.col("doc_id"), members.select("doc_id"), keep=True
    ).join(members, "doc_id")
    shingled = member_texts.withColumn(
        "shingles", map_texts(F.col("text"), shingler.listed, "array<bigint>")
    )
    return connected_components(
        find_missing_edges(shingled, shingler.threshold).union(roots)
    ).toDF("doc_id", "root")


def _build_comparison_blocks(partners: DataFrame, texts: DataFrame) -> DataFrame:
    """Partition comparisons into size-bounded blocks and join their texts: ``block, doc_id, partners, text``.

    Documents with the same smallest partner share a block, so each text is shuffled about once, not once per pair.
    """
    anchored = partners.withColumn(
        "anchor", F.expr("least(doc_id, array_min(partners))")
    )
    salt_counts = anchored.groupBy("anchor").agg(
        F.expr(f"ceil(sum(work) / {BLOCK_SHINGLES}) AS lanes")
    )
    blocks = join_summary(anchored, salt_counts, ["anchor"]).selectExpr(
        "xxhash64(anchor, pmod(xxhash64(doc_id), lanes)) AS block", "doc_id", "partners"
    )
    partner_rows = blocks.selectExpr(
        "block", "explode(partners) AS doc_id", "NULL AS partners"
    )
    members = blocks.unionByName(partner_rows).groupBy("block", "doc_id")
    members = materialize(
        members.agg(F.expr("sort_array(flatten(collect_list(partners))) AS partners"))
    )
    return (
        filter_by_keys(texts, F.col("doc_id"), members.select("doc_id"), keep=True)
        .distinct()
        .join(members, "doc_id")
    )


@dataclass(frozen=True)
class _ShingleSets:
    """Shingle set operations that run on the executors."""

    words: int
    forest: Forest

    @property
    def threshold(self) -> Fraction:
        return Fraction(str(self.forest.threshold))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct shingles, and the per-text offsets into it."""
        shingles, offsets = Words.between_spaces(pc.ascii_lower(texts)).ngrams(
            self.words, keep_short=True
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = np.ones(len(shingles) + 1, bool)
        distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
        distinct_mask[offsets] = True
        return (
            shingles[distinct_mask[:-1]],
            sizes_to_offsets(distinct_mask[:-1])[offsets],
        )

    def listed(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as an Arrow list array."""
        shingles, offsets = self.of(texts)
        return to_list_array(offsets, shingles.view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's fingerprint, tree nodes and signature as a struct matching `_SKETCH_SCHEMA`."""
        shingles, offsets = self.of(texts)
        nodes, signatures = self.forest.minwise_tokens(shingles, offsets)
        sums = [
            np.diff(sizes_to_offsets(hashes.view(np.int64))[offsets])
            for hashes in (shingles, mix64(shingles))
        ]
        fields = [
            np.diff(offsets),
            *sums,
            from_matrix(nodes),
            pa.array(map(bytes, signatures), pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            fields, [*_FINGERPRINT_COLUMNS, "nodes", "signature"]
        )

    def confirm(self, blocks: pa.Table) -> pa.RecordBatch:
        """Verify candidate pairs and return an edge from each document to its union-find root.

        Pairs that are already connected are skipped.
        """
        ids = blocks["doc_id"].to_pylist()
        texts = blocks["text"].combine_chunks()
        sets_by_id = defaultdict(dict)
        for batch_slice in text_batch_slices(texts):
            shingles, offsets = self.of(texts[batch_slice])
            for doc_id, doc_shingles in zip(
                ids[batch_slice], np.split(shingles, offsets[1:-1])
            ):
                sets_by_id[doc_id][doc_shingles.sum()] = doc_shingles
        parents = {doc_id: doc_id for doc_id in ids}
        threshold = self.threshold

        def find_root(doc_id: int) -> int:
            while parents[doc_id] != doc_id:
                parents[doc_id] = doc_id = parents[parents[doc_id]]
            return doc_id

        for doc_id, partners in zip(ids, blocks["partners"].to_pylist()):
            for partner in partners:
                doc_root = find_root(doc_id)
                partner_root = find_root(partner)
                if doc_root != partner_root and any(
                    _meets_jaccard_threshold(*pair, threshold)
                    for pair in product(
                        sets_by_id[doc_id].values(), sets_by_id[partner].values()
                    )
                ):
                    parents[max(doc_root, partner_root)] = min(doc_root, partner_root)
        edges = np.array([(doc_id, find_root(doc_id)) for doc_id in parents], np.int64)
        return pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, threshold: Fraction
) -> bool:
    overlap = len(np.intersect1d(first, second, assume_unique=True))
    return (
        overlap * threshold.denominator
        >= (len(first) + len(second) - overlap) * threshold.numerator
    )


pickle_module_by_value(__name__)
