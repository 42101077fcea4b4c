import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tastemill.llm import components, crowds, jobs, jobs_sql, near_duplicates
from tastemill.llm.components import connected_components
from tastemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    run_sql,
    collect_row_counts,
)
from tests.support import assert_same_rows, collect_by_key, create_df


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(texts):
    shingle_sets = [shingles(text) for text in texts]
    labels = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and shingle_sets[a]
            and 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ):
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate pairs above and below the threshold, a large cluster, a chain of edits, and texts with a long common prefix."""
    rng = random.Random(1)
    originals = [random_text(rng, rng.choice([12, 60, 200])) for _ in range(80)]
    base_text = random_text(rng, 150)
    prefix = random_text(rng, 70)
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    all_texts = [
        *originals,
        *(
            apply_random_edits(rng, text, rng.randrange(8)).replace("a", "A")
            for text in originals
        ),
        *[base_text] * 20,
        *(apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(200)),
        *chain,
        *(f"{prefix} {random_text(rng, rng.randrange(4, 60))}" for _ in range(100)),
    ]
    return rng.sample(all_texts, len(all_texts))


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = enumerate(
        ["a b c d e f g h", "A b c\td e f\ng", "a b c d e", "ä ö", "Ä Ö", "ä  ö "]
    )
    groups_df = near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_by_key(groups_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 3,
    }


def test_large_cluster_generates_few_candidate_pairs_per_document(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_candidate_pairs = near_duplicates.candidate_pairs
    base_text = random_text(rng, 120)

    def count_pairs(*args):
        pairs_df = original_candidate_pairs(*args)
        pair_counts.append(pairs_df.distinct().count())
        return pairs_df

    monkeypatch.setattr(near_duplicates, "candidate_pairs", count_pairs)
    groups_df = near_duplicate_groups(
        create_documents_df(
            spark,
            ((doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(6000)),
        )
    )
    assert collect_row_counts(groups_df, "component_id") == {(0,): 6000}
    assert pair_counts[0] < 60 * 6000


def test_finds_borderline_matches_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    input_counts = []
    original_grids = crowds._grids
    prefix = random_text(rng, 304)
    # Any two texts have a Jaccard similarity of 300 / 402, or 301 / 401 if the same word follows the prefix.
    expected_components = {
        doc_id: doc_id - doc_id % 2 if doc_id < 60 else doc_id for doc_id in range(400)
    }
    rows = [
        (doc_id, f"{prefix} word{root} own{doc_id} {random_text(rng, 49)}")
        for doc_id, root in expected_components.items()
    ]
    monkeypatch.setattr(crowds, "TILE_SHINGLES", 10_000)
    monkeypatch.setattr(
        crowds,
        "_grids",
        lambda sets_df: input_counts.append(sets_df.count()) or original_grids(sets_df),
    )
    assert (
        collect_by_key(
            near_duplicate_groups(create_documents_df(spark, rows)),
            "doc_id",
            "component_id",
        )
        == expected_components
    )
    before_pruning, after_pruning = input_counts
    assert before_pruning == 400 and 0 < after_pruning <= 60


@pytest.mark.parametrize("tile_shingles", [700, 3000], ids=["pruned", "one_row"])
def test_find_missing_edges_matches_brute_force_across_tiles(
    spark, monkeypatch, tile_shingles
):
    monkeypatch.setattr(crowds, "TILE_SHINGLES", tile_shingles)
    rng, threshold = random.Random(5), Fraction(2, 3)
    shingle_sets = [
        {*rng.sample(range(24), rng.randrange(9, 17)), rng.randrange(24, 200)}
        for _ in range(300)
    ]
    initial_labels = np.array([0 if doc_id < 100 else doc_id for doc_id in range(300)])

    def merge_components(edges):
        labels = initial_labels.copy()
        for a, b in edges:
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
        return labels.tolist()

    pairs = combinations(enumerate(shingle_sets), 2)
    expected = merge_components(
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    )
    rows = [
        (0, root, sorted(shingle_set))
        for root, shingle_set in zip(initial_labels.tolist(), shingle_sets)
    ]
    edges_df = crowds.find_missing_edges(
        create_df(spark, "crowd bigint, root bigint, shingles array<bigint>", rows),
        threshold,
    )
    assert 20 < len(set(expected)) < 180
    assert merge_components(collect_row_counts(edges_df, "a", "b")) == expected


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "TWO different texts"),
        (9, "one id with"),
        (10, "a text without any id"),
    ]
    rows.append((11, f"{dict(rows)[7]} and a little more"))
    roots = {8: 6, 9: 6, 11: 7}
    expected = Counter(
        (doc_id, len(shingles(text)), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, text in rows
    )
    docs_df = create_documents_df(spark, rows)
    assert (
        collect_row_counts(
            near_duplicate_groups(docs_df),
            "doc_id",
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [-5, 1, 2, 3, 4, 5, 6, 7, 10, 2**62, None, None]
    )


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("block_links", [3, 1000])
def test_connected_components_of_path_and_star_graphs(spark, monkeypatch, block_links):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    roots = collect_by_key(
        connected_components(create_df(spark, "a bigint, b bigint", edges)),
        "vertex",
        "root",
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.duplicate_groups(spark, sample_dir).toArrow(),
        run_sql(sample_dir, jobs_sql.DUPLICATE_GROUPS),
    )
