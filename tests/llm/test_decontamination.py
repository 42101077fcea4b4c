import random
import re
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import decontamination, jobs
from tastemill.llm.decontamination import drop_contaminated, find_contamination
from tastemill.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import collect_by_key, create_df


def naive_greedy_tiling(pattern, text, min_match):
    """Compute greedy string tiling by brute force, repeatedly marking the longest remaining match."""
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, min_match - 1)
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[pattern_start + length] == text[text_start + length]:
                length += 1
            longest_match = max(
                longest_match,
                (pattern_start, text_start, length),
                key=lambda match: match[2],
            )
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return tiles
        (
            pattern[pattern_start : pattern_start + length],
            text[text_start : text_start + length],
        ) = ["tiled pattern"] * length, ["tiled text"] * length
        tiles.append(longest_match)


def items(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.integers(-1, 1), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_matches_naive_tiling(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == naive_greedy_tiling(
        pattern, text, min_match
    )


def test_anchor_ngrams_exclude_shared_question_template(spark):
    rng = random.Random(2)
    benchmark = items(
        spark,
        (
            (item_id, f"which of the following is {item_id} {random_text(rng, 20)}")
            for item_id in range(50)
        ),
    )
    tokenized_df = decontamination._tokenize_items(benchmark, 4, 0.5)
    ngrams_df = tokenized_df.selectExpr(
        "item", "posexplode(seeds) AS (item_word, seed)"
    )
    assert (
        max(
            collect_row_counts(
                decontamination._select_anchor_ngrams(tokenized_df, ngrams_df, 4),
                "seed",
            ).values()
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    long_text_suffix = " ".join(dict(rows)[7].split()[-12:])
    duplicate_text = "A row, that is there!"
    benchmark = [
        (1, None),
        (2, ""),
        (3, "one"),
        (9, duplicate_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, "text without any id"),
    ]
    docs = create_documents_df(spark, rows)
    benchmark = items(spark, [*benchmark, (5, long_text_suffix)])
    result_df = find_contamination(docs, benchmark).selectExpr(
        "*", "size(matches) AS n"
    )
    assert result_df.count() == len(rows)
    assert collect_row_counts(
        result_df.filter("contaminated"), "doc_id", "item_id", "coverage", "n"
    ) == Counter([(5, 4, 1.0, 2), (5, 4, 1.0, 2), (None, None, 1.0, 1), (7, 5, 1.0, 1)])
    cleaned_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert collect_row_counts(cleaned_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [-5, 1, 2, 3, 4, 6, 6, None, 2**62]
    )


def test_handles_empty_tables(spark):
    rows = [(1, "four words are enough")]
    assert find_contamination(
        create_documents_df(spark, []), items(spark, rows)
    ).isEmpty()
    assert collect_row_counts(
        find_contamination(create_documents_df(spark, rows), items(spark, [])),
        "coverage",
        "item_id",
    ) == {(0, None): 1}


def test_benchmark_overlap_job_flags_documents_containing_an_item(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    benchmark_texts = list(map(normalize_text, read_rows(sample_dir, "benchmark")))
    expected = {
        row["doc_id"]: any(map(normalize_text(row).__contains__, benchmark_texts))
        for row in read_rows(sample_dir, "documents")
    }
    assert (
        collect_by_key(
            jobs.benchmark_overlap(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(expected.values())
