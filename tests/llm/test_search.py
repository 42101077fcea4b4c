import math
import random

import pytest
from pyspark.errors import PythonException

from tastemill.llm import jobs, jobs_sql, search
from tests.llm.corpus import (
    run_sql,
    collect_row_counts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def create_sparse_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, terms array<int>, weights array<bigint>", rows)
    )


def test_top_k_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [], []),
        (3, [0], [-1]),
        (3, [0], [-1]),
    ]
    invalid_rows = [
        (None, [0], [9]),
        (4, None, None),
        (5, [0], [None]),
        (6, [0, 1], [9]),
    ]
    corpus_df = create_sparse_vectors_df(spark, valid_rows + invalid_rows)
    result_df = search.top_k(
        corpus_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"), corpus_df
    )
    assert sorted(collect_row_counts(result_df, *RESULT_COLUMNS).elements()) == [
        (1, 1, 2, 0),
        (1, 2, 3, -2),
        (1, 3, 3, -2),
    ]
    assert (
        search.top_k(corpus_df, corpus_df.limit(0)).isEmpty()
        and search.top_k(corpus_df.limit(0), corpus_df).isEmpty()
    )


def test_top_k_raises_on_int64_score_overflow(spark):
    corpus_df = create_sparse_vectors_df(spark, [(1, [0], [2**40]), (2, [0], [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        search.top_k(corpus_df, corpus_df).collect()


def test_job_rounds_down_and_skips_invalid_vectors(spark, tmp_path):
    vectors = {
        0: [1.0, -0.0001],
        1: [0.5, 1.0],
        2: [0.5],
        3: [],
        4: [0.0] * 5000,
        100: None,
        200: [1.0, None],
    }
    vectors |= {300: [math.nan, 1.0], 5: [math.inf, 1.0]}
    data_dir = write_corpus(tmp_path, embeddings=list(vectors.items()))
    result_df = jobs.nearest_embeddings(spark, data_dir)
    assert sorted(collect_row_counts(result_df, *RESULT_COLUMNS)) == [
        (0, 1, 2, 524_288),
        (0, 2, 1, 523_264),
        (0, 3, 3, 0),
        (0, 4, 4, 0),
    ]
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, jobs_sql.NEAREST_EMBEDDINGS)
    )


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.nearest_embeddings(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(sample_dir, jobs_sql.NEAREST_EMBEDDINGS))
