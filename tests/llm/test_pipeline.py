"""Tests for the pipeline stages from raw documents to shards. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tastemill.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    collect_row_counts,
    write_corpus,
)

JUNK = range(300, 400)
NEAR_COPIES = range(400, 430)
LEAKS = range(430, 440)

parametrize_stages = pytest.mark.parametrize(
    ("name", "apply"),
    corpus_pipeline.PIPELINE_STAGES,
    ids=list(dict(corpus_pipeline.PIPELINE_STAGES)),
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 100) for _ in range(300)]
    benchmark_words = random_text(rng, 30).split()
    texts = clean_texts + [
        random_text(rng, 100).upper().replace(" ", "!! ") for _ in JUNK
    ]
    texts += [f"{text} ba" for text in clean_texts[: len(NEAR_COPIES)]]
    texts += [
        " ".join([*benchmark_words[15:], random_text(rng, 70), *benchmark_words[:15]])
        for _ in LEAKS
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "xx", "abc"[doc_id % 3], len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id not in JUNK), 0) for doc_id in range(0, 400, 2)],
        benchmark=[(1, " ".join(benchmark_words))],
    )


def test_pipeline_applies_every_stage(spark, data_dir):
    sharded_df = corpus_pipeline.run(spark, data_dir)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    doc_counts = collect_row_counts(sharded_df, "doc_id")
    assert max(doc_counts) < (JUNK[0],) and max(doc_counts.values()) == 2
    assert collect_row_counts(sharded_df, "source") == {
        ("a",): 200,
        ("b",): 83,
        ("c",): 167,
    }
    assert Counter(collect_row_counts(sharded_df, "shard").values()) == {56: 6, 57: 2}


@parametrize_stages
def test_stage_does_not_modify_retained_edge_case_rows(spark, data_dir, name, apply):
    docs_df = materialize(create_documents_df(spark, make_edge_case_rows()))
    result_df = materialize(apply(spark, docs_df, data_dir)).drop("shard", "slot")
    assert result_df.dtypes == docs_df.dtypes
    assert not result_df.isEmpty() and result_df.subtract(docs_df).isEmpty()


@parametrize_stages
def test_stage_handles_empty_input(spark, data_dir, name, apply):
    assert materialize(
        apply(spark, materialize(create_documents_df(spark, [])), data_dir)
    ).isEmpty()
