import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tastemill.llm import jobs, mixing, recipe
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    collect_row_counts,
    split_words,
    write_corpus,
)
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "books", "code", "spam", None], [10, 1, 4, 1, 3], k=3000
    )
    return create_documents_df(
        spark,
        (
            (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
            for doc_id, source in enumerate(sources)
        ),
    )


def test_redistributes_excess_from_capped_sources():
    assert mixing.capped_targets([10, 30, 160], [3, 1, 2], 1.5, 2) == [20, 60, 220]
    assert mixing.capped_targets([100, 100, 0], [3, 1, 2], 1, 2) == [150, 50, 0]
    assert mixing.capped_targets([10, 90], [1, 0], 1, 3) == [30, 0]


def test_exponentially_tilted_rates_meet_targets_with_bounded_rounding_error(docs):
    weights = {"web": 3, "books": 6, "code": 6, None: 4}
    plan_df = mixing.plan_mix(docs, weights, volume=1.2, max_copies=3)
    plan_pdf = (
        plan_df.toArrow().to_pandas().query("size > 0").fillna({"source": "none"})
    )
    assert plan_pdf.groupby("source")["target"].first().sum() == approx(
        1.2 * plan_pdf["size"].sum()
    )
    assert (
        (plan_pdf.copies - plan_pdf.rate).abs() < 1
    ).all() and plan_pdf.copies.max() == 3
    for source, source_pdf in plan_pdf.groupby("source"):
        target = source_pdf.target.iloc[0]
        assert source_pdf.rate @ source_pdf["size"] == approx(target, rel=1e-6)
        assert (
            abs(source_pdf.copies @ source_pdf["size"] - target)
            <= source_pdf["size"].max() / 2
        )
        if source not in ("books", "spam"):
            tilt = (np.log(source_pdf.rate) / source_pdf["size"])[source_pdf.rate < 3]
            assert tilt.min() == approx(tilt.max())
    repartitioned_plan_df = mixing.plan_mix(
        docs.repartition(7), weights, volume=1.2, max_copies=3
    )
    assert collect_by_key(repartitioned_plan_df, "doc_id", "copies") == collect_by_key(
        plan_df, "doc_id", "copies"
    )


def test_rounding_preserves_mean_sampling_rate(docs):
    plan_pdf = (
        mixing.plan_mix(docs, {"web": 1}, volume=0.25)
        .where("source = 'web' AND size > 0")
        .toArrow()
        .to_pandas()
    )
    for _, bucket_pdf in plan_pdf.groupby(plan_pdf.rate.rank(pct=True) > 0.5):
        assert bucket_pdf.copies.mean() == approx(bucket_pdf.rate.mean(), abs=0.05)


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    sizes = [400] * 5 + list(range(20, 80))
    rows = [
        (100 * source + index, "w " * size, str(source))
        for source in range(12)
        for index, size in enumerate(sizes)
    ]
    plan_df = mixing.plan_mix(
        create_documents_df(spark, rows), lambda sources: [1] * len(sources), volume=1.3
    )
    rounding_errors_df = plan_df.groupBy("source").agg(
        F.expr("abs(sum(size * copies) - first(target)) AS gap")
    )
    assert max(collect_by_key(rounding_errors_df, "source", "gap").values()) < 40


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, [None, "", "a"][len(row[1] or "") % 3]) for row in make_edge_case_rows()
    ]
    docs = create_documents_df(spark, rows)
    plan_df = mixing.plan_mix(docs, recipe.source_weights, volume=1.5)
    assert collect_row_counts(plan_df, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert collect_row_counts(plan_df.where("size = 0"), "copies") == {(0,): 4}
    mixed_df = mixing.mix_sources(docs, recipe.source_weights, volume=1.5)
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)
    )
    assert mixing.plan_mix(docs.limit(0), {}).isEmpty()


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="more than 4 sources"):
        mixing.plan_mix(docs, {})


def test_source_mix_job_assigns_weights_in_code_point_order_nulls_last(spark, tmp_path):
    doc_counts = {"B": 20, "a": 20, "～": 2, "\U0001f33f": 20, None: 18}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        {"doc_id": doc_id, "text": "a b\tc\nd\x0be", "source": source}
        for doc_id, source in enumerate(sources)
    ]
    mix_df = jobs.source_mix(spark, write_corpus(tmp_path, documents=rows))
    sampled_totals = collect_by_key(
        mix_df.groupBy("source", "target").sum("taken"),
        "source",
        "target",
        "sum(taken)",
    )
    assert sampled_totals == {
        ("B", 200): 200,
        ("a", 90): 90,
        ("～", 20): 20,
        ("\U0001f33f", 200): 200,
        (None, 90): 90,
    }
