import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm import frames
from tastemill.llm.words import Words, text_batch_slices
from tests.llm.corpus import split_words
from tests.support import collect_by_key, session_settings

TEXTS = st.lists(
    st.none() | st.text("aAbß世\U0001f33f\0 \t\n,’« ", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_normalised_words_map_to_code_point_spans(texts):
    words = Words.normalised(pa.array(texts, pa.string()))
    spans = list(zip(words.code_points(words.starts), words.code_points(words.ends)))
    assert spans == [
        word.span()
        for text in texts
        for word in re.finditer("[aAbß世\U0001f33f]+", text or "")
    ]


def test_batches_cover_each_text_once_and_end_after_long_text():
    texts = pa.array(["a", "b" * 50, None, "c", "d" * 9, "e"])
    assert list(text_batch_slices(texts, 10)) == [slice(0, 2), slice(2, 5), slice(5, 6)]


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    def count_by_key(table):
        return (
            table.group_by("key")
            .aggregate([("id", "count")])
            .combine_chunks()
            .to_batches()[0]
        )

    input_df = spark.range(400).selectExpr("id", "bigint(sqrt(id)) AS key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        counts_df = frames.map_groups(
            input_df, "key", count_by_key, "key bigint, id_count bigint"
        )
        assert collect_by_key(counts_df, "key", "id_count") == {
            key: 2 * key + 1 for key in range(20)
        }


def test_offsets_accumulate_across_bands(spark, monkeypatch):
    monkeypatch.setattr(frames, "PARTS_PER_BAND", 7)
    offsets_df = frames.with_offsets(
        spark.range(30).withColumn("size", F.col("id")), ["id"], "size"
    )
    assert collect_by_key(offsets_df, "id", "offset") == {
        part_id: sum(range(part_id)) for part_id in range(30)
    }
