import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tastemill.llm import jobs, recipe, tokenizing
from tastemill.llm.elias_fano import EliasFano
from tastemill.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    collect_row_counts,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "é",
    "я",
    "世",
    "1",
    "'s",
    "!",
    "<|endoftext|>",
]


def get_tokenizer_path(name=recipe.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name=recipe.TOKENIZER_NAME):
    return tokenizing.Encoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str())


def reference_token_ids(text, name=recipe.TOKENIZER_NAME):
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 5), max_size=30),
    st.sampled_from([1, 40]),
)
def test_elias_fano_round_trips_with_random_access(values, repeats):
    values = np.array(sorted(values * repeats), np.int64)
    indices = np.random.default_rng(0).permutation(len(values))
    assert (
        EliasFano.from_bytes(EliasFano.encode(values).to_bytes()).take(indices).tolist()
        == values[indices].tolist()
    )


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 100_000).astype(np.int64)
    )
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.2 + np.log2(
        offsets[-1] / len(offsets)
    )
    assert np.array_equal(encoded.take(np.arange(len(offsets))), offsets)
    with pytest.raises(IndexError):
        encoded.take([len(offsets)])
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("name", [recipe.TOKENIZER_NAME, "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "MEMO_BYTES", 2000)
        token_ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_files_in_id_order(spark, tmp_path, end_id):
    rng = random.Random(1)
    output_dir = str(tmp_path / "token files")
    rows = make_edge_case_rows() + [
        (rng.randrange(100, 10**9), random_text(rng, 30)) for _ in range(600)
    ]
    manifest_df = write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        get_tokenizer_path(),
        end_id,
        file_tokens=3000,
    )
    assert manifest_df.count() == len(list(Path(output_dir).glob("*.bin"))) > 8

    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        expected.append((doc_id, start, [*reference_token_ids(text), end_id]))
        start += len(expected[-1][2])
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )

    first_file_bytes = min(Path(output_dir).glob("*.bin")).read_bytes()
    assert TokenFile(pa.BufferReader(first_file_bytes))[3].tolist() == expected[3][2]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(first_file_bytes[1:]))


def test_empty_input_writes_no_token_files_and_existing_path_raises(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(
        create_documents_df(spark, []), output_dir, get_tokenizer_path(), 2
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, []), output_dir, get_tokenizer_path(), 2
        )


def test_job_reports_token_offsets_counts_and_checksums(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(
            collect_row_counts(
                jobs.export_tokens(spark, sample_dir),
                "doc_id",
                "start",
                "n_tokens",
                "ids_crc32",
            )
        )
        == expected
    )
