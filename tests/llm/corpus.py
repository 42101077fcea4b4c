"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.tables import SCHEMAS
from tests.support import create_arrow_table, create_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvñ" for vowel in "aeiouä"]

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "row rank count size score spans node block bucket draw rate copies copy name number offset position content bytes "
    "text_key listed_key lines common kept component_id n_shingles matches label start file email cell entries odd.name"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering nulls, blanks, duplicate rows, a duplicate id, and very long texts and words."""
    long_text = random_text(random.Random(0), 120_000)
    return [
        (-5, None),
        (1, ""),
        (2, " \t\r\n"),
        (3, "one"),
        (4, "Grüße \U0001f33f 世界 end\0"),
        (5, "a row that is there twice over"),
        (5, "a row that is there twice over"),
        (6, "one id with"),
        (6, "two different texts"),
        (None, "a text without any id"),
        (None, None),
        (7, long_text),
        (2**62, "x" * 300_000),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text[, source]) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def write_corpus(folder: Path, **tables: list) -> str:
    """Write the corpus tables to ``folder`` and return its path. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
