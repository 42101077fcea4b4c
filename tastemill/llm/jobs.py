"""Jobs that run each corpus operator on its full table in the data directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    boilerplate,
    decontamination,
    mixing,
    near_duplicates,
    pii,
    quality,
    recipe,
    search,
    sharding,
    token_files,
    toxicity,
)
from tastemill.llm.pii_labelers import PII_KINDS
from tastemill.llm.tables import read_table
from tastemill.sources.warehouse import Warehouse


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, best-matching benchmark item and matching tiles."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as token files and read them back: ``doc_id, start, n_tokens, ids_crc32``.

    Files are written to the ``tokens`` directory. The tokenizer defaults to the recipe's, in ``$TOKENIZER_DIR``.
    """
    tokens_dir = f"{Warehouse(spark, out_dir).folder}/tokens"
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_NAME
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer_file,
        recipe.END_ID,
    )
    return token_files.token_checksums(spark, tokens_dir)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard 0.75) and whether it is retained."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantised inner product for each vector whose id is divisible by 100."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"), scale=1024)
    return search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity: ``doc_id, held_out, score, predicted`` and the toxic ``spans``."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, recipe.read_training_labels(spark, data_dir, "toxic")
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns("toxic", recipe.TOXICITY_THRESHOLD), "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, including repeats, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        docs, recipe.source_weights, recipe.MIX_VOLUME, recipe.MAX_COPIES
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII per document: counts and a SHA-256 of the ``certain`` spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    certain_kinds = [kind.name for kind in PII_KINDS if kind.certain]
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in certain_kinds
        ),
        f"sha2({format_spans('filter(spans, span -> span.certain)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text with site boilerplate removed, plus total and dropped line counts."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", boilerplate.visible_text(F.col("html")).alias("text")
    )
    return boilerplate.remove_boilerplate(texts).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write shuffled ``shards`` with equal row counts and return each document's position, size and CRC-32."""
    shards_dir = f"{Warehouse(spark, out_dir).folder}/shards"
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), shards_dir, recipe.SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality: ``doc_id, held_out, score, predicted``."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"),
        recipe.train_quality_model(spark, data_dir),
    )
    return scored.select(*_prediction_columns("quality", recipe.QUALITY_THRESHOLD))


def _prediction_columns(label: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        "doc_id",
        F.expr(recipe.HELD_OUT[label]).alias("held_out"),
        "score",
        predicted,
    ]
