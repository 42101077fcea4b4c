"""Build shuffled training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and returns rows of
``docs`` with all input columns preserved, regardless of name. Texts are never truncated, and every stage accepts an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    recipe,
    sharding,
)
from tastemill.llm.tables import read_table
from tastemill.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, and null text is treated as empty. The threshold is inclusive.
    """
    return quality.filter_by_quality(
        docs, recipe.train_quality_model(spark, sf_dir), recipe.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows with no words or no id are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Rows with no words are dropped."""
    return mixing.mix_sources(
        docs, recipe.source_weights, recipe.MIX_VOLUME, recipe.MAX_COPIES
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a random ``shard`` and ``slot``, overwriting those columns if present."""
    return sharding.shuffle_into_shards(docs, recipe.SHARDS).sortWithinPartitions(
        "shard", "slot"
    )


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
