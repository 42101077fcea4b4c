"""Production settings shared by the corpus jobs and the pipeline."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import quality
from tastemill.llm.tables import read_table

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# Holdout predicate per label. Matching documents are excluded from training and reserved for evaluation.
HELD_OUT = {
    "quality": "crc32(string(doc_id)) % 5 = 0",
    "toxic": "crc32(string(doc_id)) % 3 = 1",
}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
SHARDS = 8


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the documents and labels in ``data_dir``."""
    return quality.fit_quality(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one label column as ``doc_id, label``, excluding its holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~F.expr(HELD_OUT[label_col])
    )
    return train_labels.select("doc_id", F.col(label_col).alias("label"))


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))
