"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Cheap filters run first, and PII is masked only after
deduplication, so that masking cannot turn distinct documents into near duplicates.

Every stage except the last preserves its input columns, regardless of their names. Null text is treated as
empty, other nulls pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tablewash.llm import settings
from tablewash.llm.packing import pack_documents
from tablewash.llm.personal_data import fit_tagger, redact
from tablewash.llm.quality import drop_low_quality
from tablewash.llm.simhash import drop_near_duplicates
from tablewash.llm.tokens import vocabulary_path
from tablewash.llm.toxicity import drop_toxic
from tablewash.queries.tables import load_table
from tablewash.workspace import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, settings.read_training_labels(spark, sf_dir, "toxic"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Duplicate rows are kept or dropped together."""
    return drop_low_quality(
        docs,
        settings.read_training_labels(spark, sf_dir, "quality"),
        settings.PAGE_METADATA,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked_df = docs.withColumn("text", redact(col("text"), fit_tagger(docs)))
    return masked_df.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token IDs, sequence and offset. Empty text yields one token."""
    tokenizer_path = vocabulary_path(settings.TOKENIZER_FILE)
    return pack_documents(
        docs, tokenizer_path, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
