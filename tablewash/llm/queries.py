"""Queries that run each corpus operator on a full table with production settings. Large outputs are hashed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2

from tablewash.llm import bpe, settings
from tablewash.llm.fitting import is_held_out
from tablewash.llm.licenses import scan_licenses
from tablewash.llm.packing import pack_pieces
from tablewash.llm.personal_data import find_personal_data
from tablewash.llm.pieces import tokenize_into_pieces
from tablewash.llm.quality import score_quality
from tablewash.llm.simhash import near_duplicate_groups
from tablewash.llm.tokens import vocabulary_path
from tablewash.llm.toxicity import score_toxicity
from tablewash.llm.url_filter import classify_urls
from tablewash.llm.voronoi import quantize, top_k_join
from tablewash.queries.tables import load_table


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(load_table(spark, data_dir, "pages"), settings.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence, replacing its token ids with a checksum."""
    docs = load_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(settings.TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        settings.SEQUENCE_TOKENS,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and digest cover pattern matches only."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    tagged = find_personal_data(load_table(spark, data_dir, "documents"))
    matched = tagged.withColumn(
        "matched", F.filter("spans", lambda span: span.by_pattern)
    )
    kinds = ("email", "ip", "card", "phone")
    return matched.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matched, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_spans('matched')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    ranks = bpe.load_ranks(vocabulary_path(settings.RANK_FILE))
    return bpe.encode_documents(
        load_table(spark, data_dir, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses detected in each document as a comma-separated string."""
    detected = scan_licenses(load_table(spark, data_dir, "documents"))
    return detected.withColumn("licenses", array_join("licenses", ","))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = load_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. Labels of ``held_out`` documents are excluded from training."""
    labels = settings.read_training_labels(spark, data_dir, "quality")
    return _with_held_out_flag(
        score_quality(
            load_table(spark, data_dir, "documents"), labels, settings.PAGE_METADATA
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, excluding self-matches."""
    vector = quantize(col("embedding"), settings.VECTOR_SCALE).alias("vector")
    embeddings = load_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), vector
    )
    queries = embeddings.where(col("id") % settings.QUERY_EVERY == 0)
    return top_k_join(
        queries, embeddings, settings.N_NEIGHBOURS, skip_own_id=True
    ).withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document. Labels of ``held_out`` documents are excluded from training."""
    labels = settings.read_training_labels(spark, data_dir, "toxic")
    return _with_held_out_flag(
        score_toxicity(load_table(spark, data_dir, "documents"), labels)
    )


def _with_held_out_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), *scores.columns[1:]
    )
