"""Queries that run each operator with production parameters on a data directory's full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, size, trim

from starmart.llm.embedding_dedup import find_similar_vectors
from starmart.llm.katz import score_documents, train_katz
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.quality import COUNT_COLUMNS, evaluate_quality
from starmart.llm.sentence_pieces import encode_pieces
from starmart.llm.sharding import assign_shards
from starmart.llm.substring_dedup import remove_repeated_windows
from starmart.llm.suffix_dedup import remove_repeated_bytes
from starmart.llm.tasks import text_or_empty
from starmart.llm.texts import WHITESPACE_PATTERN
from starmart.llm.toxicity import SeverityModel, score_toxicity, train_severity
from starmart.storage.scratch import scratch_folder

# Minimum abusive word counts for moderate and severe toxicity. Other toxic documents are mild.
SEVERITY_THRESHOLDS = (4, 16)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(_texts(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 20-word windows that occurred earlier."""
    normalized_text = trim(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    return remove_repeated_windows(_texts(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sequences of at most 1024 tokens, with a checksum in place of the token ids.

    Each sequence contains exactly one document chunk, so ``offset`` is always 0.
    """
    return pack_documents(_texts(spark, data_dir), max_length=1024).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "bucket",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(_texts(spark, data_dir)).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trip",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained with one seventh of documents held out."""
    documents = _texts(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_katz(
        documents.filter(~is_held_out), scratch_folder(spark, "katz"), order=3
    )
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard containing at most 64 MiB of text."""
    return assign_shards(_texts(spark, data_dir), max_bytes=64 << 20).drop("text")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    components = find_similar_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.9
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share at least 80% of their word bigrams."""
    return find_near_duplicates(_texts(spark, data_dir), 2, threshold=0.8).drop("text")


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a four-grade severity model on the labelled documents in ``data_dir``."""
    grades = read(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return train_severity(
        _texts(spark, data_dir), grades, escalate_at=SEVERITY_THRESHOLDS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is toxic."""
    return score_toxicity(
        _texts(spark, data_dir), severity_model(spark, data_dir)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and its verdict under the cutoff for its language."""
    evaluated = evaluate_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "excess", "cutoff"
    )
