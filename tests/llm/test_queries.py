"""Test the predefined queries on the sample tables against brute-force results and held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from starmart.llm import queries
from starmart.llm.quality import COUNT_COLUMNS
from starmart.llm.toxicity import score_toxicity, train_severity
from tests.comparison import get_data_dir
from tests.llm import (
    test_katz,
    test_near_dedup,
    test_packing,
    test_quality,
    test_substring_dedup,
    test_suffix_dedup,
)
from tests.llm.corpora import to_multiset


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return queries.read(spark, folder, "documents").select("doc_id", "text").collect()


def test_language_model_scores(spark, folder, rows):
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = test_katz.ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    scored_rows = queries.language_model_scores(spark, folder).collect()
    texts_by_id = dict(rows)
    assert {row["doc_id"] for row in scored_rows if row["held_out"]} == held_out_ids
    assert [row["train_tokens"] for row in scored_rows] == [
        reference_model.after[()].total()
    ] * len(rows)
    rows_with_text = [
        row.asDict() | {"text": texts_by_id[row["doc_id"]]} for row in scored_rows
    ]
    test_katz.assert_scores_match(rows_with_text, reference_model)


def test_repeated_byte_strings(spark, folder, rows):
    expected = (
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in test_suffix_dedup.brute_force(rows, 50)
    )
    assert to_multiset(queries.repeated_byte_strings(spark, folder)) == to_multiset(
        expected
    )


def test_repeated_word_windows(spark, folder, rows):
    expected = (
        (
            doc_id,
            n_words,
            len(removed_positions),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, removed_positions, kept_words in test_substring_dedup.brute_force(
            rows, 20
        )
    )
    assert to_multiset(queries.repeated_word_windows(spark, folder)) == to_multiset(
        expected
    )


def test_packed_sequences(spark, folder, rows):
    expected = (
        (*placement, zlib.crc32(token_ids), doc_tokens, 0)
        for *placement, doc_tokens, token_ids in test_packing.brute_force_pack(
            rows, 1024
        )
    )
    packed_df = queries.packed_sequences(spark, folder).drop("sequence_id", "bucket")
    assert to_multiset(packed_df) == to_multiset(expected)


def test_near_duplicate_documents(spark, folder, rows):
    expected = test_near_dedup.brute_force_dedup(rows, 2)
    assert to_multiset(queries.near_duplicate_documents(spark, folder)) == to_multiset(
        expected
    )


def test_quality_verdicts(spark, folder, rows):
    actual = to_multiset(
        queries.quality_verdicts(spark, folder), "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert actual == to_multiset(
        test_quality.compute_expected_quality(*row) for row in rows
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.document_shards, "documents", "doc_id"),
        (queries.sentence_piece_ids, "documents", "doc_id"),
        (queries.toxicity_scores, "documents", "doc_id"),
        (queries.similar_embeddings, "embeddings", "vec_id"),
    ],
)
def test_every_row_has_a_result(spark, folder, query, table, key):
    assert to_multiset(query(spark, folder).dropna(), key) == to_multiset(
        queries.read(spark, folder, table), key
    )


def test_detects_toxic_documents_in_held_out_set(spark):
    data_dir = get_data_dir("sf0.1")
    documents_df, labels_df = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    grades_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    held_out_condition = "doc_id % 4 = 0"
    train_df = grades_df.filter(f"NOT {held_out_condition}")
    model = train_severity(
        documents_df, train_df, escalate_at=queries.SEVERITY_THRESHOLDS
    )
    scored_df = score_toxicity(documents_df, model).select("doc_id", "toxic")
    confusion_matrix = to_multiset(
        scored_df.join(grades_df.filter(held_out_condition), "doc_id"), "grade", "toxic"
    )
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]
