"""Contract tests for how every operator handles empty input and extra columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, col, lit

from starmart.llm.embedding_dedup import find_similar_vectors
from starmart.llm.katz import score_documents, train_katz
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.quality import evaluate_quality
from starmart.llm.sentence_pieces import decode_pieces, encode_pieces
from starmart.llm.sharding import assign_shards
from starmart.llm.substring_dedup import remove_repeated_windows
from starmart.llm.suffix_dedup import remove_repeated_bytes
from starmart.llm.toxicity import score_toxicity, train_severity
from starmart.storage.scratch import scratch_folder
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_documents_df, generate_text


def labels(rows):
    return rows.select("doc_id", lit(1).alias("quality"), lit(1).alias("grade"))


def own_scores(rows):
    return score_documents(
        rows, train_katz(rows, scratch_folder(rows.sparkSession, "model"), 2)
    )


OPERATORS = {
    "katz": own_scores,
    "shards": lambda rows: assign_shards(rows, 100),
    "suffixes": remove_repeated_bytes,
    "vectors": find_similar_vectors,
    "windows": remove_repeated_windows,
    "pieces": lambda rows: decode_pieces(encode_pieces(rows)),
    "minhash": find_near_duplicates,
    "toxicity": lambda rows: score_toxicity(rows, train_severity(rows, labels(rows))),
    "quality": lambda rows: evaluate_quality(rows, labels(rows)),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_empty_input_preserves_extra_columns_and_overwrites_output_columns(
    spark, operator
):
    text = generate_text(random.Random(14), 60)
    required_columns = {
        "lang": lit("en"),
        "vec_id": col("doc_id"),
        "embedding": array(lit(1.0)),
    }
    empty_input_df = make_documents_df(spark, []).withColumns(required_columns)
    empty_result_df = operator(empty_input_df)
    assert empty_result_df.collect() == []

    added_dtypes = {
        name: dtype
        for name, dtype in empty_result_df.dtypes
        if name not in empty_input_df.columns
    }
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, *added_dtypes], lit("theirs")
    )
    input_df = make_documents_df(spark, [(1, text), (1, text), (2, text)]).withColumns(
        required_columns | extra_columns
    )
    result_df = operator(input_df)
    assert sorted(result_df.dtypes) == sorted(
        (dict(input_df.dtypes) | added_dtypes).items()
    )
    actual = result_df.collect()
    assert len(actual) == 3
    assert all(
        (row[name] == "theirs") != (name in added_dtypes)
        for row in actual
        for name in extra_columns
    )
