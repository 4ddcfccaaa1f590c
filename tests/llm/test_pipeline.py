from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, lit

import corpus_pipeline
from starmart.llm.tasks import checkpoint
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    apply_random_edits,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.llm.test_packing import brute_force_pack as pieces_of

CLEAN = range(300)
JUNK = range(300, 340)
TOXIC = range(340, 400)
SHORT = 400
COPY = 401
NEAR_COPY = 402
QUOTING = 403


@pytest.fixture(scope="module")
def texts():
    # The low-quality text is synthetic, and "grumble" is a placeholder for a toxic word.
    rng = random.Random(15)
    generated = [generate_text(rng, 150).lower() for _ in range(400)]
    for doc_id in JUNK:
        generated[doc_id] = generated[doc_id].replace(" ", " | ")
    for doc_id in TOXIC:
        generated[doc_id] += " grumble" * rng.randint(2, 5)
    quote = " ".join(split_words(generated[2])[40:100])
    return [
        *generated,
        "too short",
        generated[0],
        apply_random_edits(rng, generated[1], 1),
        f"own start\n{quote} own end",
    ]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    metadata_columns = {"lang": lit("en"), "n_chars": length("text").cast("long")}
    documents_df = make_documents_df(spark, list(enumerate(texts))).withColumns(
        metadata_columns
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 400, 2)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, texts, data_dir):
    documents_df, expected_texts = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ), dict(enumerate(texts))
    dropped_ids_by_stage = [[*JUNK, SHORT], TOXIC, [COPY, NEAR_COPY], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        documents_df = checkpoint(stage(spark, documents_df, data_dir), name)
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            expected_texts[QUOTING] = "own start\nown end"
        assert to_multiset(documents_df) == to_multiset(
            (doc_id, text, "en", len(text)) for doc_id, text in expected_texts.items()
        )

    sequences = corpus_pipeline.run(spark, data_dir).collect()
    actual = to_multiset((*row[:4], bytes(row["token_ids"])) for row in sequences)
    assert actual == to_multiset(pieces_of(expected_texts.items(), 1024))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, documents, data_dir, name, stage
):
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    input_df = documents.withColumns(
        null_columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs"))
    )
    result_df = stage(spark, input_df, data_dir)
    empty_result_df = stage(spark, input_df.limit(0), data_dir)
    rows = result_df.collect()
    assert (
        rows
        and empty_result_df.collect() == []
        and empty_result_df.dtypes == result_df.dtypes
    )
    if name != "packing":
        assert result_df.dtypes == input_df.dtypes
        assert all(
            row[column] == "theirs"
            for row in rows
            for column in CONFLICTING_COLUMN_NAMES
        )


def test_failed_job_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    def run_job(input_dir, **conditions):
        stages = [
            (
                name,
                lambda _spark, df, _data_dir, condition=condition: df.filter(condition),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([input_dir, str(tmp_path)], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    failing_condition = "assert_true(doc_id < 5) IS NULL"
    with pytest.raises(PySparkException):
        run_job(data_dir, first="doc_id < 10", second=failing_condition)
    report = run_job(data_dir, first=failing_condition, second="doc_id > 7")
    assert [(entry["rows_in"], entry["rows_out"]) for entry in report] == [
        (404, 10),
        (10, 2),
    ]
    assert to_multiset(
        spark.read.parquet(report[-1]["folder"]), "doc_id"
    ) == to_multiset([(8,), (9,)])
    assert (
        run_job(data_dir, first=failing_condition, second=failing_condition) == report
    )
    for input_dir, stage_names in (
        (str(tmp_path), ["first", "second"]),
        (data_dir, ["first", "third"]),
    ):
        with pytest.raises(ValueError, match="other documents or stages"):
            run_job(input_dir, **dict.fromkeys(stage_names, failing_condition))
