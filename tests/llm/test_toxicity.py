from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest

from starmart.llm.toxicity import (
    SeverityModel,
    SparseRows,
    drop_toxic,
    fit_cumulative_link,
    score_toxicity,
    train_severity,
)
from tests.llm.corpora import SYLLABLES, to_multiset, make_documents_df, generate_text

GRADES_SCHEMA = "doc_id long, grade int"
# Placeholder stems for toxic words of severity grades 1, 2 and 3.
TOXIC_STEMS_BY_GRADE = {1: "grumb", 2: "snarl", 3: "wrack"}


def generate_graded_text(rng, grade):
    toxic_words = [
        f"{TOXIC_STEMS_BY_GRADE[grade].title()}{rng.choice(SYLLABLES)}!"
        for _ in range(3 * bool(grade))
    ]
    return " ".join([generate_text(rng, rng.randint(60, 90)), *toxic_words])


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(12)
    return make_documents_df(
        spark,
        [(doc_id, generate_graded_text(rng, doc_id % 4)) for doc_id in range(800)],
    )


@pytest.fixture(scope="module")
def model(spark, graded):
    labels = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (None, 3),
        (0, None),
        (3, 0),
    ]
    return train_severity(
        graded, spark.createDataFrame(labels, GRADES_SCHEMA), max_examples=300
    )


def test_predicts_held_out_grades(graded, model):
    scored_rows = score_toxicity(graded.filter("doc_id >= 400"), model).collect()
    assert (
        model.thresholds == sorted(set(model.thresholds)) and len(model.thresholds) == 3
    )
    assert all(row["toxic"] == (row["doc_id"] % 4 > 0) for row in scored_rows)
    assert mean(row["grade"] == row["doc_id"] % 4 for row in scored_rows) > 0.95
    assert mean(abs(row["severity"] - row["doc_id"] % 4) for row in scored_rows) < 0.1


def test_distinguishes_unseen_toxic_variants_from_benign_words_with_same_prefix(spark):
    # "blatherx" is a placeholder toxic stem. Each document uses a unique variant of its stem.
    rng = random.Random(16)
    stems = ["blathers", "blatherx"]
    rows = [(n, generate_text(rng, 70) + f" {stems[n % 2]}{n}" * 3) for n in range(300)]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], GRADES_SCHEMA)
    filtered_df = drop_toxic(
        make_documents_df(spark, rows[200:]),
        train_severity(make_documents_df(spark, rows), labels_df),
    )
    assert to_multiset(filtered_df) == to_multiset(rows[200::2])


def test_model_round_trips_and_keeps_non_toxic_edge_case_rows(
    spark, tmp_path, documents, corpus, model
):
    model.save(spark, str(tmp_path))
    assert SeverityModel.load(spark, str(tmp_path)) == model
    assert to_multiset(drop_toxic(documents, model)) == to_multiset(corpus)


@pytest.mark.parametrize("labels", [[], [(doc_id, 0) for doc_id in range(50)]])
def test_no_documents_are_flagged_without_toxic_training_examples(
    spark, documents, corpus, labels
):
    model = train_severity(documents, spark.createDataFrame(labels, GRADES_SCHEMA))
    scored_df = score_toxicity(documents, model)
    assert to_multiset(scored_df, "severity", "grade", "toxic") == {
        (0, 0, False): len(corpus)
    }


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(13)
    features = rng.uniform(size=(8000, 3))
    weights = [4, 0, 1.5]
    thresholds = [1, 2.5, 4.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    matrix = SparseRows(*np.divmod(np.arange(features.size), 3), features.ravel(), 8000)
    fitted_params = np.concatenate(fit_cumulative_link(matrix, grades, 3))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.2)
