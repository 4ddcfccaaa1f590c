from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starmart.llm.quality import (
    COUNT_COLUMNS,
    binomial_p_value,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.llm.corpora import to_multiset, make_documents_df, generate_text, split_words

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_quality(doc_id, text):
    """Return the document's ID, its quality counts and whether it fails the base rules."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, corpus
):
    half_repeated = " ".join(
        [*map(str, range(13)), *map(str, range(13)), *map(str, range(100, 126))]
    )
    texts = [
        "a a a a",
        "a a a",
        "a\n a\na\r\n\n\n \na\n",
        "#*$%&|<> 😀",
        half_repeated,
        half_repeated[:-4],
    ]
    rows = corpus + list(enumerate(texts, 1000))
    documents_df = make_documents_df(spark, rows).withColumn(
        "lang", when(col("doc_id") > 99, "en")
    )
    result_df = evaluate_quality(documents_df, spark.createDataFrame([], LABELS_SCHEMA))
    expected = [compute_expected_quality(*row) for row in rows]
    actual = to_multiset(result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert actual == to_multiset((*row, not row[-1]) for row in expected)


def test_cutoffs_are_calibrated_per_stratum_given_enough_labels(spark):
    rng = random.Random(10)
    rows = []
    labels = [(None, 1), (0, None), (0, 1)]
    # Simulate low-quality text by appending symbols. Some symbols are normal in the "code" stratum.
    for lang, count, baseline_symbols in [
        ("en", 300, 0),
        (None, 300, 0),
        ("code", 300, 40),
        ("rare", 20, 0),
    ]:
        for i in range(count):
            is_good = i % 10 < 8
            symbols = "#" * (baseline_symbols if is_good else 4 * baseline_symbols + 30)
            labels += [(len(rows), int(is_good))] * (i % 2 == 0)
            rows.append(
                (len(rows), generate_text(rng, 60).lower() + symbols, lang, is_good)
            )
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, good boolean"
    )
    for row in evaluate_quality(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect():
        assert (row["cutoff"] is None) == (row["lang"] == "rare")
        assert row["kept"] == (row["good"] or row["lang"] == "rare")


def test_false_rejection_rate_is_bounded_in_all_strata_simultaneously(spark):
    # Most rows are low quality and their scores overlap the good rows', which favors an overly strict cutoff.
    rng = np.random.default_rng(11)
    is_good = np.tile(np.arange(2000) < 500, 100)
    excess = np.where(
        is_good, rng.exponential(size=len(is_good)), rng.uniform(1, 9, len(is_good))
    )
    holdout = pa.table(
        {"stratum": np.arange(len(is_good)) // 2000, "good": is_good, "excess": excess}
    )
    cutoffs = calibrate_cutoffs(spark.createDataFrame(holdout), 0.05, 0.95).collect()
    false_rejection_rates = [math.exp(-row["cutoff"]) for row in cutoffs]
    assert len(false_rejection_rates) == 100
    assert 0.005 < max(false_rejection_rates) <= 0.05


def test_p_values_are_exact(spark):
    cases = [(0, 0), (0, 90), (3, 200), (10, 200), (900, 20_000), (11, 200)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    actual = cases_df.select(binomial_p_value(col("k"), col("n"), 0.05)).collect()
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases[:-1]
    ]
    assert [row[0] for row in actual] == pytest.approx([*expected, 1], rel=1e-9)
