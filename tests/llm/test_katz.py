from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pytest

from starmart.llm import ngram_tables
from starmart.llm.katz import (
    FIXED_POINT_SCALE,
    KatzModel,
    good_turing_discounts,
    score_documents,
    train_katz,
)
from starmart.llm.parcels import unpack
from tests.builders import executed_plans
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    make_edge_case_corpus,
)

START, END, UNKNOWN = object(), object(), object()


class ReferenceKatzModel:
    """Reference implementation of the standard Katz backoff recursion, using dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        counts_of_counts = [[0] * 8 for _ in range(order)]
        for history, counts in self.after.items():
            for count in counts.values():
                counts_of_counts[len(history)][min(count, 7)] += 1
        self.losses = [
            good_turing_discounts(histogram) for histogram in counts_of_counts
        ]
        self.distribution = cache(self._distribution)

    def events(self, text):
        tokens = (START, *split_lowercase_words(text), END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def _distribution(self, history):
        counts = self.after[history]
        discounts = self.losses[len(history)]
        discounted = {
            token: count - discounts[min(count, 7)] / FIXED_POINT_SCALE
            for token, count in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        probs = {token: mass / total for token, mass in discounted.items()}
        lower_order_mass = (
            sum(self.probability(history[1:], t) for t in probs) if history else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, history, token):
        probs, backoff_weight = self.distribution(history)
        if token in probs:
            return probs[token]
        return (
            backoff_weight * self.probability(history[1:], token)
            if history
            else backoff_weight
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def assert_scores_match(scored_rows, reference):
    counts = reference.after[()]
    for row in scored_rows:
        tokens = [*split_lowercase_words(row["text"]), END]
        total = counts.total() + len(counts) + 1
        base_score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-6)


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_model(spark, tmp_path, documents, corpus, order):
    trained = train_katz(documents, str(tmp_path / "model"), order)
    model = KatzModel.load(spark, trained.location)
    reference = ReferenceKatzModel([text for _, text in corpus], order)
    rows = corpus + make_edge_case_corpus(seed=1)
    assert model == trained
    assert (model.n_tokens, model.n_words) == (
        reference.after[()].total(),
        len(reference.after[()]),
    )
    scored_rows = score_documents(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert_scores_match(scored_rows, reference)


def test_scores_match_with_multi_stage_shuffle(
    spark, tmp_path, documents, corpus, many_shards
):
    model = train_katz(documents, str(tmp_path / "model"))
    reference = ReferenceKatzModel([text for _, text in corpus], 3)
    assert_scores_match(score_documents(documents, model).collect(), reference)


def test_every_distribution_sums_to_one(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcde", [9, 5, 3, 1, 1], k=6)) for _ in range(40)]
    texts += ["only this"] * 9
    reference = ReferenceKatzModel(texts, 3)
    for history in list(reference.after):
        total = sum(
            reference.probability(history, t) for t in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)

    model = train_katz(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path / "model")
    )
    words = [*"abcde", "only", "this", "new"]
    trigrams = [f"{u} {v} {w}" for u in words for v in words for w in words]
    # With this many blocks, each shard's lookups are served by several replicas.
    scored_df = score_documents(
        make_documents_df(spark, list(enumerate(trigrams)), 2 * model.shards), model
    )
    assert_scores_match(scored_df.collect(), reference)


def test_model_is_stored_as_parquet_and_ignores_row_order(spark, tmp_path):
    texts = ["a b c", "a b d", "c a b c", "b", ""]
    df = make_documents_df(spark, list(enumerate(texts)))
    reference = ReferenceKatzModel(texts, 3)
    model = train_katz(df, str(tmp_path / "model"))
    tables = {n: spark.read.parquet(f"{model.location}/ngrams_{n}") for n in (1, 2, 3)}
    for n, table in tables.items():
        counters = [
            counts
            for history, counts in reference.after.items()
            if len(history) == n - 1
        ]
        expected = sorted(count for counts in counters for count in counts.values())
        assert sorted(row["count"] for row in table.collect()) == expected

    ab_bigram_df = tables[2].filter("count = 3").drop("count")
    trigrams = tables[3].join(ab_bigram_df, ["word_1", "word_2"]).collect()
    assert sorted(row["count"] for row in trigrams) == [1, 2]
    assert 10 ** trigrams[0]["backoff"] == pytest.approx(
        reference.distribution(("a", "b"))[1], rel=1e-6
    )

    rewritten = replace(model, location=str(tmp_path / "rewritten"))
    for n, table in tables.items():
        table.repartition(3).write.parquet(rewritten.folder(n))
    assert_scores_match(score_documents(df, rewritten).collect(), reference)


def test_only_large_or_partitioned_tables_are_read_row_by_row(
    spark, tmp_path, monkeypatch
):
    texts = ["a b c", "a b d", "c a b c", "b", ""]
    df = make_documents_df(spark, list(enumerate(texts)))
    reference = ReferenceKatzModel(texts, 2)
    model = train_katz(df, str(tmp_path / "model"), 2)
    with executed_plans(spark) as plans:
        assert_scores_match(score_documents(df, model).collect(), reference)
    assert plans and not any("word_1" in plan for plan in plans)

    def read_bigrams(path):
        with executed_plans(spark) as plans:
            messages = ngram_tables.read_shards(
                spark, path, model.schema(2), 2, 3
            ).collect()
        records = [
            (shard, *row)
            for shard, payload in messages
            for row in zip(*unpack(payload))
        ]
        return sorted(records), any("word_1" in plan for plan in plans)

    bigrams, used_row_scan = read_bigrams(model.folder(2))
    assert not used_row_scan
    assert sorted(row[1:] for row in bigrams) == sorted(
        map(tuple, model.table(spark, 2).collect())
    )
    model.table(spark, 2).write.partitionBy("count").parquet(
        str(tmp_path / "partitioned")
    )
    assert read_bigrams(str(tmp_path / "partitioned")) == (bigrams, True)
    monkeypatch.setattr(ngram_tables, "MAX_WHOLE_FILE_BYTES", 10)
    assert read_bigrams(model.folder(2)) == (bigrams, True)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_find_rows_matches_exactly_the_stored_keys(size):
    rng = np.random.default_rng(size)
    stored_keys = np.unique(rng.integers(0, 100, (size, 2)), axis=0)
    lookup_keys = np.concatenate([rng.integers(0, 100, (9000, 2)), stored_keys])
    index_by_key = {tuple(key): index for index, key in enumerate(stored_keys)}
    actual = ngram_tables.find_rows(list(stored_keys.T), list(lookup_keys.T))
    assert actual.tolist() == [index_by_key.get(tuple(key), -1) for key in lookup_keys]


def test_discounts_match_katz_formula():
    discounts = good_turing_discounts([0, 1000, 300, 150, 90, 60, 40, 500])
    assert 1 - discounts[1] / FIXED_POINT_SCALE == pytest.approx(
        (0.6 - 0.24) / 0.76, abs=1e-3
    )
    assert 2 - discounts[2] / FIXED_POINT_SCALE == pytest.approx(
        2 * (0.75 - 0.24) / 0.76, abs=1e-3
    )
    assert discounts[0] == discounts[6] == discounts[7] == 0
    assert (
        good_turing_discounts([0, 5, 0, 0, 0, 0, 0, 0])[1:6]
        == [FIXED_POINT_SCALE // 2] * 5
    )


def test_empty_model_treats_all_tokens_as_unknown(spark, tmp_path):
    model = train_katz(make_documents_df(spark, []), str(tmp_path / "model"))
    [row] = score_documents(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
    with pytest.raises(FileNotFoundError):
        KatzModel.load(spark, str(tmp_path))
