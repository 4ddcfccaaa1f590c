"""Toxicity scoring with cumulative-link ordinal regression on sparse word features.

    P(grade > k | text) = sigmoid(weights . features - thresholds[k])

All grades share the weights and differ only in their ordered thresholds, so the probabilities never
cross, and their sum is the expected grade (McCullagh, "Regression models for ordinal data", 1980).
A feature is the count of a word, or of a prefix stem that covers its inflections, divided by the
square root of the text's word count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from starmart.llm.arrays import (
    to_list_array,
    run_start_mask,
    from_lists,
    mix64,
    factorize,
    segment_ids,
)
from starmart.llm.tasks import (
    PART_BYTES,
    block_slices,
    map_blocks,
    passing_table,
    release_freed_memory,
    ship_package,
    text_or_empty,
)
from starmart.llm.texts import LOW_BYTE_MASKS, TextBuffer, sliding_uint64
from starmart.storage.folders import read_latest_manifest, write_manifest

STEM_BYTES = (4, 5, 6, 7, 8)
# A marker is a feature at least this many times as frequent in toxic examples as in clean ones.
MIN_LIFT = 8
# Minimum G-test statistic of a marker, corresponding to a p-value of about 0.001.
MIN_EVIDENCE = 10.8
L1_PENALTY = 0.02
FIT_STEPS = 600

_TEXT_COUNTS_SCHEMA = "feature long, toxic long, clean long"
_SCORES_SCHEMA = "severity double, p_toxic double, grade int"
# Lookup table of word bytes: ASCII digits and letters, and the bytes of all non-ASCII characters.
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class SeverityModel:
    """The hashes and weights of the marker features, and one threshold per grade above 0."""

    markers: list[int]
    weights: list[float]
    thresholds: list[float]

    def save(self, spark: SparkSession, location: str) -> None:
        write_manifest(
            spark, location, read_latest_manifest(spark, location)[0] + 1, asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> SeverityModel:
        _, manifest = read_latest_manifest(spark, location)
        if not manifest:
            raise FileNotFoundError(f"There is no model in {location}")
        return cls(**manifest)


def train_severity(
    documents: DataFrame,
    grades: DataFrame,
    *,
    escalate_at: Sequence[int] = (),
    max_examples: int = 50_000,
    max_features: int = 2048,
) -> SeverityModel:
    """Fit a model to ``grades``: rows of ``doc_id`` and ``grade`` (0 is clean, higher is worse).

    Training reads at most ``max_examples`` labelled documents, sampled by a hash of their ids, and
    keeps the ``max_features`` most discriminative markers. Binary labels carry no severity, so a
    toxic example is raised one grade for each marker word count in ``escalate_at`` that it reaches.

    Labels with a null id or grade are ignored. Duplicate ids and texts are deduplicated, keeping
    the highest grade. Without toxic examples, the model scores every text as clean.
    """
    valid_grades = grades.dropna(subset=["doc_id", "grade"]).where(col("grade") >= 0)
    max_grades = valid_grades.groupBy("doc_id").agg(
        F.max(col("grade").cast("long")).alias("grade")
    )
    sample = broadcast(max_grades.orderBy(xxhash64("doc_id")).limit(max_examples))
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sample, "doc_id"
    )
    distinct_texts = texts.groupBy("text").agg(F.max("grade").alias("grade"))
    with passing_table(distinct_texts, "examples") as examples:
        markers = _select_markers(examples, max_features)
        features_df = map_blocks(
            examples.withColumn("draw", xxhash64("text")),
            partial(_featurize_examples, markers=markers),
            "draw long, grade long, marker_words long, features array<int>, values array<float>",
        )
        table = features_df.orderBy("draw").limit(max_examples).toArrow()
    labels = table["grade"].to_numpy()
    increments = np.searchsorted(
        sorted(escalate_at), table["marker_words"].to_numpy(), "right"
    )
    (features, sizes), (values, _) = from_lists(table["features"]), from_lists(
        table["values"]
    )
    matrix = SparseRows(segment_ids(sizes), features, values, len(table))
    weights, thresholds = fit_cumulative_link(
        matrix, labels + increments * (labels > 0), len(markers)
    )
    return SeverityModel(markers, weights.tolist(), thresholds.tolist())


def score_toxicity(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``p_toxic`` and ``toxic`` of each text.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is ``p_toxic >= cutoff``. A
    null or empty text has no features. Only ``text`` is read, so null and duplicate ids do not
    matter. Existing columns with these names are replaced, and all others are passed through.
    Empty input produces empty output.
    """
    scores = _predict_scores(documents, model)
    score_columns = {name: scores[name] for name in ("severity", "grade", "p_toxic")}
    return documents.withColumns(
        {**score_columns, "toxic": scores["p_toxic"] >= cutoff}
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the columns unchanged."""
    return documents.where(_predict_scores(documents, model)["p_toxic"] < cutoff)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def fit_cumulative_link(
    matrix: SparseRows, grades: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by L1-regularized maximum likelihood, using projected Adam.

    Weights are non-negative, so benign words cannot offset toxic ones. The parameter vector holds
    the weights, then the first threshold and the positive gaps between consecutive thresholds.
    """
    max_grade = grades.max(initial=0)
    if not max_grade:
        return np.zeros(n_features), np.zeros(0)
    min_params = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(max_grade - 1, 1e-3)]
    )
    params = np.ones(len(min_params))
    first_moment = np.zeros(len(min_params))
    second_moment = np.zeros(len(min_params))
    for step in range(1, FIT_STEPS + 1):
        weights, gaps = np.split(params, [n_features])
        bounds = np.concatenate([[-np.inf], gaps.cumsum(), [np.inf]])
        scores = matrix.times(weights)
        cdf_lower = _sigmoid(bounds[grades] - scores)
        cdf_upper = _sigmoid(bounds[grades + 1] - scores)
        # This term of the likelihood gradient widens the gap between a grade's two thresholds.
        gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 50))[grades]
        grad_entries = (1 - cdf_lower - cdf_upper)[matrix.rows] * matrix.values
        grad_bounds = np.bincount(grades, cdf_lower + gap_term, max_grade + 2)
        grad_bounds -= np.bincount(grades + 1, 1 - cdf_upper + gap_term, max_grade + 2)
        grad_weights = (
            np.bincount(matrix.columns, grad_entries, n_features) + L1_PENALTY
        )
        gradient = np.concatenate(
            [grad_weights, grad_bounds[max_grade:0:-1].cumsum()[::-1]]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / step) * (gradient**2 - second_moment)
        learning_rate = 0.5 * (1 - step / FIT_STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            min_params,
        )
    return params[:n_features], params[n_features:].cumsum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_word_features(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word counts per text, each word's vocabulary id, and the feature hashes per id."""
    texts = TextBuffer.of(column).lower()
    words = texts.words(_IS_WORD_BYTE[texts.data])
    word_ids, hashes = factorize(texts.hashes(words.starts, words.ends))
    occurrence_by_id = np.empty(len(hashes), np.int64)
    occurrence_by_id[word_ids] = np.arange(len(word_ids))
    prefixes = sliding_uint64(texts.data)[words.starts[occurrence_by_id]]
    sizes = (words.ends - words.starts)[occurrence_by_id]
    # A word shorter than the stem length gets hash 0, which means no feature.
    stems = (
        mix64(prefixes & LOW_BYTE_MASKS[size]) * (sizes >= size) for size in STEM_BYTES
    )
    return words.per_text, word_ids, np.stack([hashes, *stems], axis=1).view(np.int64)


def _select_markers(examples: DataFrame, max_features: int) -> list[int]:
    is_toxic = col("grade") > 0
    n_toxic, n_clean = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    counts = map_blocks(
        examples, _count_document_frequencies, _TEXT_COUNTS_SCHEMA, _BLOCK_BYTES
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("toxic", "clean"))
    )
    toxic_freq = col("toxic")
    clean_freq = col("clean")

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        total = toxic + clean
        return sum(when(n > 0, n * log(n / total)).otherwise(0) for n in (toxic, clean))

    g_statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(n_toxic - toxic_freq, n_clean - clean_freq)
        - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    is_marker = (toxic_freq * n_clean >= MIN_LIFT * clean_freq * n_toxic) & (
        g_statistic >= MIN_EVIDENCE
    )
    top_markers = (
        totals.where(is_marker)
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
    )
    return sorted(row["feature"] for row in top_markers.collect())


def _count_document_frequencies(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each feature, per block."""
    for block in blocks:
        word_counts, word_ids, hashes = _extract_word_features(block["text"])
        feature_ids, features = factorize(hashes.ravel())
        pair_keys = (
            feature_ids.reshape(hashes.shape)[word_ids] * len(block)
            + segment_ids(word_counts)[:, None]
        )
        pair_keys = np.sort(pair_keys, axis=None)
        pair_features, pair_rows = np.divmod(
            pair_keys[run_start_mask(pair_keys)], len(block)
        )
        is_toxic = (block["grade"].to_numpy() > 0)[pair_rows]
        counts = [
            np.bincount(pair_features[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        batch = pa.record_batch([features, *counts], ["feature", "toxic", "clean"])
        yield batch.filter(features != 0)


def _build_marker_matrix(
    column: pa.Array, markers: list[int]
) -> tuple[SparseRows, np.ndarray]:
    """Return the marker feature matrix and the number of words per text that match a marker."""
    word_counts, word_ids, hashes = _extract_word_features(column)
    marker_ids = (
        pd.Index(markers, np.int64).get_indexer(hashes.ravel()).reshape(hashes.shape)
    )
    matched_words = np.flatnonzero((marker_ids >= 0).any(axis=1)[word_ids])
    text_ids = segment_ids(word_counts)[matched_words]
    marker_ids = marker_ids[word_ids[matched_words]]
    pair_keys, counts = np.unique(
        (text_ids[:, None] << 32 | marker_ids)[marker_ids >= 0], return_counts=True
    )
    rows, columns = np.divmod(pair_keys, 1 << 32)
    matrix = SparseRows(
        rows, columns, counts / np.sqrt(word_counts[rows]), len(word_counts)
    )
    return matrix, np.bincount(text_ids, minlength=len(word_counts))


def _featurize_examples(
    blocks: Iterator[pa.RecordBatch], markers: list[int]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        matrix, marker_word_counts = _build_marker_matrix(block["text"], markers)
        sizes = np.bincount(matrix.rows, minlength=len(block))
        yield pa.record_batch(
            {
                "draw": block["draw"],
                "grade": block["grade"],
                "marker_words": marker_word_counts,
                "features": to_list_array(matrix.columns.astype(np.int32), sizes),
                "values": to_list_array(matrix.values.astype(np.float32), sizes),
            }
        )


def _predict_scores(documents: DataFrame, model: SeverityModel) -> Column:
    ship_package(documents.sparkSession)

    def score_batch(column: pa.Array) -> pa.Array:
        chunks = block_slices(column, PART_BYTES)
        matrices = (
            _build_marker_matrix(column[chunk], model.markers)[0] for chunk in chunks
        )
        scores = np.concatenate(
            [matrix.times(np.array(model.weights)) for matrix in matrices]
        )
        p_exceeds = _sigmoid(scores[:, None] - np.array([*model.thresholds, np.inf]))
        fields = [
            p_exceeds.sum(axis=1),
            p_exceeds[:, 0],
            (p_exceeds >= 0.5).sum(axis=1, dtype=np.int32),
        ]
        release_freed_memory()
        return pa.StructArray.from_arrays(fields, ["severity", "p_toxic", "grade"])

    return arrow_udf(score_batch, _SCORES_SCHEMA)(text_or_empty())
