"""An n-gram language model with Katz backoff, trained on a corpus and applied to every token.

    P(w | h) = r*(h w) / c(h)       if the n-gram ``h w`` was seen
               a(h) * P(w | h')     otherwise, where h' is h without its first word

``r*`` is the Good-Turing discounted count. The backoff weight ``a(h)`` redistributes the mass
reserved by discounting to the words not seen after ``h``, so every distribution sums to one. The
reserved unigram mass goes to the unknown word. A context with no reserved mass, because all its
counts are large, gets a pseudocount of one. No n-grams are pruned.

See Katz, "Estimation of probabilities from sparse data for the language model component of a speech
recognizer" (1987).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from starmart.llm.arrays import run_start_mask, sum_by_group, sizes_to_offsets
from starmart.llm.ngram_tables import (
    TokenBlock,
    count_distinct_rows,
    factorize_rows,
    find_rows,
    lookup_keys,
    read_responses,
    read_shards,
    emit_records,
    partition_records,
    write_shard_rows,
    tokenize,
)
from starmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    ShuffleRouter,
    get_address,
    unpack_message,
    gather_records,
    cogroup_messages,
    build_message,
    emit_from_blocks,
    plan_shards,
)
from starmart.llm.tasks import (
    KEY_SCHEMA,
    KEY_COLUMNS,
    checkpoint,
    select_keyed_texts,
    passing_table,
    join_results,
)
from starmart.operators.columns import union_all
from starmart.operators.sizing import estimate_size_bytes
from starmart.storage.folders import read_latest_manifest, write_manifest

# Larger counts are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Discounted counts are fixed-point integers, so their sums are exact in any order.
FIXED_POINT_SCALE = 4096
# Tokenized blocks of this size hold about a million tokens.
BLOCK_BYTES_PER_SHARD = 3 << 20
# Score documents in multiple passes to reduce the peak disk usage of the lookups.
SCORING_PASSES = 2

_COUNTS_SCHEMA = f"{MESSAGE_SCHEMA}, total long, spectrum array<long>"
_SCORES_SCHEMA = (
    f"{KEY_SCHEMA}, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramStats:
    """Count statistics for one n-gram order.

    ``spectrum[r]`` is the number of n-grams seen r times. The last bin includes all higher counts.
    """

    total: int
    spectrum: list[int]

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, scaled by ``FIXED_POINT_SCALE``."""
        discounts = np.array(good_turing_discounts(self.spectrum))
        return (
            counts * FIXED_POINT_SCALE
            - discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )


@dataclass(frozen=True)
class KatzModel:
    """A model's location and summary statistics. Order N is stored in the table ``ngrams_N``."""

    location: str
    shards: int
    levels: dict[int, NgramStats]

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> KatzModel:
        _, manifest = read_latest_manifest(spark, location)
        if not manifest:
            raise FileNotFoundError(f"There is no complete model in {location}")
        levels = {
            int(n): NgramStats(**stats) for n, stats in manifest["levels"].items()
        }
        return cls(location, manifest["shards"], levels)

    @property
    def order(self) -> int:
        return len(self.levels)

    @property
    def n_tokens(self) -> int:
        return self.levels[1].total

    @property
    def n_words(self) -> int:
        return sum(self.levels[1].spectrum)

    def word_masses(self) -> tuple[int, int]:
        """Return the unknown word's mass and the total unigram mass including it.

        Both are discounted counts scaled by ``FIXED_POINT_SCALE``.
        """
        spectrum = self.levels[1].spectrum
        reserved_mass = math.sumprod(spectrum, good_turing_discounts(spectrum))
        return (
            reserved_mass or FIXED_POINT_SCALE,
            (self.n_tokens + (not reserved_mass)) * FIXED_POINT_SCALE,
        )

    def schema(self, n: int) -> str:
        """Return the table schema for order ``n``: word ids, ``count`` and, for unigrams, ``hash``.

        Orders that serve as contexts add the ``spare`` pseudocount (0 or 1) and the log10
        ``backoff`` weight.
        """
        key_fields = ["hash long"] * (n == 1) + [f"word_{i + 1} long" for i in range(n)]
        context_fields = ["spare long", "backoff float"] * (n < self.order)
        return ", ".join([*key_fields, "count long", *context_fields])

    def folder(self, n: int) -> str:
        return f"{self.location}/ngrams_{n}"

    def table(self, spark: SparkSession, n: int) -> DataFrame:
        return spark.read.schema(self.schema(n)).parquet(self.folder(n))


class _NgramEntries(NamedTuple):
    """Stored n-gram values. ``backoffs`` holds the bit patterns of float32 log10 weights."""

    counts: np.ndarray
    spares: np.ndarray | None = None
    backoffs: np.ndarray | None = None


class _BlockScores(NamedTuple):
    """A block's distinct n-grams and their log10 probabilities.

    ``at`` holds the index of the n-gram ending at each token. A token too close to the start of
    its text for a full n-gram keeps its lower-order score.
    """

    grams: Columns
    entries: _NgramEntries
    scores: np.ndarray
    at: np.ndarray
    token_scores: np.ndarray


def good_turing_discounts(spectrum: Sequence[int]) -> list[int]:
    """Return the amount to subtract from each count (0, 1, ...), scaled by ``FIXED_POINT_SCALE``.

    Falls back to 0.5 where the spectrum is too sparse for an estimate between 0 and the count.
    """
    discounts = [0] * (MAX_DISCOUNTED_COUNT + 2)
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1)
        * spectrum[MAX_DISCOUNTED_COUNT + 1]
        / max(spectrum[1], 1)
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        discount = 0
        if spectrum[1] and spectrum[count] and cutoff_ratio < 1:
            adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
            discount = round(
                FIXED_POINT_SCALE
                * (count - (adjusted_count - count * cutoff_ratio) / (1 - cutoff_ratio))
            )
        discounts[count] = (
            discount
            if 0 < discount < count * FIXED_POINT_SCALE
            else FIXED_POINT_SCALE // 2
        )
    return [*discounts, 0]


def train_katz(documents: DataFrame, location: str, order: int = 3) -> KatzModel:
    """Count all n-grams up to ``order`` and write the model to the new directory ``location``.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text has
    only the end token. Duplicate rows are all counted. Only the ``text`` column is read. A model
    trained on empty input contains only the unknown word, with probability 1.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = documents.sparkSession
    # Surrogate keys keep duplicate rows distinct. The blocks are materialized before any read.
    texts = select_keyed_texts(
        documents.select(monotonically_increasing_id().alias("doc_id"), "text")
    )
    with ExitStack() as stack:
        # Temporary tables per order: counts, then backoffs. They are dropped once written as rows.
        tables = {n: [] for n in range(1, order + 1)}
        level_stacks = {n: stack.enter_context(ExitStack()) for n in tables}

        def materialize(n: int, messages: DataFrame) -> DataFrame:
            return level_stacks[n].enter_context(passing_table(messages, "ngrams"))

        def add_level(n: int, ngram_counts: DataFrame) -> None:
            tables[n].append(materialize(n, ngram_counts))
            model.levels[n] = _collect_ngram_stats(tables[n][0])

        with ExitStack() as counting_stack:
            with passing_table(emit_from_blocks(texts, tokenize), "tokens") as hashed:
                shards = plan_shards(
                    spark, estimate_size_bytes(hashed), BLOCK_BYTES_PER_SHARD
                )
                model = KatzModel(location, shards.size, {})
                partial_counts = emit_records(hashed, shards, _count_block_words)
                words = materialize(
                    1,
                    cogroup_messages(
                        [partial_counts], partial(_assign_word_ids, shards=shards.size)
                    ),
                )
                add_level(
                    1, cogroup_messages([words], _build_unigram_counts, _COUNTS_SCHEMA)
                )
                blocks = counting_stack.enter_context(
                    _encode_blocks(hashed, shards.size, model, words, 1)
                )
            for n in range(2, order + 1):
                partial_counts = emit_records(
                    blocks, shards, partial(_count_block_ngrams, n=n)
                )
                add_level(
                    n, cogroup_messages([partial_counts], _merge_counts, _COUNTS_SCHEMA)
                )
        for n in range(1, order):
            with _compute_backoffs(model, tables, n) as backoffs:
                tables[n].append(materialize(n, backoffs))
        for n, (counts, *backoffs) in reversed(tables.items()):
            write_shard_rows(
                [words if n == 1 else counts, *backoffs],
                model.schema(n),
                model.folder(n),
            )
            level_stacks[n].close()
    write_manifest(spark, location, 1, asdict(model))
    return model


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Add ``score``, the log10 probability of each whole text, and ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, a unigram
    baseline with add-one smoothing. A null or empty text is scored as a single end token. Null and
    duplicate ids are allowed. Input columns are preserved unless they share a name with an added
    column. Empty input returns an empty DataFrame.
    """
    texts = select_keyed_texts(documents)
    pass_id = pmod(xxhash64(*KEY_COLUMNS), lit(SCORING_PASSES))
    batches = (texts.filter(pass_id == i) for i in range(SCORING_PASSES))
    tables = {
        n: read_shards(
            documents.sparkSession, model.folder(n), model.schema(n), n, model.shards
        )
        for n in model.levels
    }
    scores = union_all(_score_texts(batch, model, tables) for batch in batches)
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return join_results(
        documents,
        scores.dropDuplicates(KEY_COLUMNS).withColumn("perplexity", perplexity),
    )


def _score_texts(
    texts: DataFrame, model: KatzModel, tables: dict[int, DataFrame]
) -> DataFrame:
    with ExitStack() as stack:
        with passing_table(emit_from_blocks(texts, tokenize), "tokens") as hashed:
            n_blocks = max(hashed.count(), 1)
            encoded = _encode_blocks(hashed, n_blocks, model, tables[1], n_values=4)
            blocks = stack.enter_context(encoded)
        answers = []
        for n in range(model.order, 1, -1):
            key_fn, n_values = partial(_distinct_ngrams, n=n), _count_value_columns(
                model, n
            )
            responses = lookup_keys(
                blocks, n_blocks, key_fn, [tables[n]], model.shards, n_values
            )
            answers.insert(0, stack.enter_context(passing_table(responses, "answers")))
        scores = cogroup_messages(
            [blocks, *answers], partial(_score_block, model=model), _SCORES_SCHEMA
        )
        return checkpoint(scores, "scores")


def _count_value_columns(model: KatzModel, n: int) -> int:
    """Return the number of value columns. The top order is never a context, so has only a count."""
    return 1 if n == model.order else len(_NgramEntries._fields)


def _block_from_columns(columns: Columns) -> TokenBlock:
    return TokenBlock(*columns[: len(TokenBlock._fields)])


def _count_block_words(columns: Columns) -> tuple[Columns, np.ndarray]:
    block = _block_from_columns(columns)
    return [block.words], np.bincount(block.tokens[1:], minlength=len(block.words))


def _assign_word_ids(sent: pa.Table, shards: int) -> pa.Table:
    """Assign smaller ids to more frequent words for better compression. The unknown word is 0."""
    (_, hashes, counts), shard = gather_records(sent), get_address(sent)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    counts = sum_by_group(inverse, counts, len(hashes))
    sort_order = np.argsort(-counts, kind="stable")
    ids = np.arange(1, len(sort_order) + 1) * shards + shard
    return build_message(shard, hashes[sort_order], ids, counts[sort_order])


def _build_unigram_counts(words: pa.Table) -> pa.Table:
    _, ids, counts = unpack_message(words)
    return _build_counts_message(get_address(words), [ids], counts)


@contextmanager
def _encode_blocks(
    hashed: DataFrame, n_blocks: int, model: KatzModel, words: DataFrame, n_values: int
) -> Iterator[DataFrame]:
    """Yield the blocks with word hashes replaced by ids and any other lookup values appended."""

    def encode(stored: pa.Table, answers: pa.Table) -> pa.Table:
        block = _block_from_columns(unpack_message(stored))
        ids, *values = read_responses(answers, [block.words], model.shards, n_values)
        ids, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        block = block._replace(tokens=inverse[block.tokens], words=ids)
        return build_message(
            get_address(stored), *block, *(column[first_indices] for column in values)
        )

    answers = lookup_keys(
        hashed,
        n_blocks,
        lambda block: [_block_from_columns(block).words],
        [words],
        model.shards,
        n_values,
    )
    with passing_table(
        cogroup_messages([hashed, answers], encode), "word_ids"
    ) as blocks:
        yield blocks


def _count_block_ngrams(columns: Columns, n: int) -> tuple[Columns, np.ndarray]:
    return _block_from_columns(columns).count_ngrams(n)


def _merge_counts(sent: pa.Table) -> pa.Table:
    _, *ngrams, counts = gather_records(sent)
    ngrams, inverse = factorize_rows(ngrams)
    return _build_counts_message(
        get_address(sent), ngrams, sum_by_group(inverse, counts, len(ngrams[0]))
    )


def _collect_ngram_stats(stored: DataFrame) -> NgramStats:
    bin_sums = (
        F.sum(col("spectrum")[count]) for count in range(MAX_DISCOUNTED_COUNT + 3)
    )
    total, *spectrum = (
        value or 0 for value in stored.agg(F.sum("total"), *bin_sums).first()
    )
    return NgramStats(total, spectrum)


def _build_counts_message(shard: int, ngrams: Columns, counts: np.ndarray) -> pa.Table:
    spectrum = np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )
    message = build_message(shard, *ngrams, counts).append_column(
        "total", [[counts.sum()]]
    )
    return message.append_column("spectrum", pa.array([spectrum]))


@contextmanager
def _compute_backoffs(
    model: KatzModel, tables: dict[int, list[DataFrame]], n: int
) -> Iterator[DataFrame]:
    """Compute the pseudocount and backoff weight for each context of ``n`` words."""
    shards = ShuffleRouter.to(model.shards)

    def lookup_suffixes(ngram_order: int, n_values: int) -> DataFrame:
        ngram_counts = tables[ngram_order][0]
        lower_order_tables = tables[ngram_order - 1]
        return lookup_keys(
            ngram_counts,
            shards.size,
            _distinct_suffixes,
            lower_order_tables,
            shards.size,
            n_values,
        )

    continuations = [tables[n + 1][0], lookup_suffixes(n + 1, 1)]
    masses = cogroup_messages(
        continuations, partial(_emit_context_masses, model=model, shards=shards)
    )
    with passing_table(shards.deliver(masses), "masses") as shuffled_masses:
        sources = [tables[n][0], shuffled_masses]
        if n > 1:
            sources.append(lookup_suffixes(n, 2))
        yield cogroup_messages(sources, partial(_compute_backoff_weights, model=model))


def _distinct_suffixes(columns: Columns) -> Columns:
    return count_distinct_rows(columns[1:-1])[0]


def _read_suffix_values(
    ngrams: Columns, answers: pa.Table, model: KatzModel, n_values: int
) -> Columns:
    suffixes, inverse = factorize_rows(ngrams[1:])
    values = read_responses(answers, suffixes, model.shards, n_values)
    return [column[inverse] for column in values]


def _emit_context_masses(
    stored: pa.Table, answers: pa.Table, model: KatzModel, shards: ShuffleRouter
) -> pa.Table:
    """Emit per-context sums of the discounted counts of this shard's n-grams and their suffixes."""
    *ngrams, counts = unpack_message(stored)
    stats = model.levels[len(ngrams)]
    lower_order_stats = model.levels[len(ngrams) - 1]
    [suffix_counts] = _read_suffix_values(ngrams, answers, model, 1)
    # The rows are sorted, so n-grams with the same context are contiguous.
    run_starts = np.flatnonzero(
        np.any([run_start_mask(column) for column in ngrams[:-1]], axis=0)
    )
    contexts = [column[run_starts] for column in ngrams[:-1]]
    masses = (stats.discounted(counts), lower_order_stats.discounted(suffix_counts))
    partial_sums = (
        np.diff(sizes_to_offsets(mass)[run_starts], append=mass.sum())
        for mass in masses
    )
    return partition_records(shards, get_address(stored), contexts, *partial_sums)


def _compute_backoff_weights(
    stored: pa.Table, sent: pa.Table, *answers: pa.Table, model: KatzModel
) -> pa.Table:
    (*contexts, counts), shard = unpack_message(stored), get_address(stored)
    seen_mass = lower_seen_mass = np.zeros_like(counts)
    if len(sent):
        _, *keys, masses, lower_masses = gather_records(sent)
        row_indices = find_rows(contexts, keys)
        seen_mass, lower_seen_mass = (
            sum_by_group(row_indices, mass, len(counts))
            for mass in (masses, lower_masses)
        )
    pseudocounts = seen_mass == counts * FIXED_POINT_SCALE
    total_mass = (counts + pseudocounts) * FIXED_POINT_SCALE
    if answers:
        lower_total_mass = (
            sum(_read_suffix_values(contexts, *answers, model, 2)) * FIXED_POINT_SCALE
        )
    else:
        _, lower_total_mass = model.word_masses()
    weights = ((total_mass - seen_mass) / total_mass) / (
        (lower_total_mass - lower_seen_mass) / lower_total_mass
    )
    return build_message(
        shard, pseudocounts, np.log10(weights).astype(np.float32).view(np.uint32)
    )


def _distinct_ngrams(columns: Columns, n: int) -> Columns:
    return _block_from_columns(columns).count_ngrams(n)[0]


def _score_block(stored: pa.Table, *answers: pa.Table, model: KatzModel) -> pa.Table:
    columns = unpack_message(stored)
    block = _block_from_columns(columns)
    unigrams = _NgramEntries(*columns[len(TokenBlock._fields) :])

    def score_ngrams(n: int) -> _BlockScores:
        stats = model.levels[n]
        if n == 1:
            unknown_mass, total_mass = model.word_masses()
            masses = np.where(
                unigrams.counts > 0, stats.discounted(unigrams.counts), unknown_mass
            )
            scores = np.log10(masses / total_mass)
            return _BlockScores(
                [block.words], unigrams, scores, block.tokens, scores[block.tokens]
            )
        lower_order = score_ngrams(n - 1)
        end_mask = block.ngram_ends(n)
        # Identify each n-gram by its context and suffix, which are both (n-1)-grams.
        (contexts, suffixes), inverse = factorize_rows(
            [lower_order.at[:-1][end_mask[1:]], lower_order.at[end_mask]]
        )
        ngrams = [
            lower_order.grams[0][contexts],
            *(column[suffixes] for column in lower_order.grams),
        ]
        entries = _NgramEntries(
            *read_responses(
                answers[n - 2], ngrams, model.shards, _count_value_columns(model, n)
            )
        )

        weights = lower_order.entries.backoffs.astype(np.uint32).view(np.float32)
        scores = weights[contexts] + lower_order.scores[suffixes]
        is_seen = entries.counts > 0
        totals = (lower_order.entries.counts + lower_order.entries.spares)[
            contexts[is_seen]
        ] * FIXED_POINT_SCALE
        scores[is_seen] = np.log10(stats.discounted(entries.counts[is_seen]) / totals)
        ngram_indices = np.zeros(len(end_mask), inverse.dtype)
        token_scores = lower_order.token_scores
        ngram_indices[end_mask], token_scores[end_mask] = inverse, scores[inverse]
        return _BlockScores(ngrams, entries, scores, ngram_indices, token_scores)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], sizes_to_offsets(block.n_tokens)[:-1])

    add_one_scores = np.log10(
        (unigrams.counts + 1) / (model.n_tokens + model.n_words + 1)
    )
    return pa.table(
        {
            "doc_key": block.doc_keys,
            "text_key": block.text_keys,
            "n_tokens": block.n_tokens,
            "n_known": sum_per_text(np.sign(unigrams.counts)[block.tokens]),
            "base_score": sum_per_text(add_one_scores[block.tokens]),
            "score": sum_per_text(score_ngrams(model.order).token_scores),
        }
    )
