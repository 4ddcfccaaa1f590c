"""Sharded n-gram tables, and corpora stored as blocks of word ids.

A table has one key column per n-gram word, followed by its value columns. While being built, it is
stored as one message per shard, and additional tables can supply more value columns for the same
rows in the same order. A finished table is plain Parquet with one row per n-gram. N-grams are
sharded by a hash of all their words, so frequent words and phrases do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FloatType, StructType

from starmart.llm.arrays import run_start_mask, factorize, sizes_to_offsets
from starmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    ShuffleRouter,
    get_address,
    unpack_message,
    argsort_by_address,
    gather_records,
    cogroup_messages,
    build_message,
    hash_to_shard,
    unpack,
)
from starmart.llm.tasks import KEY_COLUMNS, freeze_imports, ship_package, store
from starmart.llm.texts import TextBuffer

# Table files up to this size are passed to a task whole.
MAX_WHOLE_FILE_BYTES = 32 << 20

# Hash of the end-of-text token, which is also the context for the next text's first word.
_BOUNDARY_TOKEN = 0
_REQUESTERS_PER_SHARD = 2
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_ROWS_PER_BATCH = 1 << 17
# Word ids are too high-cardinality for dictionary encoding, and only Parquet v2 bit-packs them.
# Every file spans the full id range, so statistics would not allow any file skipping.
_PARQUET_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#backoff": "true",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "maxRecordsPerFile": "1000000",
}


class TokenBlock(NamedTuple):
    """Texts as one stream of ``tokens``: a leading boundary, then each text's words and a boundary.

    Each token is an index into ``words``, which holds hashes initially and word ids after encoding.
    """

    doc_keys: np.ndarray
    text_keys: np.ndarray
    n_tokens: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def count_ngrams(self, n: int) -> tuple[Columns, np.ndarray]:
        """Return the sorted distinct n-grams and their counts."""
        tokens = self.tokens.astype(np.int32)
        end_mask = self.ngram_ends(n)[n - 1 :]
        ngrams, counts = count_distinct_rows(
            [tokens[i:][: len(end_mask)][end_mask] for i in range(n)]
        )
        return [self.words.take(column) for column in ngrams], counts

    def ngram_ends(self, n: int) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram.

        These have at least n - 1 preceding tokens in their text, counting its leading boundary.
        """
        end_mask = np.ones(len(self.tokens) + n, bool)
        end_mask[sizes_to_offsets(self.n_tokens)[:, None] + np.arange(1, n - 1)] = (
            end_mask[0]
        ) = False
        return end_mask[: len(self.tokens)]


def tokenize(texts: pa.RecordBatch, number: int) -> pa.Table:
    """Tokenize keyed texts into a ``TokenBlock`` message, lowercasing ASCII letters."""
    lowercased = TextBuffer.of(texts["text"]).lower()
    words = lowercased.words()
    hashes = lowercased.hashes(words.starts, words.ends)
    tokens, hashes = factorize(
        np.insert(hashes, sizes_to_offsets(words.per_text), _BOUNDARY_TOKEN)
    )
    keys = (texts[key].to_numpy() for key in KEY_COLUMNS)
    return build_message(number, *keys, words.per_text + 1, tokens, hashes)


def count_distinct_rows(columns: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct rows of non-negative columns and their counts."""
    bit_widths = [_max_bit_length(column) for column in columns]
    if sum(bit_widths) > 63:
        rows, inverse = factorize_rows(columns)
        return rows, np.bincount(inverse)
    codes = np.zeros_like(columns[0], np.int64)
    for column, width in zip(columns, bit_widths):
        codes <<= width
        codes |= column
    codes.sort()
    run_starts = np.flatnonzero(run_start_mask(codes))
    distinct = codes[run_starts]
    shifts = sum(bit_widths) - np.cumsum(bit_widths)
    rows = [
        distinct >> shift & (1 << width) - 1 for shift, width in zip(shifts, bit_widths)
    ]
    return rows, np.diff(run_starts, append=len(codes))


def factorize_rows(columns: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct rows of non-negative columns and each row's index into them."""
    codes = columns[0].astype(np.int64)
    for column in columns[1:]:
        if (
            _max_bit_length(codes) + _max_bit_length(column) + len(codes).bit_length()
            > 64
        ):
            codes = _rank(codes)[1].astype(np.int64)
        codes <<= _max_bit_length(column)
        codes |= column
    unique_indices, inverse = _rank(codes)
    return [column[unique_indices] for column in columns], inverse


def _rank(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct code, in code order, and the dense rank of every code."""
    shift = len(codes).bit_length()
    if _max_bit_length(codes) + shift > 64:
        order = np.argsort(codes)
        is_run_start = run_start_mask(codes[order])
    else:
        # Sorting codes with their indices in the low bits is several times faster than argsort.
        order = codes << shift | np.arange(len(codes))
        order.view(np.uint64).sort()
        is_run_start = run_start_mask(order >> shift)
        order &= (1 << shift) - 1
    ranks = np.empty(len(codes), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order[is_run_start], ranks


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def partition_records(
    shards: ShuffleRouter, sender: int, keys: Columns, *values: np.ndarray
) -> pa.Table:
    return shards.deal(
        _shard_ids_for_keys(keys, shards.size),
        sender,
        *map(_downcast, (*keys, *values)),
    )


def _downcast(column: np.ndarray) -> np.ndarray:
    """Cast a non-negative column to the smallest dtype that fits, for cache-friendly indexing."""
    if column.min(initial=0) < 0:
        return column
    return column.astype(np.min_scalar_type(column.max(initial=0)))


def emit_records(
    messages: DataFrame,
    shards: ShuffleRouter,
    extract_records: Callable[[Columns], tuple],
) -> DataFrame:
    """Route the keys and values that ``extract_records`` returns for each stored block or shard."""

    def emit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in batches:
            for address, payload in zip(batch["address"], batch["payload"]):
                records = extract_records(unpack(payload.as_py()))
                yield from partition_records(
                    shards, address.as_py(), *records
                ).to_batches()

    return shards.deliver(
        messages.select("address", "payload").mapInArrow(emit_partition, MESSAGE_SCHEMA)
    )


def write_shard_rows(tables: Sequence[DataFrame], schema: str, folder: str) -> None:
    """Combine the tables column-wise and write them as Parquet rows.

    Messages store floats as raw bits, so float columns are reinterpreted before writing.
    """
    spark_schema = StructType.fromDDL(schema)

    def decode_shard(*shard_parts: pa.Table) -> pa.Table:
        columns = (column for part in shard_parts for column in unpack_message(part))
        typed_columns = [
            (
                column.astype(np.uint32).view(np.float32)
                if field.dataType == FloatType()
                else column
            )
            for field, column in zip(spark_schema, columns, strict=True)
        ]
        return pa.table(typed_columns, spark_schema.names)

    store(
        cogroup_messages(tables, decode_shard, schema), folder, **_PARQUET_WRITE_OPTIONS
    )


def read_shards(
    spark: SparkSession, folder: str, schema: str, n_keys: int, shards: int
) -> DataFrame:
    """Read Parquet rows as a sharded table, to be used as the only table in ``lookup_keys``.

    Rows may be in any order, but key columns must come first. Spark's row-by-row conversion for
    Python costs more than the lookups themselves, so tasks decode whole files directly, unless the
    table was rewritten into large files or partitions.
    """
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def rows_to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            int_columns = (
                c.view(pa.uint32()) if c.type == pa.float32() else c
                for c in batch.columns
            )
            columns = [column.to_numpy() for column in int_columns]
            shard_ids = _shard_ids_for_keys(columns[:n_keys], shards)
            if np.count_nonzero(run_start_mask(shard_ids)) == 1:
                yield from build_message(shard_ids[0], *columns).to_batches()
                continue
            order = argsort_by_address(shard_ids)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(shard_ids[order])), len(order)]
            ):
                indices = order[start:end]
                yield from build_message(
                    shard_ids[indices[0]], *(column[indices] for column in columns)
                ).to_batches()

    def files_to_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            chunks = file.iter_batches(_ROWS_PER_BATCH, use_threads=False)
            yield from rows_to_messages(
                chunk.select(arrow_schema.names).cast(arrow_schema) for chunk in chunks
            )

    files = spark.read.format("binaryFile").load(folder)
    partition_columns = set(arrow_schema.names) & set(files.columns)
    if (
        partition_columns
        or not files.where(col("length") > MAX_WHOLE_FILE_BYTES).isEmpty()
    ):
        return (
            spark.read.schema(schema)
            .parquet(folder)
            .mapInArrow(rows_to_messages, MESSAGE_SCHEMA)
        )
    return files.select("content").mapInArrow(files_to_messages, MESSAGE_SCHEMA)


def lookup_keys(
    requesters: DataFrame,
    n_requesters: int,
    extract_keys: Callable[[Columns], Columns],
    tables: Sequence[DataFrame],
    shards: int,
    n_values: int,
) -> DataFrame:
    """Send each requester the first ``n_values`` values for its keys, or zeros for missing keys.

    If requesters far outnumber shards, each shard is replicated and its requests are spread across
    the replicas.
    """
    n_replicas = n_requesters // (_REQUESTERS_PER_SHARD * shards) + 1
    response_router = ShuffleRouter.to(n_requesters)
    requests = emit_records(
        requesters, ShuffleRouter.to(shards), lambda columns: (extract_keys(columns),)
    )
    replica_ids = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    sources = [
        requests.withColumn("copy", pmod(xxhash64("payload"), lit(n_replicas))),
        *(table.withColumn("copy", replica_ids) for table in tables),
    ]
    serve_lookups = partial(_serve_lookups, n_values=n_values, way_back=response_router)
    return response_router.deliver(
        cogroup_messages(sources, serve_lookups, by=("address", "copy"))
    )


def _serve_lookups(
    requests: pa.Table, *tables: pa.Table, n_values: int, way_back: ShuffleRouter
) -> pa.Table:
    if not len(requests):
        return requests.select(["address", "payload"])
    requesters, *keys = gather_records(requests)
    shard_columns = [column for table in tables for column in _concat_shard(table)]
    shard_columns = shard_columns or [np.empty(0, np.int64)] * (len(keys) + n_values)
    row_indices = find_rows(shard_columns[: len(keys)], keys)
    values = (
        _downcast(np.append(column, 0))[row_indices]
        for column in shard_columns[len(keys) :][:n_values]
    )
    return way_back.deal(requesters, get_address(requests), *values)


def _concat_shard(messages: pa.Table) -> Columns:
    chunks = (unpack(payload.as_py()) for payload in messages["payload"])
    return [np.concatenate(parts) for parts in zip(*chunks)]


def read_responses(
    responses: pa.Table, keys: Columns, shards: int, n_values: int
) -> Columns:
    """Return the looked-up values in the order of the requested keys."""
    values = [np.zeros(len(keys[0]), np.int64) for _ in range(n_values)]
    order = argsort_by_address(_shard_ids_for_keys(keys, shards))
    for column, received in zip(values, gather_records(responses)[1:]):
        column[order] = received
    return values


def find_rows(shard_keys: Columns, query_keys: Columns) -> np.ndarray:
    """Return the row index of each query key among a shard's distinct keys, or -1 if missing."""
    shard_hashes = _hash_keys(shard_keys)
    query_hashes = _hash_keys(query_keys)
    if not len(shard_hashes):
        return np.full(len(query_hashes), -1)
    # A single hash table probe resolves most keys. Only rows evicted by a slot collision need the
    # slower pandas index.
    slot_bits = len(shard_hashes).bit_length() + 1
    shard_rows = np.arange(len(shard_hashes), dtype=np.int32)
    shard_slots, query_slots = (
        (h * _HASH_MULTIPLIER >> 64 - slot_bits).view(np.int64)
        for h in (shard_hashes, query_hashes)
    )
    slot_to_row = np.full(1 << slot_bits, -1, np.int32)
    slot_to_row[shard_slots] = shard_rows
    row_indices = slot_to_row.take(query_slots).astype(np.int64)
    unresolved = np.flatnonzero(
        (shard_hashes.take(row_indices) != query_hashes) & (row_indices >= 0)
    )
    evicted_rows = np.flatnonzero(slot_to_row.take(shard_slots) != shard_rows)
    matches = pd.Index(shard_hashes[evicted_rows]).get_indexer(query_hashes[unresolved])
    row_indices[unresolved] = np.append(evicted_rows, -1)[matches]
    return row_indices


def _hash_keys(keys: Columns) -> np.ndarray:
    hashes = keys[0].view(np.uint64) * _HASH_MULTIPLIER
    for column in keys[1:]:
        hashes ^= column.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _shard_ids_for_keys(keys: Columns, shards: int) -> np.ndarray:
    """Return the shard id of each key.

    Single-word keys are sharded by modulo, so a word can be given an id in its hash's shard.
    """
    return (
        keys[0] % shards if len(keys) == 1 else hash_to_shard(_hash_keys(keys), shards)
    )
