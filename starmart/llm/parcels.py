"""Shuffle small per-token records without the overhead of one Spark row per token.

The records that a block of documents sends to one shard are batched into a single row, a *message*,
which stores them as compressed columns. Spark groups the messages by address. Callers derive the
shard count from their input size and send each distinct key once per block, so a shard fits in task
memory regardless of how large or repetitive the corpus is.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import bitwise_not, col, greatest, lit, pmod, xxhash64

from starmart.llm.arrays import run_start_mask, mix64, sizes_to_offsets
from starmart.llm.tasks import BLOCK_BYTES, KEY_SCHEMA, KEY_COLUMNS, map_blocks

MESSAGE_SCHEMA = "address long, payload binary"
# Maximum number of messages a task splits its records into, so each stays worth compressing.
MAX_FAN_OUT = 16_384

Columns = list[np.ndarray]

# Column header: encoding, bytes per value, value count and base value.
_HEADER = struct.Struct("<BIIq")
_ABOVE_BASE, _DIFFERENCES, _BYTE_ROWS = range(3)
# Byte planes longer than this get their own zstd block, and therefore their own entropy coding.
_SHORT_PLANE_BYTES = 256
_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def pack(*columns: np.ndarray) -> bytes:
    """Serialize and compress integer columns or byte matrices, which may differ in length."""
    stream, parts = _compressor.compressobj(), []
    for column in columns:
        header, planes = _split_byte_planes(column)
        parts.append(stream.compress(header))
        for plane in planes:
            parts.append(stream.compress(np.ascontiguousarray(plane)))
            if len(plane) > _SHORT_PLANE_BYTES:
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _split_byte_planes(column: np.ndarray) -> tuple[bytes, Sequence[np.ndarray]]:
    """Encode a column as a header and byte planes.

    Grouping all first bytes, then all second bytes and so on greatly improves compression.
    """
    if column.ndim == 2:
        return _HEADER.pack(_BYTE_ROWS, column.shape[1], len(column), 0), [
            column.ravel()
        ]
    if not len(column):
        return _HEADER.pack(_ABOVE_BASE, 0, 0, 0), []
    values = column.astype(np.int64, copy=False)
    base = values.min()
    if values[0] == base and (values[1:] >= values[:-1]).all():
        encoding = _DIFFERENCES
        values = np.ediff1d(values, to_begin=0)
    else:
        encoding, values = _ABOVE_BASE, values - base
    width = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    return _HEADER.pack(encoding, width, len(values), base), planes


def unpack(payload: bytes) -> Columns:
    """Deserialize a payload written by ``pack``, returning integer columns as int64."""
    content = _decompressor.decompressobj().decompress(payload)
    offset = 0
    columns = []
    while offset < len(content):
        encoding, width, size, base = _HEADER.unpack_from(content, offset)
        body = np.frombuffer(content, np.uint8, width * size, offset + _HEADER.size)
        offset += _HEADER.size + len(body)
        if encoding == _BYTE_ROWS:
            columns.append(body.reshape(size, width))
            continue
        values = np.zeros(size, np.int64)
        for byte_index, plane in enumerate(body.reshape(width, size)):
            values.view(np.uint8)[byte_index::8] = plane
        if encoding == _DIFFERENCES:
            np.cumsum(values, out=values)
        values += base
        columns.append(values)
    return columns


def build_message(address: int, *columns: np.ndarray) -> pa.Table:
    """Pack columns into a single message, such as a stored block or shard."""
    return _build_message_table([address], [pack(*columns)])


def unpack_message(message: pa.Table) -> Columns:
    """Return the columns of a single message, or an empty list if the table is empty."""
    return [
        column for payload in message["payload"] for column in unpack(payload.as_py())
    ]


def get_address(messages: pa.Table) -> int:
    return messages["address"][0].as_py()


def argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by address, the order in which they are sent."""
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def gather_records(messages: pa.Table) -> Columns:
    """Merge received messages into a sender column and the record columns, sorted by sender."""
    chunks = (unpack(payload.as_py()) for payload in messages["payload"])
    sorted_chunks = sorted(chunks, key=lambda chunk: chunk[0][0])
    columns = [np.concatenate(parts) for parts in zip(*sorted_chunks)]
    if columns and (columns[0][1:] < columns[0][:-1]).any():
        order = argsort_by_address(columns[0])
        return [column[order] for column in columns]
    return columns


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to approximately ``size`` addresses.

    With millions of shards, a block would send about one record per message. In that case an
    intermediate shuffle combines the records that many blocks send to the same group of addresses.
    """

    size: int
    fan_out: int

    @classmethod
    def to(cls, size: int) -> ShuffleRouter:
        n_shuffles = max(math.ceil(math.log(size, MAX_FAN_OUT)), 1)
        return cls(size, int(size ** (1 / n_shuffles)) + 1)

    def deal(
        self, addresses: np.ndarray, sender: int, *columns: np.ndarray
    ) -> pa.Table:
        """Partition records into first-hop messages by destination address. Runs inside a task."""
        senders = np.broadcast_to(sender, len(addresses))
        return self._forward(self.fan_out, senders, *columns, addresses)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Route the output of ``deal`` to its final addresses via any intermediate shuffles."""
        n_groups = self.fan_out
        while n_groups < self.size:
            messages = self._relay(messages, n_groups)
            n_groups = n_groups * self.fan_out
        return messages

    def _relay(self, messages: DataFrame, n_groups: int) -> DataFrame:
        def split_group(group: pa.Table) -> pa.Table:
            if get_address(group) < 0:
                return group.drop_columns("lane")
            return self._forward(n_groups * self.fan_out, *gather_records(group))

        # Salt the grouping key to split each group into roughly shard-sized parts.
        salt = pmod(xxhash64("payload"), lit(self.size // n_groups + 1))
        salted_groups = messages.withColumn("lane", salt).groupBy("address", "lane")
        return salted_groups.applyInArrow(split_group, MESSAGE_SCHEMA)

    def _forward(self, n_groups: int, *columns: np.ndarray) -> pa.Table:
        """Pack records into messages for the next hop.

        The last column holds the final addresses and is dropped from the payload on the last hop.
        """
        if n_groups < self.size:
            addresses = (mix64(columns[-1]) % np.uint64(n_groups)).view(np.int64)
        else:
            *columns, addresses = columns
        order = argsort_by_address(addresses)
        addresses, sizes = np.unique(addresses, return_counts=True)
        payloads = [
            pack(*(column[order[start:end]] for column in columns))
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
        return _build_message_table(addresses, payloads)


def _build_message_table(
    addresses: Sequence[int], payloads: Sequence[bytes]
) -> pa.Table:
    columns = [np.asarray(addresses, np.int64), pa.array(payloads, pa.binary())]
    return pa.table(columns, ["address", "payload"])


def plan_shards(spark: SparkSession, amount: int, per_shard: int) -> ShuffleRouter:
    """Return a router with enough shards to hold ``amount`` and keep every core busy."""
    return ShuffleRouter.to(
        max(amount // per_shard + 1, spark.sparkContext.defaultParallelism)
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard id using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    )


def emit_from_blocks(
    texts: DataFrame,
    build_messages: Callable[[pa.RecordBatch, int], pa.Table],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the output of ``build_messages(block, block_id)`` for each block of keyed texts.

    Partitions are sorted first so that block boundaries and ids are deterministic across task
    retries. Rows are deduplicated by key within each block.
    """

    def emit_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 24):
            is_first = np.logical_or(
                *(run_start_mask(block[key].to_numpy()) for key in KEY_COLUMNS)
            )
            yield from build_messages(
                block if is_first.all() else block.filter(is_first), block_id
            ).to_batches()

    return map_blocks(
        texts.sortWithinPartitions(*KEY_COLUMNS),
        emit_partition,
        MESSAGE_SCHEMA,
        block_bytes,
    )


def cogroup_messages(
    sources: Sequence[DataFrame],
    func: Callable[..., pa.Table],
    schema: str = MESSAGE_SCHEMA,
    by: Sequence[str] = ("address",),
) -> DataFrame:
    """Cogroup messages on the ``by`` columns and call ``func`` with one table per source."""
    n_sources = len(sources)

    def apply_to_group(messages: pa.Table) -> pa.Table:
        source_ids = messages["source"].to_numpy()
        return func(*(messages.filter(source_ids == i) for i in range(n_sources)))

    tagged_sources = (
        source.select(*by, "payload", lit(source_id).alias("source"))
        for source_id, source in enumerate(sources)
    )
    return (
        reduce(DataFrame.union, tagged_sources)
        .groupBy(*by)
        .applyInArrow(apply_to_group, schema)
    )


class BlockRequest(NamedTuple):
    """A block's records, their sharding hashes, and state (``memo``) for handling the responses."""

    records: Columns
    hashes: np.ndarray
    memo: Columns


def query_corpus(
    texts: DataFrame,
    shards: ShuffleRouter,
    build_request: Callable[[pa.RecordBatch], BlockRequest],
    process_shard: Callable[..., np.ndarray],
    finalize_block: Callable[..., dict[str, pa.Array | np.ndarray]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compare the records from each block of keyed texts with those from all other blocks.

    ``process_shard(*records)`` receives a whole shard and returns one integer per record; zeros are
    implicit and are not shuffled back. ``finalize_block(results, *memo)`` converts a block's
    results into the columns of ``schema``, with one value per text. The output contains those
    columns plus ``KEY_COLUMNS``, and is deduplicated on the latter.
    """

    # Each block's state passes through every shuffle under the negative address ~block_id.
    def send_requests(block: pa.RecordBatch, block_id: int) -> pa.Table:
        records, hashes, state = build_request(block)
        shard_ids = hash_to_shard(hashes, shards.size)
        keys = (block[key].to_numpy() for key in KEY_COLUMNS)
        state_message = build_message(
            ~block_id, np.array([len(shard_ids)]), *keys, *state
        )
        return pa.concat_tables(
            [
                state_message,
                shards.deal(shard_ids, block_id, np.arange(len(shard_ids)), *records),
            ]
        )

    def serve_requests(messages: pa.Table) -> pa.Table:
        state_messages, requests = _split_state_and_records(messages)
        if not len(requests):
            return state_messages
        block_ids, record_indices, *records = gather_records(requests)
        results = process_shard(*records)
        nonzero = np.flatnonzero(results)
        responses = shards.deal(
            block_ids[nonzero],
            get_address(requests),
            record_indices[nonzero],
            results[nonzero],
        )
        return pa.concat_tables([state_messages, responses])

    def handle_responses(messages: pa.Table) -> pa.Table:
        state_message, responses = _split_state_and_records(messages)
        [n_records], doc_keys, text_keys, *state = unpack_message(state_message)
        results = np.zeros(n_records, np.int64)
        if len(responses):
            _, record_indices, values = gather_records(responses)
            results[record_indices] = values
        return pa.table(
            {
                "doc_key": doc_keys,
                "text_key": text_keys,
                **finalize_block(results, *state),
            }
        )

    def route_and_group(messages: DataFrame, group_key: Column) -> GroupedData:
        return shards.deliver(messages).withColumn("group", group_key).groupBy("group")

    requests = emit_from_blocks(texts, send_requests, block_bytes)
    address = col("address")
    responses = route_and_group(requests, pmod(address, lit(shards.size))).applyInArrow(
        serve_requests, MESSAGE_SCHEMA
    )
    by_block = route_and_group(responses, greatest(address, bitwise_not(address)))
    return by_block.applyInArrow(
        handle_responses, f"{KEY_SCHEMA}, {schema}"
    ).dropDuplicates(KEY_COLUMNS)


def _split_state_and_records(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    messages, is_state = (
        messages.drop_columns("group"),
        messages["address"].to_numpy() < 0,
    )
    return messages.filter(is_state), messages.filter(~is_state)
