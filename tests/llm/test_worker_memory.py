"""Test Python worker memory usage during and after batch processing, using synthetic text."""

from __future__ import annotations

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from starmart.llm import ngram_tables, substring_dedup, tasks
from starmart.llm.parcels import ShuffleRouter


def test_window_hashing_peak_memory_is_bounded():
    numbers = np.random.default_rng(0).integers(10**18, 10**19 // 2, (2000, 100))
    texts = [" ".join(map(str, row)) for row in numbers] * 2
    batch = pa.record_batch({"doc_key": np.arange(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        (_, first_ids, _), routing_hashes, (_, record_indices, is_duplicate) = (
            substring_dedup._build_window_request(batch, 20)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * batch.nbytes
    assert first_ids.tolist() == np.repeat(np.arange(2000), 81).tolist()
    assert is_duplicate.tolist() == np.repeat([False, True], 2000 * 81).tolist()
    last_doc_request = substring_dedup._build_window_request(batch[-1:], 20)
    assert (
        routing_hashes[record_indices[-81:]].tolist()
        == last_doc_request.hashes.tolist()
    )


def test_task_releases_freed_memory_on_completion(monkeypatch):
    mock_df = Mock()
    mock_release = Mock()
    batch = pa.record_batch({"text": ["a b"]})
    monkeypatch.setattr(tasks, "ship_package", Mock())
    monkeypatch.setattr(tasks, "release_freed_memory", mock_release)
    tasks.map_blocks(mock_df, iter, "text string")
    task, _ = mock_df.mapInArrow.call_args.args
    assert list(task([batch, batch])) == [batch, batch]
    mock_release.assert_called_once()


def test_worker_calls_gc_freeze_only_on_first_task(monkeypatch):
    mock_df, mock_gc = Mock(), Mock()
    monkeypatch.setattr(tasks, "gc", mock_gc)
    tasks.freeze_imports.cache_clear()
    ngram_tables.emit_records(mock_df, ShuffleRouter.to(2), Mock())
    task, _ = mock_df.select().mapInArrow.call_args.args
    assert list(task([])) == list(task([])) == []
    mock_gc.freeze.assert_called_once()
