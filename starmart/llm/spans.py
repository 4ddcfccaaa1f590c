"""Utilities for spans: sorted, half-open intervals to remove from a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from starmart.llm.arrays import (
    to_list_array,
    run_start_mask,
    segment_ids,
    combine_chunks,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_windows(
    row_indices: np.ndarray, starts: np.ndarray, length: int, n_texts: int
) -> pa.Array:
    """Merge windows into maximal spans per text. The input must be sorted by row and start."""
    is_start = run_start_mask(row_indices)
    is_start[1:] |= np.diff(starts) > length
    is_end = np.roll(is_start, -1)
    spans = pa.StructArray.from_arrays(
        [starts[is_start], starts[is_end] + length], ["start", "end"]
    )
    return to_list_array(spans, np.bincount(row_indices[is_start], minlength=n_texts))


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a column."""
    spans = combine_chunks(spans)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return segment_ids(spans.value_lengths().fill_null(0).to_numpy()), starts, ends


def total_span_length(spans_col: str) -> Column:
    """Return the total length of each row's spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
