"""Utilities for word or byte spans within a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsefold.llm.batches import counts_to_offsets, build_list_array, union_intervals

# Spans are zero-based, half-open intervals.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def explode_positions(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Explode a nullable list column into arrays of row indices and values."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy().astype(
        np.int64
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Return the union of each row's intervals as a `SPANS_TYPE` column of length `n_rows`."""
    starts, ends = union_intervals(rows << 32 | starts, rows << 32 | ends)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return build_list_array(spans, np.bincount(starts >> 32, minlength=n_rows))


def sum_span_lengths(spans: pa.Array) -> np.ndarray:
    """Return the total span length for each row of a `SPANS_TYPE` column."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return np.diff(counts_to_offsets(ends - starts)[spans.offsets])
