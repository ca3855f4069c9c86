"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's arrays use a few dozen times this size, or the size of its longest document if larger.
BATCH_BYTES = 1 << 20

# Odd multipliers from SplitMix64, one per independent family of window hashes.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with roughly `target_bytes` of `text` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
    row_ids = pc.list_parent_indices(parts).filter(non_empty).to_numpy()
    return WordBatch(
        parts.flatten().filter(non_empty), np.bincount(row_ids, minlength=len(texts))
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's byte length."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def slice_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `values` between consecutive `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(find_run_starts(values), append=len(values))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for each i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def window_starts(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return window start offsets into concatenated texts, and the window count per text.

    Windows never cross a text boundary.
    """
    counts = np.maximum(lengths - width + 1, 0)
    return concat_ranges(counts_to_offsets(lengths)[:-1], counts), counts


def interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any half-open interval."""
    starts, ends = union_intervals(starts, ends)
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def union_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def hash_windows(values: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values."""

    def mix_bits(hashes: np.ndarray) -> np.ndarray:
        product = hashes * np.uint64(_HASH_MULTIPLIERS[family])
        product ^= product >> np.uint64(29)
        return product

    values_u64 = values.astype(np.uint64, copy=False)
    return mix_bits(
        sliding_reduce(values_u64, width, lambda left, right: mix_bits(left) + right)
    )
