"""Find repeated substrings within a shard of bytes using the Burrows-Wheeler transform (BWT).

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the Longest Common Prefix Array Based
on the Burrows-Wheeler Transform" (2013).
"""

import numpy as np

from pulsefold.llm.batches import run_lengths


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the rotation start offsets of `data`, sorted by at least the first `depth` bytes."""
    ranks = data.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = 64 // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        sorted_keys = keys[order]
        ranks[order] = np.cumsum(np.append(False, sorted_keys[1:] != sorted_keys[:-1]))
        rank_bits = max(int(ranks[order[-1]]).bit_length(), 8)


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return each BWT row's longest common prefix (LCP) length with the next, up to `max_length`.

    Rows that share a prefix form an interval. Extending it backward by each preceding byte gives
    the intervals for prefixes one byte longer. In breadth-first order, the first interval to end
    at a row determines that row's LCP value, and only those intervals are extended further.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    # Pack one sort key per row: its LF-mapped row, bits reserved for its interval id, its BWT byte.
    row_shift = size.bit_length() + 8
    packed_keys = lf_mapping << row_shift | bwt

    lcp = np.full(size, max_length, np.int32)
    lcp[-1] = 0
    rows = np.arange(size)
    interval_ids = np.zeros(size, np.int64)
    for length in range(max_length):
        if len(rows) == 0:
            break
        sorted_keys = np.sort(packed_keys[rows] | interval_ids << 8)
        sizes = run_lengths(sorted_keys & (1 << row_shift) - 1)
        last_rows = sorted_keys[np.cumsum(sizes) - 1] >> row_shift
        is_unvisited = lcp[last_rows] == max_length
        lcp[last_rows[is_unvisited]] = length
        rows = sorted_keys[np.repeat(is_unvisited, sizes)] >> row_shift
        interval_ids = np.repeat(np.flatnonzero(is_unvisited), sizes[is_unvisited])
    return lcp


def flag_repeated_substrings(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag offsets in `starts` whose `length`-byte substring also occurs at another such offset."""
    order = sort_rotations(data, length)
    is_group_end = compute_lcp_array(data[order - 1], length) < length
    group_ids = np.empty(len(data), np.int64)
    group_ids[order] = np.cumsum(is_group_end) - is_group_end
    return np.bincount(group_ids[starts])[group_ids[starts]] > 1
