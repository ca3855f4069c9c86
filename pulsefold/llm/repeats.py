"""Find duplicate hashes in a corpus, at the scale of one hash per word.

Hashes are shuffled into buckets, and matching positions are shuffled back to their documents. Both
shuffles use packed rows. The bucket count scales with the corpus, so each bucket can be sorted in
memory and a few bytes are enough to distinguish its hashes. To avoid skew, hot hashes are resolved
within each batch: only two occurrences go to the hash's bucket, and the rest are spread evenly.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsefold.llm.batches import (
    build_list_array,
    run_lengths,
    find_run_starts,
    split_batches,
    hash_windows,
)
from pulsefold.llm.packing import RecordPacker
from pulsefold.session import get_fixed_partition_count

FINGERPRINTS_PER_BUCKET = 1_000_000

# Typical size of a word plus its trailing space. Used only for size estimates.
BYTES_PER_WORD = 6

_PROBE, _INDEXED, _SETTLED = range(3)


class Fingerprints(NamedTuple):
    """Text locations (`key`, `position`), each with a 64-bit `hash` of its content.

    The hash determines the bucket, and fingerprints within a bucket are compared by `tag`.
    Fingerprints that are not `indexed` match only if an indexed one has the same tag.
    """

    key: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    tag: np.ndarray
    indexed: np.ndarray | bool = True


def find_repeated_fingerprints(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    estimated_count: int,
    tag_type: type,
) -> DataFrame:
    """Return each `key` that has duplicate fingerprints, with their sorted `positions`.

    `estimated_count` is the approximate number of fingerprints. With a `tag_type` of `np.uint32`,
    the false positive rate is up to 1 in 4,000, which suits a prefilter; with `np.uint64` it is 1
    in 10**13. A hash that occurs three times in one batch matches even if no occurrence is indexed.
    """
    buckets = max(
        -(-estimated_count // FINGERPRINTS_PER_BUCKET),
        get_fixed_partition_count(texts.sparkSession),
    )
    location_fields = {"key": np.int64, "position": np.int32}
    fingerprint_packer = RecordPacker(
        {**location_fields, "tag": tag_type, "role": np.uint8}, buckets
    )
    hit_packer = RecordPacker(location_fields, buckets)

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints in map(fingerprint_fn, split_batches(batches)):
            bucket, role = route_to_buckets(fingerprints, buckets)
            yield fingerprint_packer.pack(
                {**fingerprints._asdict(), "bucket": bucket, "role": role}
            )

    def find_hits(rows: pa.Table) -> pa.Table:
        fingerprints = fingerprint_packer.unpack(rows)
        is_hit = _flag_matches(fingerprints["tag"], fingerprints["role"])
        hits = {name: fingerprints[name][is_hit] for name in location_fields}
        doc_buckets = _hash_to_bucket(hash_windows(hits["key"], 1), buckets)
        return pa.table(hit_packer.pack({**hits, "bucket": doc_buckets}))

    def collect_positions(rows: pa.Table) -> pa.Table:
        hits = hit_packer.unpack(rows)
        order = np.lexsort((hits["position"], hits["key"]))
        keys = hits["key"][order]
        positions = hits["position"][order]
        return pa.table(
            {
                "key": keys[find_run_starts(keys)],
                "positions": build_list_array(positions, run_lengths(keys)),
            }
        )

    packed_fingerprints = texts.mapInArrow(pack_fingerprints, fingerprint_packer.schema)
    packed_hits = fingerprint_packer.by_bucket(packed_fingerprints).applyInArrow(
        find_hits, hit_packer.schema
    )
    return hit_packer.by_bucket(packed_hits).applyInArrow(
        collect_positions, "key bigint, positions array<int>"
    )


def route_to_buckets(
    fingerprints: Fingerprints, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a bucket and a role to each fingerprint."""
    bucket = _hash_to_bucket(fingerprints.hash, buckets)
    role = np.full(
        len(bucket), np.where(fingerprints.indexed, _INDEXED, _PROBE), np.uint8
    )
    order = np.argsort(fingerprints.hash)
    sorted_hashes = fingerprints.hash[order]
    excess_indices = np.flatnonzero(sorted_hashes[2:] == sorted_hashes[:-2]) + 2
    role[order[excess_indices - 2]] = _INDEXED
    role[order[excess_indices]] = _SETTLED
    bucket[order[excess_indices]] = _hash_to_bucket(
        hash_windows(fingerprints.key[order[excess_indices]], 1), buckets
    )
    return bucket, role


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to buckets by their high 32 bits, leaving the low 32 bits for use as a tag."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _flag_matches(tag: np.ndarray, role: np.ndarray) -> np.ndarray:
    is_hit = role == _SETTLED
    unresolved = np.flatnonzero(~is_hit)
    order = unresolved[np.argsort(tag[unresolved])]
    run_starts = find_run_starts(tag[order])
    run_sizes = np.diff(run_starts, append=len(order))
    is_matching_run = (run_sizes > 1) & (
        np.maximum.reduceat(role[order], run_starts) == _INDEXED
    )
    is_hit[order[np.repeat(is_matching_run, run_sizes)]] = True
    return is_hit
