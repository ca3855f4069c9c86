"""Test word- and byte-level substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsefold.llm.burrows_wheeler import compute_lcp_array, sort_rotations
from pulsefold.llm.repeats import Fingerprints, route_to_buckets
from pulsefold.llm.substring_dedup import remove_repeated_passages
from pulsefold.llm.suffix_dedup import SHARD_BYTES, remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    sort_rows,
    collect_sorted,
    make_repetitive_corpus,
    mask_to_spans,
    words,
)


def brute_force_remove_repeats(rows, width, split, join):
    sequences = [split((text or "").encode()) for _, text in rows]
    counts = Counter(
        seq[i : i + width] for seq in sequences for i in range(len(seq) - width + 1)
    )
    for (doc_id, _), seq in zip(rows, sequences):
        repeat_mask = [False] * len(seq)
        for i in range(len(seq) - width + 1):
            if counts[seq[i : i + width]] > 1:
                repeat_mask[i : i + width] = [True] * width
        cleaned = join(
            [token for token, is_repeated in zip(seq, repeat_mask) if not is_repeated]
        )
        yield doc_id, len(seq), sum(repeat_mask), mask_to_spans(repeat_mask), cleaned


def brute_force_remove_passages(rows, width):
    split = lambda text: tuple(text.split())
    join = lambda tokens: b" ".join(tokens).decode()
    return sort_rows(brute_force_remove_repeats(rows, width, split, join))


@pytest.mark.parametrize("width", [35, 8, 1])
def test_repeated_passages_match_brute_force(spark, width):
    rows = make_repetitive_corpus(width)
    cleaned = remove_repeated_passages(documents(spark, rows), width)
    assert collect_sorted(cleaned) == brute_force_remove_passages(rows, width)


def test_repeated_passages_match_brute_force_when_buckets_exceed_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr("pulsefold.llm.packing.FAN_OUT", 3)
    rows = make_repetitive_corpus(2)
    assert collect_sorted(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_remove_passages(rows, 35)


@pytest.mark.parametrize("width", [35, 36])
def test_passage_occurring_twice_is_detected_at_any_offset(spark, width):
    rng = random.Random(1)
    texts = []
    for offset in range(40):
        for length in (width - 1, width):
            passage = words(rng, length)
            texts += [
                words(rng, offset) + passage,
                words(rng, offset) + passage + words(rng, 5),
            ]
    rows = list(enumerate(map(" ".join, texts)))
    cleaned = collect_sorted(remove_repeated_passages(documents(spark, rows), width))
    assert cleaned == brute_force_remove_passages(rows, width)
    assert Counter(row[2] for row in cleaned) == {0: 80, width: 80}


@pytest.mark.parametrize(
    ("width", "crowd"), [(200, 1000), (200, 2), (21, 1000), (1, 1000)]
)
def test_repeated_bytes_match_brute_force(spark, width, crowd):
    rows = [
        *make_repetitive_corpus(width),
        (1, "é" * 101),
        (2, "q" * 200),
        (3, "r" * 201),
    ]
    cleaned = remove_repeated_bytes(documents(spark, rows), width, crowd)
    assert collect_sorted(cleaned.drop("text")) == sort_rows(
        brute_force_remove_repeats(rows, width, bytes, bytes)
    )


def test_repeats_are_detected_at_shard_boundaries(spark):
    rng = random.Random(3)
    long_text = "".join(rng.choices("abcdefgh", k=3 * SHARD_BYTES))
    starts = (SHARD_BYTES - 1, 2 * SHARD_BYTES - 199, 3 * SHARD_BYTES - 200)
    rows = [
        (0, long_text),
        *((start, long_text[start : start + 200]) for start in starts),
    ]
    spans = (
        remove_repeated_bytes(documents(spark, rows))
        .filter("doc_id = 0")
        .select("spans")
    )
    assert collect_sorted(spans) == [([(start, start + 200) for start in starts],)]


def test_repeats_do_not_span_documents_and_truncated_utf8_is_replaced(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "12345é"), (5, "12345è")]
    cleaned = remove_repeated_bytes(documents(spark, rows, partitions=1), min_bytes=5)
    assert collect_sorted(cleaned.select("doc_id", "text")) == [
        *rows[:3],
        (4, "\ufffd"),
        (5, "\ufffd"),
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 30)
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(values, limit):
    data = np.array(values, np.uint8)
    order = sort_rotations(data, limit)
    rotations = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in order
    ]
    assert rotations == sorted(rotations)
    expected = [len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])]
    assert compute_lcp_array(data[order - 1], limit).tolist() == [*expected, 0]


def test_skewed_hash_is_distributed_across_buckets():
    positions = np.arange(60_000)
    hashes = np.full(len(positions), 12345, np.uint64)
    bucket_ids, _ = route_to_buckets(
        Fingerprints(positions // 7, positions, hashes, hashes), buckets=20
    )
    assert np.bincount(bucket_ids, minlength=20).max() < 1.5 * len(positions) / 20
