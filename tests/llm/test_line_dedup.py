import random

import pytest
from pyspark.sql import functions as F

from pulsefold.llm.edit_distance import bounded_edit_distance
from pulsefold.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    documents,
    sort_by_key,
    sort_rows,
    apply_random_edits,
    collect_sorted,
    with_edge_case_rows,
)


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_edits`."""
    if max_edits < abs(len(a) - len(b)):
        return False
    first_diff = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), None
    )
    return first_diff is None or any(
        is_within_edit_distance(a[first_diff + i :], b[first_diff + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup_lines(rows, max_edits, min_length):
    seen = set()
    for doc_id, text in sort_by_key(rows):
        lines = (text or "").split("\n")
        kept_lines = []
        n_near_duplicates = 0
        for line in lines:
            if not line.encode().strip():
                kept_lines.append(line)
            elif line not in seen:
                candidates = (
                    previous
                    for previous in seen
                    if min(len(previous), len(line)) >= min_length
                )
                if any(
                    is_within_edit_distance(line, previous, max_edits)
                    for previous in candidates
                ):
                    n_near_duplicates += 1
                else:
                    kept_lines.append(line)
                seen.add(line)
        yield doc_id, len(lines), len(lines) - len(
            kept_lines
        ), n_near_duplicates, "\n".join(kept_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    pairs = [
        ("", ""),
        ("", "a"),
        (None, "a"),
        ("a" * 5000, "a" * 2500 + "b" + "a" * 2499),
    ]
    for _ in range(1500):
        text = rng.choices("abé🙂", k=rng.randrange(90))
        edited = apply_random_edits(
            rng, text, rng.randrange(2 * max_edits + 3), "abé🙂"
        )
        pairs.append(("".join(text), "".join(edited)))
    distances = spark.createDataFrame(pairs, "a string, b string").select(
        bounded_edit_distance(F.col("a"), F.col("b"), max_edits).alias("found"),
        F.when(F.levenshtein("a", "b") <= max_edits, F.levenshtein("a", "b")).alias(
            "expected"
        ),
    )
    assert distances.filter("NOT found <=> expected").collect() == []


@pytest.mark.parametrize(
    ("max_edits", "min_length", "crowd"),
    [(2, 20, 1000), (2, 3, 6), (3, 8, 1000), (1, 2, 6)],
)
def test_dedup_lines_matches_brute_force(spark, max_edits, min_length, crowd):
    rng = random.Random(max_edits)
    lines = [
        f"Invoice {rng.randrange(10**rng.randrange(3, 7))} is due" for _ in range(60)
    ]
    for length in (2, 4, 7, 19, 20, 21, 45, 3000):
        original = rng.choices("abcdé漢 ", k=length)
        lines += [
            "".join(apply_random_edits(rng, original, rng.randrange(6), "axé"))
            for _ in range(14)
        ]
    lines += ["", " ", "\r"] * 5
    rows = with_edge_case_rows(
        ["\n".join(rng.choices(lines, k=8)) for _ in range(50)], rng
    )
    cleaned = dedup_lines(documents(spark, rows), max_edits, min_length, crowd)
    assert collect_sorted(cleaned) == sort_rows(
        brute_force_dedup_lines(rows, max_edits, min_length)
    )
