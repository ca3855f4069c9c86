import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pulsefold.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_links,
    find_near_duplicate_groups,
)
from pulsefold.llm.prefix_filter import (
    find_candidate_pairs,
    find_hub_candidate_pairs,
    build_prefix_index,
)
from tests.llm.corpora import (
    documents,
    sort_by_key,
    sort_rows,
    apply_random_edits,
    collect_sorted,
    make_repetitive_corpus,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        ):
            yield i, j, overlap / len(a | b)


def make_near_duplicate_corpus(seed):
    """Build chains of edited copies and one large cluster, so some pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = []
    for length in (3, 8, 30, 90, 200):
        text = words(rng, length)
        texts += [
            text := apply_random_edits(rng, text, 1, words(rng, 4, 2))
            for _ in range(15)
        ]
    texts += [
        apply_random_edits(rng, text, rng.randrange(12), words(rng, 4))
        for _ in range(80)
    ]
    return [(i + 100, " ".join(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "crowd"),
    [(4, 0.85, 8), (5, 0.8, 10**6), (1, 0.5, 2), (2, 1.0, 8)],
)
def test_groups_match_brute_force(spark, width, threshold, crowd):
    rows = sort_by_key(
        make_repetitive_corpus(width) + make_near_duplicate_corpus(width)
    )
    shingle_sets = [shingles(text, width) for _, text in rows]
    roots = list(range(len(rows)))
    for i, j, _ in find_similar_pairs(shingle_sets, threshold):
        low, high = sorted((roots[i], roots[j]))
        roots = [low if root == high else root for root in roots]
    expected = [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(rows, shingle_sets, roots)
    ]
    groups = find_near_duplicate_groups(documents(spark, rows), width, threshold, crowd)
    assert collect_sorted(groups) == sort_rows(expected)


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.6)])
def test_links_between_distinct_texts_match_brute_force(spark, width, threshold):
    rows = make_near_duplicate_corpus(7)
    canonical_ids = {}
    members = [
        (doc_id, canonical_ids.setdefault(shingles(text, width), doc_id))
        for doc_id, text in rows
    ]
    ids = list(canonical_ids.values())
    links = find_jaccard_links(documents(spark, rows), width, threshold)
    expected = (
        (ids[i], ids[j], similarity)
        for i, j, similarity in find_similar_pairs(canonical_ids, threshold)
    )
    assert collect_sorted(links.pairs) == sort_rows(expected)
    assert collect_sorted(links.members) == sort_rows(members)


def test_threshold_is_inclusive(spark):
    shared = [f"w{i}" for i in range(17)]
    rows = [
        (n, " ".join([*shared, *extra]))
        for n, extra in enumerate(["", "abc", "wxyz"], start=1)
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows), shingle=1, threshold=0.85
    )
    assert collect_sorted(deduplicated.select("doc_id")) == [(1,), (3,)]


def make_token_sets_df(spark, token_sets):
    rows = [(key, len(tokens), list(tokens)) for key, tokens in enumerate(token_sets)]
    return spark.createDataFrame(rows, "key bigint, size bigint, tokens array<bigint>")


def test_frequent_tokens_extend_prefixes_and_reduce_candidate_pairs(spark):
    rng, threshold = random.Random(3), Fraction(4, 5)
    token_sets = make_token_sets_df(
        spark, [rng.sample(range(1500), 100) for _ in range(300)]
    )
    index = (
        build_prefix_index(token_sets, threshold)
        .withColumn("group", F.col("key"))
        .cache()
    )
    assert index.agg(F.min("matches")).first()[0] > 1
    single_match_pairs = find_candidate_pairs(
        index.withColumn("matches", F.lit(1)), threshold
    )
    assert (
        find_candidate_pairs(index, threshold).count() < single_match_pairs.count() / 10
    )


def test_near_duplicate_cluster_is_linked_with_one_hub_pair_per_duplicate(spark):
    threshold = Fraction(4, 5)
    token_sets = make_token_sets_df(spark, [[*range(50), 1000 + i] for i in range(400)])
    index = build_prefix_index(token_sets, threshold).cache()
    assert (
        find_hub_candidate_pairs(
            index.withColumn("group", F.col("key")), threshold
        ).count()
        == 399
    )
    assert find_candidate_pairs(
        index.withColumn("group", F.lit(0)), threshold
    ).isEmpty()


def test_large_cluster_just_below_threshold_has_no_candidate_pairs(spark):
    # Any two of these sets have a similarity of 9/11. There are 20 billion such pairs.
    threshold = Fraction(17, 20)
    token_sets = spark.range(200_000).selectExpr(
        "id AS key", "10L AS size", "array_append(sequence(-9L, -1L), id) AS tokens"
    )
    index = build_prefix_index(token_sets, threshold).withColumn("group", F.col("key"))
    assert find_candidate_pairs(index, threshold).isEmpty()
