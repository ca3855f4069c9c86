from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pulsefold.llm.spot_signatures import (
    signatures_to_hex,
    likeness,
    find_matching_documents,
    compute_spot_signatures,
)
from tests.llm.corpora import (
    documents,
    sort_by_key,
    sort_rows,
    collect_sorted,
    make_repetitive_corpus,
)


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def hashes(spark, *chains):
    return sorted(
        value(spark, F.xxhash64(*map(F.lit, chain.split()))) for chain in chains
    )


def test_anchors_are_chained_to_following_content_words(spark):
    text = F.lit("Home | News. The cat is on a warm, red mat today")
    assert value(spark, compute_spot_signatures(text)) == hashes(
        spark, "the cat warm", "is warm red", "on warm red", "a warm red"
    )
    spaced_signatures = compute_spot_signatures(
        text, anchors=["the", "a"], chain=2, distance=2
    )
    assert value(spark, spaced_signatures) == hashes(
        spark, "the is warm", "a red today"
    )


def test_texts_without_anchors_or_words_get_fallback_signatures(spark):
    assert value(spark, compute_spot_signatures(F.lit("红 绿"))) == hashes(
        spark, "红 绿", "绿"
    )
    assert value(spark, compute_spot_signatures(F.lit("?!"))) == hashes(spark, "?!")
    for empty_text in (F.lit(""), F.lit(None)):
        assert (
            value(spark, signatures_to_hex(compute_spot_signatures(empty_text))) == ""
        )
        assert (
            value(
                spark,
                likeness(
                    compute_spot_signatures(empty_text),
                    compute_spot_signatures(empty_text),
                ),
            )
            == 1
        )


def test_navigation_boilerplate_does_not_affect_signatures(spark):
    prose = "The mayor opened a new bridge on Monday morning."
    with_boilerplate = f"Home | Sport | Weather\n{prose}\nLogin | Contact"
    assert (
        value(
            spark,
            likeness(
                *(
                    compute_spot_signatures(F.lit(text))
                    for text in (prose, with_boilerplate)
                )
            ),
        )
        == 1
    )


@pytest.mark.parametrize("threshold", [0.44, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    docs = documents(spark, make_repetitive_corpus(5))
    canonical_ids, members = {}, []
    signature_rows = docs.select(
        "doc_id", "text", compute_spot_signatures("text")
    ).collect()
    for doc_id, _, signatures in sort_by_key(signature_rows):
        members.append(
            (doc_id, canonical_ids.setdefault(frozenset(signatures), doc_id))
        )
    pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]

    matches = find_matching_documents(docs, threshold)
    assert collect_sorted(matches.members) == sort_rows(members)
    assert collect_sorted(matches.pairs) == sort_rows(
        pair for pair in pairs if pair[2] >= threshold
    )
