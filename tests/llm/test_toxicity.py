import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.llm import jobs
from pulsefold.llm.corpus import read_text_table
from pulsefold.llm.segments import find_maximal_segments
from pulsefold.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted, words

# Synthetic placeholders for insults.
INSULTS = ["blargh", "blarghish", "zonk", "grubnik"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores, offset=0):
    """Find the shortest highest-scoring segment, then recurse to its left and right."""
    spans = [(i, j) for j in range(len(scores) + 1) for i in range(j)]
    score, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0, 0, 0, 0)
    )
    if score <= 0:
        return []
    left = brute_force_maximal_segments(scores[:i], offset)
    right = brute_force_maximal_segments(scores[j:], offset + j)
    return [*left, (offset + i, offset + j, score), *right]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = []
    labels = [(1, None), (None, 1), (10**9, 1)]
    for doc_id in range(400):
        text = words(rng, 150, 100) + rng.choices(INSULTS, k=5 * (doc_id % 8 == 0))
        rows.append((doc_id, " ".join(rng.sample(text, len(text)))))
        labels.append((doc_id, int(doc_id % 8 == 0)))
    return fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels * 2, LABELS_SCHEMA)
    )


def test_all_toxic_passages_in_long_text_are_detected(spark, model):
    rng = random.Random(1)
    filler = [words(rng, 20_000, 100) for _ in range(3)]
    text = [
        *filler[0],
        "ZONK!",
        "you",
        "grubnik,zonk",
        *filler[1],
        "blarghing",
        "zonk",
        *filler[2],
    ]
    rows = [(1, " ".join(text)), (2, " ".join(filler[0]))]
    toxic_row, benign_row = sorted(
        score_toxicity(documents(spark, rows), model).collect()
    )
    assert [(passage.start, passage.end) for passage in toxic_row.passages] == [
        (20000, 20003),
        (40003, 40005),
    ]
    assert toxic_row.score > 0.5 > benign_row.score
    assert benign_row.passages == []


def test_edge_case_rows_are_scored_and_retained_unless_toxic(spark, model):
    benign_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "calm")]
    docs = documents(
        spark, [*benign_rows, (3, "zonk grubnik zonk"), (None, "blargh zonk blargh")]
    )
    assert all(0 < row.score < 1 for row in score_toxicity(docs, model).collect())
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(
        documents(spark, benign_rows)
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_no_documents_are_dropped_without_toxic_labels(spark, labels):
    docs = documents(spark, [(1, "zonk"), (2, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        ).count()
        == 2
    )


def test_held_out_labels_are_predicted_without_leakage(spark, study):
    docs, labels = (
        read_text_table(spark, study, name) for name in ("documents", "labels")
    )
    scored = jobs.toxicity_scores(spark, study).cache()
    held_out_rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert sum(row.toxic for row in held_out_rows) >= 5
    assert sum(row.toxic != row.predicted for row in held_out_rows) <= 2

    flipped_labels = labels.join(scored, "doc_id").withColumn(
        "toxic", F.expr("toxic ^ int(held_out)")
    )
    rescored = jobs.toxicity_scores(
        spark, {"documents": docs, "labels": flipped_labels}
    )
    assert collect_sorted(
        rescored.select("doc_id", F.round("score", 6))
    ) == collect_sorted(scored.select("doc_id", F.round("score", 6)))
