"""Detect toxic passages as maximum-scoring segments and use them to score documents.

Token log-odds are learned from labelled texts (`lexicon`). A single scan finds all maximal segments
of a text, and an extreme-value distribution fitted on non-toxic texts gives each a surprise score
adjusted for text length (`segments`). As a result, a short toxic passage is detected even in a long
text, while isolated words do not accumulate. Logistic regression converts the total surprise of all
passages into a probability.

Both the distribution and the regression are fitted on out-of-fold scores.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.batches import split_batches
from pulsefold.llm.corpus import (
    MAX_BROADCAST_KEYS,
    exclude_documents,
    assign_document_keys,
)
from pulsefold.llm.lexicon import FOLDS, Lexicon, fit_lexicons, tokenize
from pulsefold.llm.segments import (
    TAIL_THRESHOLD,
    ExtremeValueModel,
    find_maximal_segments,
)
from pulsefold.operators.groups import broadcast_if_few
from pulsefold.storage import scratch_tables, store

_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)
_SCAN_SCHEMA = "id bigint, n_tokens bigint, segments array<struct<start: int, end: int, score: double>>"


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    harmless: ExtremeValueModel
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    If there are more than `max_examples` labels, about that many are sampled by a hash of the id.
    The lexicon keeps its `max_terms` strongest terms. Identical texts are deduplicated and count as
    toxic if any of their labels is toxic. Null labels and labels with no matching document are
    ignored. With no usable labels, nothing is predicted toxic.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        valid_labels = labels.filter("toxic IS NOT NULL").selectExpr(
            "doc_id", "int(toxic != 0) AS toxic"
        )
        n_buckets = math.ceil(max(valid_labels.count(), 1) / max_examples)
        sampled_labels = scratch(
            valid_labels.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)) == 0
            ).distinct()
        )
        examples = scratch(
            docs.select("doc_id", _valid_text())
            .join(broadcast_if_few(sampled_labels, MAX_BROADCAST_KEYS), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        )
        *fold_lexicons, lexicon = fit_lexicons(examples, max_terms, scratch)
        out_of_fold = scratch(_scan_segments(examples, "toxic", fold_lexicons))
        null_model = _fit_extreme_value_model(out_of_fold.filter("toxic = 0"))
        evidence = F.round(_evidence_score(null_model), 2).alias("evidence")
        histogram = out_of_fold.groupBy(evidence, "toxic").count().collect()
    return ToxicityModel(
        lexicon, null_model, *_fit_logistic_regression(sorted(histogram))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Return each `doc_id` with its toxicity probability as `score` and its significant `passages`.

    Each passage has a half-open `start` and `end` in whitespace-delimited words, its summed
    log-odds as `score`, and the `p_value` of that score in a non-toxic text of the same length.
    Null and empty texts have no passages and get the lowest score. Identical texts score the same.
    """
    return _score_rows(docs.select("doc_id", "text"), "doc_id", model, max_p_value)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose toxicity score is below `threshold`."""
    corpus = assign_document_keys(docs)
    toxic_docs = _score_rows(corpus, "key", model).filter(F.col("score") >= threshold)
    return exclude_documents(corpus, store(toxic_docs.select("key")))


def _valid_text() -> Column:
    return F.expr("make_valid_utf8(coalesce(text, '')) AS text")


def _score_rows(
    df: DataFrame, name: str, model: ToxicityModel, max_p_value: float = 0
) -> DataFrame:
    def with_p_value(segment: Column) -> Column:
        expected_count = F.exp(
            -model.harmless.surprise(segment.score, F.col("n_tokens"))
        )
        return segment.withField("p_value", -F.expm1(-expected_count))

    passages = F.filter(
        F.transform("segments", with_p_value), lambda p: p.p_value <= max_p_value
    )
    score = 1 / (
        1 + F.exp(-model.intercept - model.slope * _evidence_score(model.harmless))
    )
    segments_df = _scan_segments(
        df.select(name, _valid_text(), F.lit(0).alias("fold")), name, [model.lexicon]
    )
    return segments_df.select(name, *alias_columns(score=score, passages=passages))


def _scan_segments(df: DataFrame, name: str, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Return the integer column `name`, `n_tokens` and `segments`, using each `fold`'s lexicon."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                yield _find_batch_segments(
                    batch.filter(batch["fold"].to_numpy() == fold), lexicon
                )

    texts = df.select(F.col(name).cast("long").alias("id"), "text", "fold")
    return texts.mapInArrow(scan_partition, _SCAN_SCHEMA).withColumnRenamed("id", name)


def _find_batch_segments(batch: pa.RecordBatch, lexicon: Lexicon) -> pa.RecordBatch:
    tokens = tokenize(batch["text"])
    scores = lexicon.scores(tokens)
    offsets = np.searchsorted(tokens.row, np.arange(len(batch) + 1))
    segments = [
        [
            (
                tokens.word[doc_start + start],
                tokens.word[doc_start + end - 1] + 1,
                score,
            )
            for start, end, score in find_maximal_segments(scores[doc_start:doc_end])
            if score > TAIL_THRESHOLD
        ]
        for doc_start, doc_end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_tokens": np.diff(offsets),
            "segments": pa.array(segments, _SEGMENTS_TYPE),
        }
    )


def _fit_extreme_value_model(non_toxic_df: DataFrame) -> ExtremeValueModel:
    excess = F.aggregate(
        "segments",
        F.lit(0.0),
        lambda acc, segment: acc + segment.score - TAIL_THRESHOLD,
    )
    sums = non_toxic_df.agg(
        F.sum("n_tokens"), F.sum(F.size("segments")), F.sum(excess)
    ).first()
    return ExtremeValueModel.fit(*(round(total or 0, 3) for total in sums))


def _evidence_score(null_model: ExtremeValueModel) -> Column:
    """Return log1p of the sum of the segments' positive surprise scores under `null_model`."""

    def add_surprise(acc: Column, segment: Column) -> Column:
        return acc + F.greatest(
            null_model.surprise(segment.score, F.col("n_tokens")), F.lit(0)
        )

    return F.log1p(F.aggregate("segments", F.lit(0.0), add_surprise))


def _fit_logistic_regression(
    histogram: list[tuple[float, int, int]],
) -> tuple[float, float]:
    """Return the intercept and slope of a logistic regression on (evidence, label, count) rows."""
    # A weak prior keeps the fit finite and increasing if classes are separable or one is missing.
    prior = [(0.0, 0, 1.0), (0.0, 1, 0.01), (4.0, 0, 0.01), (4.0, 1, 1.0)]
    evidence, labels, counts = np.array([*histogram, *prior]).T
    design = np.column_stack([np.ones_like(evidence), evidence])

    def loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, design @ weights) - labels * (design @ weights)
        )

    weights = np.zeros(2)
    while True:
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (counts * probabilities * (1 - probabilities)) @ design
        step = np.linalg.solve(hessian, design.T @ (counts * (labels - probabilities)))
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(new_weights) > loss(weights) - 1e-9:
            return float(new_weights[0]), float(new_weights[1])
        weights = new_weights
