"""Estimate token log-odds between toxic and harmless texts with a Dirichlet prior.

Based on Monroe, Colaresi and Quinn, "Fightin' Words" (2008). The prior splits a few pseudo-counts
per term between the two classes in proportion to their sizes. This shrinks the log-odds of rare
terms toward zero and gives each estimate a standard error.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
    split_words,
)
from pulsefold.storage import Store

FOLDS = 5

# A token's prefix of this length also counts as a term, as a fallback for unseen inflections.
STEM_LENGTH = 4

PSEUDO_COUNTS = 2.0

# Cap each term's count per text so that a single repetitive text cannot mark it as toxic.
MAX_TERM_COUNT_PER_TEXT = 3

# A term is scored individually only if its log-odds exceed this threshold by two standard errors.
MIN_LOG_ODDS = 1.0

# Background tokens must have a negative score, otherwise a segment would never end.
_MAX_BACKGROUND_LOG_ODDS = -0.01

_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("harmless", "toxic") for fold in range(FOLDS)
]


class TokenBatch(NamedTuple):
    """Lowercase alphanumeric tokens from a batch of texts, flattened and dictionary-encoded.

    Each token has an `index` into `distinct`, the `row` of its source text, and the position of
    its whitespace-delimited `word` within that text.
    """

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray
    word: np.ndarray

    def stems(self) -> pa.Array:
        """Return the stem of each distinct token, or null if the token is too short."""
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.distinct, 0, STEM_LENGTH), "-", ""
        )
        return pc.if_else(
            pc.greater(pc.utf8_length(self.distinct), STEM_LENGTH), stems, None
        )


class Lexicon(NamedTuple):
    """Significantly toxic `terms`, their `log_odds`, and a `background` score for other tokens."""

    terms: pa.Array
    log_odds: pa.Array
    background: float

    def scores(self, tokens: TokenBatch) -> np.ndarray:
        token_scores, stem_scores = (
            self.log_odds.take(pc.index_in(terms, self.terms))
            for terms in (tokens.distinct, tokens.stems())
        )
        return pc.coalesce(token_scores, stem_scores, self.background).to_numpy()[
            tokens.index
        ]


def tokenize(texts: pa.Array) -> TokenBatch:
    words = split_words(texts.cast(pa.string()))
    encoded_words = words.values.dictionary_encode()
    word_tokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(encoded_words.dictionary), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )
    tokens = word_tokens.values.dictionary_encode()
    word_index = encoded_words.indices.to_numpy()
    token_counts = word_tokens.counts[word_index]
    return TokenBatch(
        tokens.dictionary,
        tokens.indices.to_numpy()[
            concat_ranges(
                counts_to_offsets(word_tokens.counts)[word_index], token_counts
            )
        ],
        np.repeat(np.repeat(np.arange(len(texts)), words.counts), token_counts),
        np.repeat(concat_ranges(0, words.counts), token_counts),
    )


def fit_lexicons(examples: DataFrame, max_terms: int, scratch: Store) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds.

    `examples` must have the columns `text`, `toxic` and `fold`.
    """
    schema = ", ".join(
        ["term string", *(f"{col_name} bigint" for col_name in _COUNT_COLUMNS)]
    )
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS]
    term_counts = scratch(
        examples.mapInArrow(_count_terms, schema).groupBy("term").agg(*sum_exprs)
    )
    totals_row = (
        term_counts.filter(~F.col("term").endswith("-")).agg(*sum_exprs).first()
    )
    totals = np.array([total or 0 for total in totals_row]).reshape(2, FOLDS)

    fold_masks = [np.arange(FOLDS) != held_out for held_out in range(FOLDS + 1)]
    class_sizes = [totals[:, folds].sum(axis=1) + 1 for folds in fold_masks]
    log_odds = F.array(*map(_significant_log_odds, fold_masks, class_sizes))
    top_terms = (
        term_counts.withColumn("log_odds", log_odds)
        .filter(F.array_max("log_odds").isNotNull())
        .orderBy(F.array_max("log_odds").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return [
        _build_lexicon(top_terms, i, *split)
        for i, split in enumerate(zip(fold_masks, class_sizes))
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = tokenize(batch["text"])
        stems = tokens.stems().dictionary_encode()
        stem_ids = stems.indices.fill_null(-1).to_numpy()[tokens.index]
        terms = pa.concat_arrays([tokens.distinct, stems.dictionary])
        term_ids = np.concatenate(
            [tokens.index, stem_ids[stem_ids >= 0] + len(tokens.distinct)]
        )
        row_term_keys = np.sort(
            np.concatenate([tokens.row, tokens.row[stem_ids >= 0]]) << 32 | term_ids
        )

        run_starts = find_run_starts(row_term_keys)
        capped_counts = np.minimum(
            np.diff(run_starts, append=len(row_term_keys)), MAX_TERM_COUNT_PER_TEXT
        )
        col_indices = (batch["toxic"].to_numpy() * FOLDS + batch["fold"].to_numpy())[
            row_term_keys[run_starts] >> 32
        ]
        bin_indices = col_indices.astype(np.int64) * len(terms) + (
            row_term_keys[run_starts] & 0xFFFFFFFF
        )
        counts = np.bincount(
            bin_indices, capped_counts, len(_COUNT_COLUMNS) * len(terms)
        ).astype(np.int64)
        yield pa.record_batch(
            [terms, *counts.reshape(len(_COUNT_COLUMNS), len(terms))],
            ["term", *_COUNT_COLUMNS],
        )


def _significant_log_odds(folds: np.ndarray, sizes: np.ndarray) -> Column:
    """Return a term's log-odds over `folds`, or null unless significantly above `MIN_LOG_ODDS`."""
    cols_by_class = np.array(_COUNT_COLUMNS).reshape(2, FOLDS)[:, folds].tolist()
    harmless, toxic = (
        sum(map(F.col, class_cols)) + float(PSEUDO_COUNTS * size / sizes.sum())
        for class_cols, size in zip(cols_by_class, sizes)
    )
    log_odds = F.log(toxic / harmless) - math.log(sizes[1] / sizes[0])
    return F.when(
        log_odds - 2 * F.sqrt(1 / toxic + 1 / harmless) > MIN_LOG_ODDS, log_odds
    )


def _build_lexicon(
    top_terms: pa.Table, split_index: int, folds: np.ndarray, sizes: np.ndarray
) -> Lexicon:
    scored_terms = top_terms.append_column(
        "own", pc.list_element(top_terms["log_odds"], split_index)
    ).drop_null()
    full_words = scored_terms.filter(pc.invert(pc.ends_with(scored_terms["term"], "-")))
    lexicon_counts = np.array(
        [full_words[col_name].to_numpy().sum() for col_name in _COUNT_COLUMNS]
    ).reshape(2, FOLDS)
    harmless_rate, toxic_rate = 1 - lexicon_counts[:, folds].sum(axis=1) / sizes
    background = min(math.log(toxic_rate / harmless_rate), _MAX_BACKGROUND_LOG_ODDS)
    return Lexicon(
        scored_terms["term"].combine_chunks(),
        scored_terms["own"].combine_chunks(),
        background,
    )
