"""Remove duplicate passages using fingerprints of fixed-size word blocks.

Based on Bentley and McIlroy, "Data Compression Using Long Common Strings" (1999). Texts are split
into blocks of half the minimum passage length, so every qualifying passage contains a full block.
The blocks are indexed, and a sliding window of the same length probes the index at every word.

Hits are then extended in both directions. This is done in bulk rather than pairwise, so the cost is
linear in the number of documents that share a passage: each hit emits every full-length window
that contains it, and windows found at more than one location are duplicates. Overlapping
duplicates are merged into maximal spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    counts_to_offsets,
    interval_coverage_mask,
    build_list_array,
    concat_ranges,
    split_batches,
    split_words,
    hash_windows,
    window_starts,
)
from pulsefold.llm.corpus import (
    having_findings,
    assign_document_keys,
    count_text_bytes,
    with_findings,
)
from pulsefold.llm.repeats import (
    BYTES_PER_WORD,
    Fingerprints,
    find_repeated_fingerprints,
)
from pulsefold.llm.spans import (
    SPANS_TYPE,
    explode_positions,
    merge_spans,
    sum_span_lengths,
)
from pulsefold.storage import scratch_tables, store

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and are not normalized. All occurrences are removed,
    including those that overlap or are in the same document. Passages are compared by hash and
    never cross document boundaries. Matching runs against the input, not the text left afterwards.

    Returns `doc_id`, `n_words`, `n_removed`, the removed word `spans`, and `text` with the
    remaining words joined by spaces. Null and empty texts have no words. Duplicate rows have all
    their words removed, unless they are shorter than `min_words`.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    block = (min_words + 1) // 2
    corpus = assign_document_keys(docs)
    texts = corpus.select("key", "text")
    with scratch_tables(docs.sparkSession) as scratch:
        fingerprint_blocks = partial(_build_block_fingerprints, block=block)
        estimated_words = count_text_bytes(texts) // BYTES_PER_WORD
        hits = scratch(
            find_repeated_fingerprints(
                texts, fingerprint_blocks, estimated_words, np.uint32
            )
        )

        extend_hits = partial(
            _build_extended_fingerprints, block=block, width=min_words
        )
        n_hits = hits.agg(F.sum(F.size("positions"))).first()[0] or 0
        estimated_windows = min(estimated_words, n_hits * (min_words - block + 1))
        hit_texts = having_findings(texts, hits)
        duplicates = store(
            find_repeated_fingerprints(
                hit_texts, extend_hits, estimated_windows, np.uint64
            )
        )
    return with_findings(corpus, duplicates).mapInArrow(
        partial(_remove_word_spans, width=min_words), _RESULT_SCHEMA
    )


def _build_block_fingerprints(batch: pa.RecordBatch, block: int) -> Fingerprints:
    """Fingerprint every window of `block` words, indexing those aligned to a block boundary."""
    words = split_words(batch["text"])
    starts, counts = window_starts(words.counts, block)
    hashes = hash_windows(words.hashes(), block)[starts]
    positions = concat_ranges(0, counts)
    keys = np.repeat(batch["key"].to_numpy(), counts)
    return Fingerprints(
        keys, positions, hashes, tag=hashes, indexed=positions % block == 0
    )


def _build_extended_fingerprints(
    batch: pa.RecordBatch, block: int, width: int
) -> Fingerprints:
    """Fingerprint every window of `width` words that contains one of the hits in `positions`."""
    words = split_words(batch["text"])
    rows, hits = explode_positions(batch["positions"])
    hits = hits + counts_to_offsets(words.counts)[rows]
    start_mask = interval_coverage_mask(
        np.maximum(hits - (width - block), 0), hits + 1, len(words.values)
    )
    starts, counts = window_starts(words.counts, width)
    has_hit = start_mask[starts]
    word_hashes = words.hashes()
    hashes = (
        hash_windows(word_hashes, width, family)[starts[has_hit]] for family in (0, 1)
    )
    keys = np.repeat(batch["key"].to_numpy(), counts)
    return Fingerprints(keys[has_hit], concat_ranges(0, counts)[has_hit], *hashes)


def _remove_word_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"].cast(pa.string()))
        offsets = counts_to_offsets(words.counts)
        rows, starts = explode_positions(batch["positions"])
        is_removed = interval_coverage_mask(
            offsets[rows] + starts, offsets[rows] + starts + width, offsets[-1]
        )
        spans = merge_spans(rows, starts, starts + width, len(batch))
        n_removed = sum_span_lengths(spans)
        remaining_words = build_list_array(
            words.values.filter(~is_removed), words.counts - n_removed
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": spans,
                "text": pc.binary_join(remaining_words, " "),
            }
        )
