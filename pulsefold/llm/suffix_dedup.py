"""Remove long duplicate substrings, found by interval expansion on Burrows-Wheeler transforms.

The transform of a whole corpus does not fit on one machine, so the corpus is sharded such that
equal substrings are co-located. Each window of the minimum length has an anchor (a minimizer): the
minimum hash of its shorter substrings. Consecutive windows with the same anchor form a piece, and
pieces are sharded by anchor.

The first pass compares only anchors and digests. A piece with a unique anchor has no duplicates,
and a piece with an exact copy is duplicated in full. Bytes are shuffled only when different pieces
share an anchor, and then once per distinct piece. If a hot anchor has too many distinct pieces for
one shard, their windows are distributed across the cluster and compared by hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.batches import (
    slice_binary,
    counts_to_offsets,
    interval_coverage_mask,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    sliding_reduce,
    split_batches,
    hash_windows,
    window_starts,
)
from pulsefold.llm.burrows_wheeler import flag_repeated_substrings
from pulsefold.llm.corpus import having_findings, assign_document_keys, with_findings
from pulsefold.llm.repeats import Fingerprints, find_repeated_fingerprints
from pulsefold.llm.spans import (
    SPANS_TYPE,
    explode_positions,
    merge_spans,
    sum_span_lengths,
)
from pulsefold.operators.groups import join_back
from pulsefold.storage import Store, scratch_tables, store

# Small enough that a shard's arrays stay in the CPU cache.
SHARD_BYTES = 1 << 17

# Maximum number of distinct pieces per anchor that go into a shard.
HOT_ANCHOR_THRESHOLD = 1000

# Periodic text can keep the same anchor indefinitely, so cap the number of windows per piece.
_WINDOWS_PER_PIECE = 1024

_PIECES_SCHEMA = (
    "anchor bigint, digest bigint, key bigint, start int, size int, periodic boolean"
)
_REPEATS_SCHEMA = f"variant bigint, spans {SPANS_TYPE}"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, hot_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a window of `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including those that overlap or fall within one document. Windows
    never cross document boundaries and are matched against the original input. `hot_threshold`
    affects performance but not the result.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans`, the `kept` bytes, and those bytes
    decoded as `text`, with U+FFFD for any split character. Null and empty texts have zero bytes.
    Duplicate rows lose all their bytes, unless they are shorter than `min_bytes`.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = assign_document_keys(docs)
    texts = corpus.select("key", "text")
    with scratch_tables(docs.sparkSession) as scratch:
        pieces = _find_candidate_pieces(texts, min_bytes, scratch)
        contested_pieces = pieces.filter("contested")
        partial_matches = contested_pieces.join(
            _find_repeated_spans(
                contested_pieces, texts, min_bytes, hot_threshold, scratch
            ),
            ["anchor", "digest"],
        ).selectExpr("key", "start AS origin", "inline(spans)")
        full_matches = pieces.filter("NOT contested").selectExpr(
            "key", "start", "0", "size"
        )
        removals = store(
            partial_matches.union(full_matches)
            .groupBy("key")
            .agg(
                *alias_columns(
                    starts="collect_list(origin + start)",
                    ends="collect_list(origin + end)",
                )
            )
        )
    annotated_docs = with_findings(corpus, removals)
    return annotated_docs.mapInArrow(_remove_byte_spans, _RESULT_SCHEMA).selectExpr(
        "*", "make_valid_utf8(string(kept)) AS text"
    )


def _find_candidate_pieces(
    texts: DataFrame, min_bytes: int, store_result: Store
) -> DataFrame:
    """Return pieces that may contain duplicates. An anchor's pieces are equal unless `contested`."""
    with scratch_tables(texts.sparkSession) as scratch:
        pieces = scratch(
            texts.mapInArrow(
                partial(_split_into_pieces, width=min_bytes), _PIECES_SCHEMA
            )
        )
        anchor_stats = pieces.groupBy("anchor").agg(
            *alias_columns(
                pieces="count(*)",
                contested="min(digest) < max(digest) OR bool_or(periodic)",
            )
        )
        candidate_anchors = anchor_stats.filter("pieces > 1 OR contested").drop(
            "pieces"
        )
        return store_result(
            join_back(pieces.drop("periodic"), candidate_anchors, ["anchor"])
        )


def _find_repeated_spans(
    pieces: DataFrame, texts: DataFrame, width: int, hot_threshold: int, scratch: Store
) -> DataFrame:
    """Return the repeated `spans` of each distinct piece, keyed by `anchor` and `digest`."""
    distinct_pieces = pieces.groupBy("anchor", "digest").agg(
        *alias_columns(copies="count(*)", place="min(struct(key, start, size))")
    )
    variants = scratch(
        distinct_pieces.selectExpr(
            "monotonically_increasing_id() AS variant",
            "anchor",
            "digest",
            "copies",
            "place.*",
        )
    )
    hot_flags = variants.groupBy("anchor").agg(
        (F.count("*") > hot_threshold).alias("crowded")
    )
    flagged_variants = scratch(
        join_back(variants.drop("digest", "copies"), hot_flags, ["anchor"])
    )
    bytes_by_hot_flag = dict(flagged_variants.groupBy("crowded").sum("size").collect())

    shard_id = F.pmod(
        F.xxhash64("anchor"), F.lit(bytes_by_hot_flag.get(False, 0) // SHARD_BYTES + 1)
    )
    repeats = (
        _with_piece_bytes(flagged_variants.filter("NOT crowded"), texts, scratch)
        .select("variant", "text", shard_id.alias("shard"))
        .groupBy("shard")
        .applyInArrow(lambda shard: _search_shard(shard, width), _REPEATS_SCHEMA)
    )
    if True in bytes_by_hot_flag:
        hot_pieces = _with_piece_bytes(
            flagged_variants.filter("crowded"), texts, scratch
        )
        positions = find_repeated_fingerprints(
            hot_pieces,
            partial(_build_substring_fingerprints, width=width),
            bytes_by_hot_flag[True],
            np.uint64,
        )
        repeats = repeats.union(
            positions.mapInArrow(
                partial(_positions_to_spans, width=width), _REPEATS_SCHEMA
            )
        )
    full_span_expr = "array(named_struct('start', 0, 'end', size))"
    repeats = repeats.union(
        variants.filter("copies > 1").selectExpr("variant", full_span_expr)
    )
    return repeats.join(variants.select("variant", "anchor", "digest"), "variant")


def _with_piece_bytes(
    variants: DataFrame, texts: DataFrame, scratch: Store
) -> DataFrame:
    """Return `variant`, `anchor` and the piece's bytes as `text`, fetching each document once."""
    slices_by_doc = scratch(
        variants.groupBy("key").agg(
            F.collect_list(F.struct("variant", "anchor", "start", "size")).alias("cuts")
        )
    )
    pieces = """transform(cuts, cut -> struct(
        cut.variant, cut.anchor, substr(bytes, cut.start + 1, cut.size) AS text))"""
    return having_findings(texts, slices_by_doc).selectExpr(
        f"inline(transform(array(binary(text)), bytes -> {pieces})[0])"
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield bounded text chunks with their `origin` offset, so each window is in exactly one."""
    for batch in split_batches(batches):
        data, lengths = flatten_bytes(batch["text"])
        counts = lengths // SHARD_BYTES + 1
        rows = np.repeat(np.arange(len(batch)), counts)
        origins = concat_ranges(0, counts) * SHARD_BYTES
        starts = counts_to_offsets(lengths)[rows] + origins
        ends = starts + np.minimum(lengths[rows] - origins, SHARD_BYTES + width - 1)
        chunks = pa.array(
            [data[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()
        )
        yield pa.record_batch(
            {"key": batch["key"].take(rows), "origin": origins, "text": chunks}
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = (width + 1) // 2
    for batch in split_batches(_chunk_texts(batches, width), SHARD_BYTES):
        data, lengths = flatten_bytes(batch["text"])
        starts, counts = window_starts(lengths, width)
        rows = np.repeat(np.arange(len(batch), dtype=np.uint64), counts)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
        hashes = hash_windows(data, ngram_size)
        low_mask = np.uint64(0xFFFFFFFF)
        packed = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = (
            sliding_reduce(packed, width - ngram_size + 1, np.minimum)[starts]
            & low_mask
        )
        anchors = hashes[anchor_positions]

        run_starts = np.union1d(find_run_starts(anchors), find_run_starts(rows))
        piece_counts = -(-np.diff(run_starts, append=len(starts)) // _WINDOWS_PER_PIECE)
        first = (
            np.repeat(run_starts, piece_counts)
            + concat_ranges(0, piece_counts) * _WINDOWS_PER_PIECE
        )
        last = first + np.diff(first, append=len(starts)) - 1
        piece_starts, piece_ends = starts[first], starts[last] + width
        shifts = batch["origin"].to_numpy() - counts_to_offsets(lengths)[:-1]
        content = data.tobytes()
        digests = (
            xxhash.xxh3_64_intdigest(content[i:j])
            for i, j in zip(piece_starts.tolist(), piece_ends.tolist())
        )
        yield pa.record_batch(
            {
                "anchor": anchors[first].view(np.int64),
                "digest": np.fromiter(digests, np.uint64, len(first)).view(np.int64),
                "key": batch["key"].take(rows[first]),
                "start": (piece_starts + shifts[rows[first]]).astype(np.int32),
                "size": (piece_ends - piece_starts).astype(np.int32),
                "periodic": anchor_positions[first] != anchor_positions[last],
            }
        )


def _search_shard(shard: pa.Table, width: int) -> pa.Table:
    data, lengths = flatten_bytes(shard["text"])
    starts, counts = window_starts(lengths, width)
    is_repeated = flag_repeated_substrings(data, starts, width)
    rows = np.repeat(np.arange(len(shard)), counts)[is_repeated]
    offsets = concat_ranges(0, counts)[is_repeated]
    spans = merge_spans(rows, offsets, offsets + width, len(shard))
    return pa.table({"variant": shard["variant"], "spans": spans}).take(np.unique(rows))


def _build_substring_fingerprints(batch: pa.RecordBatch, width: int) -> Fingerprints:
    data, lengths = flatten_bytes(batch["text"])
    starts, counts = window_starts(lengths, width)
    hashes = (hash_windows(data, width, family)[starts] for family in (0, 1))
    return Fingerprints(
        np.repeat(batch["variant"].to_numpy(), counts),
        concat_ranges(0, counts),
        *hashes,
    )


def _positions_to_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts = explode_positions(batch["positions"])
        spans = merge_spans(rows, starts, starts + width, len(batch))
        yield pa.record_batch({"variant": batch["key"], "spans": spans})


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, lengths = flatten_bytes(batch["text"])
        (rows, starts), (_, ends) = (
            explode_positions(batch[column]) for column in ("starts", "ends")
        )
        offsets = counts_to_offsets(lengths)
        is_removed = interval_coverage_mask(
            offsets[rows] + starts, offsets[rows] + ends, len(data)
        )
        spans = merge_spans(rows, starts, ends, len(batch))
        n_removed = sum_span_lengths(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": lengths,
                "n_removed": n_removed,
                "spans": spans,
                "kept": slice_binary(
                    data[~is_removed], counts_to_offsets(lengths - n_removed)
                ),
            }
        )
