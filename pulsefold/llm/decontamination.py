"""Detect benchmark passages in training documents using winnowing fingerprints.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Identical word windows have the same minimum k-gram hash, so joining on that hash finds
every shared window using only a third of all positions. Matches are then extended to full windows
and verified word by word, so hash collisions affect run time but not correctness.

Benchmark items often share a passage, such as an instruction. Passages are deduplicated before the
search, and their items are looked up once per matching document rather than once per occurrence.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.corpus import (
    MAX_BROADCAST_KEYS,
    exclude_documents,
    having_findings,
    assign_document_keys,
)
from pulsefold.operators.groups import broadcast_if_few
from pulsefold.storage import Store, scratch_tables, store

# A word is a sequence of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_HIT_SPANS_SQL = """zip_with(
    filter(hits, (word, i) -> NOT get(hits, i - 1) <=> word - 1),
    filter(hits, (word, i) -> NOT get(hits, i + 1) <=> word + 1),
    (first, last) -> named_struct('start', first, 'end', last + 1))"""


class _OverlapResult(NamedTuple):
    """Intermediate results of the overlap search.

    Attributes:
        sizes: Every document `key` with its `doc_id` and `n_words`.
        found: Each matching `key` with its matched word positions (`hits`) and `passages`.
        owners: Mapping from each `passage` to every `item_id` that contains it.
    """

    sizes: DataFrame
    found: DataFrame
    owners: DataFrame


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, kgram_size: int = 5
) -> DataFrame:
    """Compute each document's overlap with the benchmark items (`item_id`, `text`).

    Searches for every sequence of `window` consecutive words in an item; shorter items are matched
    in full. Matching ignores ASCII case and punctuation. `kgram_size` affects performance only.

    Returns `doc_id`, `n_words`, `n_hit` (number of words covered by a match), `spans` (zero-based,
    half-open ranges of those words) and the sorted `item_ids`. Null and empty texts have no words
    and never match. Duplicate items count once. Items with a null ID still produce matches but are
    omitted from `item_ids`.
    """
    doc_sizes, matches, passage_items = _search_overlaps(
        assign_document_keys(docs), benchmark, window, kgram_size, store
    )
    matched_items = (
        matches.selectExpr("key", "explode(passages) AS passage")
        .join(passage_items, "passage")
        .groupBy("key")
        .agg(*alias_columns(item_ids="sort_array(collect_set(item_id))"))
    )
    return (
        doc_sizes.join(matches.select("key", "hits").hint("merge"), "key", "left")
        .join(matched_items.hint("merge"), "key", "left")
        .withColumn("hits", F.expr("coalesce(hits, array())"))
        .select(
            "doc_id",
            *alias_columns(
                n_words="bigint(n_words)",
                n_hit="bigint(size(hits))",
                spans=_HIT_SPANS_SQL,
                item_ids="coalesce(item_ids, array())",
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, kgram_size: int = 5
) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_overlap` finds no match."""
    corpus = assign_document_keys(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        contaminated_keys = store(
            _search_overlaps(
                corpus, benchmark, window, kgram_size, scratch
            ).found.select("key")
        )
    return exclude_documents(corpus, contaminated_keys)


def _search_overlaps(
    corpus: DataFrame,
    benchmark: DataFrame,
    window: int,
    kgram_size: int,
    materialize: Store,
) -> _OverlapResult:
    if min(window, kgram_size) < 1:
        raise ValueError("window and gram must be at least 1")
    item_windows = materialize(_build_benchmark_windows(benchmark, window))
    distinct_windows = item_windows.select("length", "words").distinct()
    passages = materialize(
        distinct_windows.withColumn("passage", F.monotonically_increasing_id())
    )
    lengths = {
        window,
        *(row[0] for row in passages.select("length").distinct().collect()),
    }
    benchmark_fingerprints = materialize(
        _winnow(passages, window, kgram_size).select("fingerprint").distinct()
    )

    doc_words = corpus.select("key", "doc_id", _extract_words().alias("words"))
    docs_by_length = doc_words.select(
        "*", F.explode(F.lit(sorted(lengths))).alias("length")
    )
    # Keep each document's first fingerprint even if unmatched, to preserve its word count.
    doc_seeds = materialize(
        _winnow(docs_by_length, window, kgram_size)
        .join(
            broadcast_if_few(
                benchmark_fingerprints.withColumn("hit", F.lit(True)),
                MAX_BROADCAST_KEYS,
            ),
            "fingerprint",
            "left",
        )
        .filter("hit OR start = 0")
        .groupBy("key", "doc_id", "n_words")
        .agg(F.expr("collect_list(struct(start, length)) FILTER (WHERE hit) AS seeds"))
    )
    positions_sql = "flatten(collect_set(sequence(start, start + length - 1)))"
    matches = materialize(
        _extend_seed_matches(
            corpus,
            doc_seeds.filter("size(seeds) > 0").select("key", "seeds"),
            kgram_size,
        )
        .join(passages, ["length", "words"])
        .groupBy("key")
        .agg(
            *alias_columns(
                hits=f"sort_array(array_distinct({positions_sql}))",
                passages="collect_set(passage)",
            )
        )
    )
    passage_items = passages.join(item_windows, ["length", "words"]).select(
        "passage", "item_id"
    )
    return _OverlapResult(doc_seeds.drop("seeds"), matches, passage_items)


def _extract_words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct passages as `item_id`, `words` and `length` (word count)."""
    return (
        benchmark.select("item_id", _extract_words().alias("item"))
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(item) - {window} + 1, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(item, first, {window}) AS words")
        .selectExpr("*", "size(words) AS length")
        .filter("length > 0")
        .distinct()
    )


def _winnow(df: DataFrame, window: int, kgram_size: int) -> DataFrame:
    """Fingerprint sliding windows of `length` words by their minimum k-gram hash.

    Emits a row for the first window and for each `start` where the minimum changes, which happens
    when the minimum k-gram has just left or entered the window.
    """
    hashes_sql = f"transform(words, (word, i) -> xxhash64(slice(words, i + 1, least({kgram_size}, length))))"
    last_offset = f"greatest(length - {kgram_size}, 0)"
    window_hashes = (
        f"get(grams, start + least({i}, {last_offset}))"
        for i in range(max(window - kgram_size, 1) + 1)
    )
    return (
        df.withColumns({"n_words": F.size("words"), "grams": F.expr(hashes_sql)})
        .selectExpr("*", "explode(sequence(0, greatest(n_words - length, 0))) AS start")
        .selectExpr("*", f"least({', '.join(window_hashes)}) AS minimum")
        .filter(
            f"start = 0 OR get(grams, start - 1) <= minimum OR get(grams, start + {last_offset}) = minimum"
        )
        .withColumn("fingerprint", F.xxhash64("length", "minimum"))
    )


def _extend_seed_matches(
    corpus: DataFrame, doc_seeds: DataFrame, kgram_size: int
) -> DataFrame:
    """Return the `words` of every window that could have produced a matching fingerprint."""
    windows_sql = f"""flatten(transform(seeds, seed -> transform(
        sequence(seed.start, seed.start + greatest(seed.length - {kgram_size}, 0)),
        start -> named_struct('start', start, 'length', seed.length))))"""
    return (
        having_findings(corpus, doc_seeds)
        .select(
            "key",
            _extract_words().alias("document"),
            F.expr(windows_sql).alias("windows"),
        )
        .selectExpr("key", "document", "inline_outer(windows)")
        .selectExpr(
            "key", "start", "length", "slice(document, start + 1, length) AS words"
        )
    )
