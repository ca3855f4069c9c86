"""Find and cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Most documents have too many unique shingles to match any other, so a cheap count prunes them first.
The remaining shingle sets are deduplicated and passed to the adaptive prefix join in
`prefix_filter`. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.batches import (
    counts_to_offsets,
    build_list_array,
    split_batches,
    split_words,
    hash_windows,
)
from pulsefold.llm.corpus import (
    MAX_BROADCAST_KEYS,
    exclude_documents,
    semi_join_keys,
    assign_document_keys,
    count_text_bytes,
)
from pulsefold.llm.prefix_filter import (
    find_candidate_pairs,
    find_hub_candidate_pairs,
    build_prefix_index,
    verify_pairs,
)
from pulsefold.llm.repeats import (
    BYTES_PER_WORD,
    Fingerprints,
    find_repeated_fingerprints,
)
from pulsefold.operators.components import connected_components
from pulsefold.operators.groups import broadcast_if_few, join_back
from pulsefold.storage import Store, scratch_tables, store

# Sets sharing a prefix token with more than this many others are first matched to that token's hub.
HOT_TOKEN_THRESHOLD = 8

_SETS_SCHEMA = (
    "key bigint, doc_id bigint, size bigint, digest binary, tokens array<bigint>"
)


class JaccardLinks(NamedTuple):
    """Classes of documents with identical shingle sets, and the similarity links between them.

    Attributes:
        members: Each `doc_id` with its `class_id`, the smallest ID with the same shingle set.
        pairs: `class_a`, `class_b` and `similarity` for each pair of linked classes.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    hot_token_threshold: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Each document is represented
    by its distinct sequences of `shingle` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least `threshold`, which includes
    duplicate rows. Null, empty and blank texts are never linked. `hot_token_threshold` affects
    performance only.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest ID in the component).
    """
    clusters = _cluster_documents(
        assign_document_keys(docs),
        shingle,
        _to_fraction(threshold),
        hot_token_threshold,
    )
    roots = clusters.filter("key = root").selectExpr("root", "doc_id AS component_id")
    return clusters.join(roots, "root").selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` group, choosing the smallest `doc_id`."""
    corpus = assign_document_keys(docs)
    clusters = _cluster_documents(
        corpus, shingle, _to_fraction(threshold), HOT_TOKEN_THRESHOLD
    )
    return exclude_documents(corpus, clusters.filter("key != root"))


def find_jaccard_links(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> JaccardLinks:
    """Return all similarity links underlying `find_near_duplicate_groups`.

    A group of n distinct near-duplicates can produce O(n^2) links.
    """
    min_similarity = _to_fraction(threshold)
    with scratch_tables(docs.sparkSession) as scratch:
        members, shingle_sets = _group_identical_sets(
            assign_document_keys(docs), shingle, min_similarity, scratch
        )
        prefix_index = scratch(
            build_prefix_index(shingle_sets, min_similarity)
        ).withColumn("group", F.col("key"))
        links = verify_pairs(
            find_candidate_pairs(prefix_index, min_similarity),
            shingle_sets,
            min_similarity,
            scratch,
        )

        def select_class_ids(key_alias: str, id_alias: str) -> DataFrame:
            return members.filter("key = class").selectExpr(
                f"key AS {key_alias}", f"doc_id AS {id_alias}"
            )

        pairs = (
            links.selectExpr(
                "least(a, b) AS low", "greatest(a, b) AS high", "similarity"
            )
            .join(select_class_ids("low", "class_a"), "low")
            .join(select_class_ids("high", "class_b"), "high")
        )
        return JaccardLinks(
            store(
                members.join(select_class_ids("class", "class_id"), "class").select(
                    "doc_id", "class_id"
                )
            ),
            store(pairs.select("class_a", "class_b", "similarity")),
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _cluster_documents(
    corpus: DataFrame, shingle: int, threshold: Fraction, hot_token_threshold: int
) -> DataFrame:
    """Return each document's `key`, `doc_id`, `size` and `root` (smallest key in its cluster)."""
    with scratch_tables(corpus.sparkSession) as scratch:
        members, shingle_sets = _group_identical_sets(
            corpus, shingle, threshold, scratch
        )
        prefix_index = scratch(build_prefix_index(shingle_sets, threshold))

        hot_entries = prefix_index.filter(
            F.col("frequency") > hot_token_threshold
        ).withColumn("group", F.col("key"))
        hub_links = scratch(
            verify_pairs(
                find_hub_candidate_pairs(hot_entries, threshold),
                shingle_sets,
                threshold,
                scratch,
            )
        )
        hub_components = connected_components(hub_links)

        grouped_index = scratch(
            _with_component_root(prefix_index, "key", hub_components).withColumnRenamed(
                "root", "group"
            )
        )
        links = scratch(
            verify_pairs(
                find_candidate_pairs(grouped_index, threshold),
                shingle_sets,
                threshold,
                scratch,
            )
        )
        components = connected_components(links.select("a", "b").union(hub_components))
        return store(_with_component_root(members, "class", components).drop("class"))


def _with_component_root(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("root", F.coalesce("root", node_col))


def _group_identical_sets(
    corpus: DataFrame, shingle: int, threshold: Fraction, scratch: Store
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their `class` keys, and the shingle sets of candidate classes."""
    if shingle < 1:
        raise ValueError("shingle must be at least 1")
    texts = corpus.select("key", "text")
    fingerprint_fn = partial(_build_shingle_fingerprints, width=shingle)
    repeated = find_repeated_fingerprints(
        texts, fingerprint_fn, count_text_bytes(texts) // BYTES_PER_WORD, np.uint32
    )
    count_cols = alias_columns(
        shared="bigint(size(positions))", size="bigint(positions[0])"
    )
    shared_counts = scratch(
        repeated.select("key", *count_cols)
        .filter(
            F.col("shared") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select("key", "shared")
    )
    documents = scratch(
        corpus.select("key", "doc_id", "text")
        .join(broadcast_if_few(shared_counts, MAX_BROADCAST_KEYS), "key", "left")
        .mapInArrow(
            partial(_build_candidate_sets, width=shingle, threshold=threshold),
            _SETS_SCHEMA,
        )
    )
    candidates = documents.filter("digest IS NOT NULL")
    classes = scratch(candidates.groupBy("digest").agg(F.min("key").alias("class")))
    singletons = documents.filter("digest IS NULL").withColumn("class", F.col("key"))
    members = join_back(candidates, classes, ["digest"]).unionByName(singletons)
    shingle_sets = semi_join_keys(
        candidates, classes.selectExpr("class AS key")
    ).select("key", "size", "tokens")
    return members.select("key", "doc_id", "size", "class"), scratch(shingle_sets)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(word_hashes, width)

    def build_shingle_set(start: int, count: int) -> np.ndarray:
        if count < width:
            return hash_windows(word_hashes[start : start + count], count, family=1)
        sorted_hashes = np.sort(shingle_hashes[start : start + count - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(
        map(
            build_shingle_set,
            counts_to_offsets(words.counts).tolist(),
            words.counts.tolist(),
        )
    )


def _build_shingle_fingerprints(batch: pa.RecordBatch, width: int) -> Fingerprints:
    """Fingerprint each text's distinct shingles, storing the set size in the position field."""
    shingle_sets = _build_shingle_sets(batch["text"], width)
    hashes = np.concatenate(shingle_sets)
    sizes = list(map(len, shingle_sets))
    keys = np.repeat(batch["key"].to_numpy(), sizes)
    return Fingerprints(keys, np.repeat(sizes, sizes), hashes, tag=hashes)


def _build_candidate_sets(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each document's `size`, plus `tokens` and `digest` if enough shingles are `shared`."""
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        sizes = np.array(list(map(len, shingle_sets)))
        is_candidate = batch["shared"].is_valid().to_numpy(zero_copy_only=False)
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        tokens = np.concatenate(shingle_sets)[np.repeat(is_candidate, sizes)].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary(), mask=~is_candidate),
                "tokens": build_list_array(tokens, sizes * is_candidate),
            }
        )
