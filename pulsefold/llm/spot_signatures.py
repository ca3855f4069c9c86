"""Fingerprint documents with spot signatures and find near duplicates.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008). Stop words are frequent in prose but rare in boilerplate such as
menus and banners. A signature is a stop word plus a short chain of the content words after it.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName, as_column, bind_once
from pulsefold.llm.corpus import assign_document_keys
from pulsefold.operators.groups import first_per_group, join_back
from pulsefold.storage import store

# Articles, forms of "to be" and other function words of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be been by for from had has have in is it of on that the this to was were
    with
    auf das dem den der des die ein eine für im ist mit nicht sich sind und von war zu
    au avec dans de du est et la le les pas par pour que qui sont sur un une
    al con del el en es las lo los no para por se son su una y
""".split()

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


class SignatureMatches(NamedTuple):
    """Equivalence classes of documents with identical fingerprints, and pairs of similar classes.

    `members` maps each `doc_id` to its `class_id`, the smallest ID with the same fingerprint.
    `pairs` has `class_a`, `class_b` and their Jaccard similarity, `likeness`.
    """

    members: DataFrame
    pairs: DataFrame


def compute_spot_signatures(
    text: ColumnOrName,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return a text's distinct spot signatures as a sorted array of 64-bit hashes.

    Each of the lowercase `anchors` is hashed with up to `chain` following content words, spaced
    `distance` apart. Case and punctuation are ignored. If the text has no anchors, every word
    starts a chain; if it has no words, its hash is the only signature. Null and empty texts have
    no signatures.
    """
    text = F.coalesce(as_column(text), F.lit(""))

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        chain_words = (
            F.get(content_words, start + step * distance - 1)
            for step in range(1, chain + 1)
        )
        return F.xxhash64(anchor, *chain_words)

    def build_signatures(words: Column, content_words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, i: F.when(word.isin(*anchors), i).otherwise(-1)
        )
        # The n-th anchor, at position i, has i - n content words before it.
        anchor_signatures = F.transform(
            F.array_remove(anchor_positions, -1),
            lambda i, n: hash_chain(F.get(words, i), content_words, i - n),
        )
        fallback_signatures = F.transform(
            words, lambda word, i: hash_chain(word, words, i + 1)
        )
        return (
            F.when(F.size(content_words) < F.size(words), anchor_signatures)
            .when((F.size(words) > 0) | (text == ""), fallback_signatures)
            .otherwise(F.array(F.xxhash64(text)))
        )

    signatures = bind_once(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0),
        lambda words: bind_once(
            F.filter(words, lambda word: ~word.isin(*anchors)),
            lambda content_words: build_signatures(words, content_words),
        ),
    )
    return F.sort_array(F.array_distinct(signatures))


def signatures_to_hex(signatures: ColumnOrName) -> Column:
    """Encode a set of signatures as one string, with 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda sig: F.lpad(F.hex(sig), 16, "0")), ""
    )


def likeness(left: ColumnOrName, right: ColumnOrName, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Short-circuits to 0 if the set sizes alone rule out reaching `threshold`.
    """
    sizes = F.size(left), F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < threshold, 0.0)
        .otherwise(
            bind_once(
                intersection_size,
                lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
            )
        )
    )


def find_matching_documents(
    docs: DataFrame, threshold: float = 0.8, **options
) -> SignatureMatches:
    """Find all documents whose spot signatures have a Jaccard similarity of at least `threshold`.

    Documents with identical fingerprints, such as duplicate rows or all null and empty texts, form
    one class. Classes are partitioned by set size so that matches fall in the same or an adjacent
    partition. Prefix filtering indexes only a set's k + 1 rarest signatures, where k is the most
    that a matching set could lack.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    signatures = compute_spot_signatures("text", **options).alias("signatures")
    fingerprints = store(assign_document_keys(docs).select("key", "doc_id", signatures))
    classes = store(first_per_group(fingerprints, ["signatures"], ["key"]))
    members = fingerprints.join(
        classes.selectExpr("signatures", "doc_id AS class_id"), "signatures"
    )

    def select_side(side: str) -> DataFrame:
        return classes.toDF(f"key_{side}", f"class_{side}", f"signatures_{side}")

    pairs = (
        _find_candidate_pairs(classes, threshold)
        .join(select_side("a"), "key_a")
        .join(select_side("b"), "key_b")
        .withColumn("likeness", likeness("signatures_a", "signatures_b", threshold))
        .filter(F.col("likeness") >= threshold)
    )
    return SignatureMatches(
        members.select("doc_id", "class_id"),
        pairs.select("class_a", "class_b", "likeness"),
    )


def _find_candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs `key_a` < `key_b` in the same or adjacent partitions whose prefixes overlap."""
    min_ratio = threshold * (
        1 - 1e-9
    )  # Relax slightly so rounding can only widen a bound
    entries = classes.selectExpr(
        "key", "size(signatures) AS size", "explode(signatures) AS spot"
    )
    frequency_window = Window.partitionBy("key").orderBy("count", "spot")
    index = store(
        join_back(entries, entries.groupBy("spot").count(), ["spot"])
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(f"count > 1 AND rank <= size - ceil(size * {min_ratio}D) + 1")
        .selectExpr("*", f"floor(ln(size) / {-math.log(min_ratio)}D) AS partition")
    )
    probes = index.selectExpr(
        "key AS longer_key",
        "size AS longer",
        "spot",
        "explode(array(partition, partition - 1)) AS partition",
    )
    # The smaller set of a pair can have fewer unmatched signatures, so a shorter prefix suffices.
    return (
        index.filter(
            f"rank <= size - ceil(size * {2 * min_ratio / (1 + min_ratio)}D) + 1"
        )
        .join(probes, ["spot", "partition"])
        .filter("size < longer OR size = longer AND key < longer_key")
        .filter(F.col("size") >= F.col("longer") * min_ratio)
        .selectExpr(
            "least(key, longer_key) AS key_a", "greatest(key, longer_key) AS key_b"
        )
        .distinct()
    )
