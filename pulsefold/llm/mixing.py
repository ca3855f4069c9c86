"""Mix sources to target weights using systematic sampling.

Based on Madow, "On the Theory of Systematic Sampling, II" (1949). Within a source, a cumulative sum
assigns each document an interval whose length is its expected copy count, and all intervals are
shifted by one random offset. A document is sampled once per integer in its interval, so its copy
count is the expected value rounded up or down. Because documents are sorted by size, a source's
sampled word count differs from its target by less than the size of its longest document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.llm.corpus import MAX_BROADCAST_KEYS, assign_document_keys
from pulsefold.operators.groups import broadcast_if_few
from pulsefold.operators.ordered import with_exclusive_prefix_sum
from pulsefold.storage import store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sum expected copy counts as decimals so that results do not depend on partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = store(docs.select("source").distinct())
    ranked = with_exclusive_prefix_sum(
        sources, [], [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    pattern_index = (F.col("rank") % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def build_mixing_plan(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Compute each document's copy count, given `weights` with columns `source` and `weight`.

    The word budget, `share` times the corpus word count, is allocated to sources by weight. Each
    target is capped at `max_copies` times the source's word count, and the excess is redistributed
    by weight. Each source tries `draws` random offsets and uses the one that comes closest to its
    target. This only matters for small sources; `draws=1` preserves exact inclusion probabilities.
    The result is deterministic for a given `seed`.

    Returns `doc_id`, the word counts `size`, `source_size`, `target` and `taken`, plus `source` and
    `copies`. Null is treated as a regular source. A source is not sampled if it has no words or its
    weight is missing, NaN or negative. If it has several weights, the maximum is used. Null and
    empty texts have size 0 and are sampled at their source's rate.
    """
    return _build_plan(assign_document_keys(docs), weights, **options).drop("key")


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, each repeated by its copy count from `build_mixing_plan`."""
    corpus = assign_document_keys(docs)
    copy_counts = store(
        _build_plan(corpus, weights, **options)
        .filter("copies > 0")
        .select("key", "copies")
    )
    return (
        corpus.join(broadcast_if_few(copy_counts, MAX_BROADCAST_KEYS), "key")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def _build_plan(
    corpus: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    draws: int = 16,
    seed: int = 0,
) -> DataFrame:
    if not 0 <= share < math.inf:
        raise ValueError("share must be finite and not negative")
    if min(max_copies, draws) < 1:
        raise ValueError("max_copies and draws must be at least 1")
    # Wrap the source in a struct to get a null-safe join and grouping key.
    doc_sizes = store(
        corpus.select(
            "key",
            "doc_id",
            F.struct("row.source").alias("stratum"),
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    targets = store(_compute_source_targets(doc_sizes, weights, share, max_copies))
    intervals = store(
        with_exclusive_prefix_sum(
            doc_sizes.join(broadcast_if_few(targets), "stratum"),
            ["stratum"],
            ["size", F.xxhash64("doc_id", F.lit(seed)), "key"],
            F.col("expected"),
            "before",
        )
    )
    best_draws = store(
        intervals.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        .groupBy("stratum", "target", "draw")
        .agg(F.sum(_sample_copy_count(seed) * F.col("size")).alias("taken"))
        .groupBy("stratum")
        .agg(F.expr("min_by(draw, struct(abs(taken - target), draw)) AS draw"))
    )
    return intervals.join(broadcast_if_few(best_draws), "stratum").select(
        "key",
        "doc_id",
        "size",
        "source_size",
        "target",
        *alias_columns(
            taken=_sample_copy_count(seed) * F.col("size"),
            source="stratum.source",
            copies=_sample_copy_count(seed),
        ),
    )


def _sample_copy_count(seed: int) -> Column:
    """Count the integers in a document's interval, shifted by its source's offset for `draw`."""
    offset = F.pmod(F.xxhash64("stratum", "draw", F.lit(seed)), F.lit(10**9)) / 10**9
    start = F.col("before").cast("decimal(30, 12)") + offset.cast(_DECIMAL_TYPE)
    return (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `source_size`, `target` and `expected` copies per document."""
    source_weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        *alias_columns(weight="max(nanvl(double(weight), 0))")
    )
    sources = store(
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stratum", "left")
        .withColumn("weight", F.expr("greatest(weight, 0)"))
    )
    word_cap = F.col("source_size") * max_copies
    # Water-filling: each iteration redistributes the words that capped sources cannot supply.
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    target = F.least(F.col("weight") * words_per_weight, word_cap.cast("double"))
    expected_copies = F.coalesce(F.try_divide(target, "source_size"), F.lit(0)).cast(
        _DECIMAL_TYPE
    )
    return sources.select(
        "stratum",
        "source_size",
        *alias_columns(target=target, expected=expected_copies),
    )
