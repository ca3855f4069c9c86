"""Exact Jaccard join of distinct sets through adaptive multi-match prefixes.

After Wang, Li and Feng, "Can We Beat the Prefix Filtering? An Adaptive Framework for Similarity
Join and Search" (2012). With tokens ordered rarest first, two sets that overlap in `o` tokens
share at least `m` of them before the last `o - m` of either. A greater `m` means longer prefixes
to compare but fewer pairs to verify, and each set picks the `m` that it expects to be cheapest.

Sets are rows of `key`, `size` and `tokens`. Pairs are rows of two keys, `a` and `b`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.llm.corpus import semi_join_keys
from pulsefold.operators.groups import join_back
from pulsefold.storage import Store

MAX_MATCHES = 6

# Verifying a pair of sets of this size costs about as much as following up one match in a prefix.
_TOKENS_PER_MATCH = 20


def build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Each `token` of the longest prefix that a set may need, unless no other set has it.

    `frequency` is the number of sets that have it, `remaining` counts it and the set's commoner
    tokens, and `matches` is how many prefix tokens the set asks of a partner.
    """
    tokens = sets.select("key", "size", F.explode("tokens").alias("token"))
    shared = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    in_set = Window.partitionBy("key")
    commonest_first = in_set.orderBy(F.desc("frequency"), F.desc("token"))
    overlap = _ceil_multiply(F.col("size"), threshold)

    def met(matches: int) -> Column:
        partners = F.when(
            F.col("remaining") > overlap - matches, F.col("frequency") - 1
        )
        return F.sum(partners).over(in_set)

    def option(matches: int) -> Column:
        candidates = F.least(met(1), met(matches) / matches)
        cost = met(matches) + candidates * F.col("size") / _TOKENS_PER_MATCH
        return F.when(
            overlap >= matches, F.struct(cost, F.lit(matches).alias("matches"))
        )

    cheapest = F.least(*map(option, range(1, MAX_MATCHES + 1))).matches
    return (
        join_back(tokens, shared, ["token"])
        .withColumn("remaining", F.row_number().over(commonest_first))
        .filter(F.col("remaining") > overlap - MAX_MATCHES)
        .withColumn("matches", F.when(met(1) > 0, cheapest))
        .filter("matches IS NOT NULL")
    )


def find_candidate_pairs(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of sets with enough matches in their `prefixes`, unless they are of the same `group`.

    The larger set of a pair decides how many are enough. A first match must lie in the shortest
    prefixes, so only those are joined, and the longer ones are compared for the pairs that met.
    """
    listed = index.groupBy("key", "size", "matches").agg(
        F.collect_list(F.struct("remaining", "token")).alias("prefix")
    )
    partners = listed.selectExpr("key AS b_key", "size AS b_size", "prefix AS b_prefix")
    last = _min_overlap(threshold) - F.col("matches")
    ours, theirs = (
        F.filter(prefix, lambda entry: entry.remaining > last).token
        for prefix in ("prefix", "b_prefix")
    )
    return (
        _find_first_matches(index, threshold)
        .join(listed, "key")
        .join(partners, "b_key")
        .filter(F.size(F.array_intersect(ours, theirs)) >= F.col("matches"))
        .selectExpr("key AS a", "b_key AS b")
    )


def find_hub_candidate_pairs(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Each set paired with the hub of each of its tokens, which ties up a crowd in linear time."""
    return (
        join_back(index, _select_hubs(index), ["token"])
        .filter(
            (F.col("group") != F.col("b_group")) & _passes_positional_filter(threshold)
        )
        .selectExpr("key AS a", "b_key AS b")
        .distinct()
    )


def verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, scratch: Store
) -> DataFrame:
    """The pairs whose exact Jaccard `similarity` reaches the threshold."""
    pairs = scratch(pairs)

    def side(name: str) -> DataFrame:
        own = sets.selectExpr(
            f"key AS {name}", f"size AS {name}_size", f"tokens AS {name}_tokens"
        )
        return semi_join_keys(own, pairs.select(name))

    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        # As a generator, the intersection is computed once and not again for each use.
        .selectExpr(
            "*",
            "explode(array(size(array_intersect(a_tokens, b_tokens)) + 0L)) AS both",
        )
        .withColumn("either", F.expr("a_size + b_size - both"))
        .filter(
            F.col("both") * threshold.denominator
            >= F.col("either") * threshold.numerator
        )
        .selectExpr("a", "b", "both / either AS similarity")
    )


def _find_first_matches(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Each `key` with the smaller sets, `b_key`, of other groups that its shortest prefix meets.

    Under each token, the sets of its hub's group stand apart and never probe each other. So a crowd
    that is known to belong together costs no pairs. Nor does one whose sets share a little too
    little: a probe is tried on each size and place that occurs under a token, and not on each set.
    """
    shortest = index.filter(
        F.col("remaining") >= _ceil_multiply(F.col("size"), threshold)
    )
    hubs = _select_hubs(shortest).selectExpr("token", "b_group AS hub_group")
    entries = join_back(shortest, hubs, ["token"]).withColumn(
        "apart", F.expr("group = hub_group")
    )
    # A partner is the smaller set, so it needs the overlap of two of its own size at least.
    is_early = F.col("remaining") >= _ceil_multiply(
        F.col("size"), 2 * threshold / (1 + threshold)
    )
    partners = entries.filter(is_early).select(
        "token", "apart", *_alias_partner_columns()
    )
    place = ["token", "apart", "b_size", "b_remaining"]
    return (
        entries.withColumn(
            "apart", F.expr("explode(if(apart, array(false), array(false, true)))")
        )
        .join(partners.select(place).distinct(), ["token", "apart"])
        .filter(
            (F.col("b_size") <= F.col("size")) & _passes_positional_filter(threshold)
        )
        .join(partners, place)
        .filter("group != b_group AND (b_size < size OR b_key < key)")
        .select("key", "b_key")
        .distinct()
    )


def _alias_partner_columns() -> list[Column]:
    return [
        F.col(name).alias(f"b_{name}") for name in ("size", "key", "remaining", "group")
    ]


def _select_hubs(index: DataFrame) -> DataFrame:
    """For each token, the set with the fewest rarer ones, which is likeliest to match the rest."""
    rarer = (F.col("size") - F.col("remaining")).alias("rarer")
    hubs = index.groupBy("token").agg(
        F.min(F.struct(rarer, *_alias_partner_columns())).alias("hub")
    )
    return hubs.select("token", "hub.*")


def _passes_positional_filter(threshold: Fraction) -> Column:
    """Whether enough tokens remain in both sets from a shared one on."""
    return F.least("remaining", "b_remaining") >= _min_overlap(threshold)


def _min_overlap(threshold: Fraction) -> Column:
    return _ceil_multiply(F.col("size") + F.col("b_size"), threshold / (1 + threshold))


def _ceil_multiply(count: Column, share: Fraction) -> Column:
    """`count` times `share`, rounded up in whole-number arithmetic."""
    scaled = count.cast("long") * share.numerator + (share.denominator - 1)
    return F.call_function("div", scaled, F.lit(share.denominator))
