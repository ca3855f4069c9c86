"""Per-group operations that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName
from pulsefold.session import get_fixed_partition_count
from pulsefold.storage import materialize

# Maximum rows per group to collect into an array. Larger groups use a separate code path.
GROUP_LIMIT = 100_000

# Maximum row count at which a summary of keys and totals is worth broadcasting.
BROADCAST_LIMIT = 100_000


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Spark applies the limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.select("*", row_number.alias("place")).filter("place = 1").drop("place")


def newest_per_path(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path, breaking ties by the highest file_id."""
    return first_per_group(
        uploads, ["path"], [F.desc("uploaded_at"), F.desc("file_id")]
    )


def join_back(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-group summary in a way that lets Spark split skewed partitions.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle and no
    downstream operator relies on their partitioning. A summary already partitioned by its keys
    would prevent that. Adding a hash of the keys to the join key forces new shuffles for the join.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    left = df.select("*", key_hash)
    right = summary.select("*", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def broadcast_if_few(summary: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Count a materialized summary and add a broadcast hint if it has at most `limit` rows.

    Adaptive execution would only choose a broadcast after shuffling the other side of the join.
    """
    return F.broadcast(summary) if summary.count() <= limit else summary


def by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
    limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Transform groups of up to `limit` rows and larger groups separately, then union the results.

    Both transforms must compute the same result. `transform_small` is the fast path and may hold a
    group in memory; `transform_large` must not, and is only called if a large group exists. `df`
    is read more than once.
    """
    keys = list(keys)
    large_groups = materialize(df.groupBy(*keys).count().filter(f"count > {limit}"))
    if large_groups.isEmpty():
        return transform_small(df)
    large_groups = broadcast_if_few(large_groups)
    small_results = transform_small(df.join(large_groups, keys, "left_anti"))
    return small_results.unionByName(
        transform_large(df.join(large_groups, keys, "left_semi"))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small rows that trigger heavy reads, which Spark would otherwise co-locate."""
    return df.repartition(get_fixed_partition_count(df.sparkSession), *keys)
