"""Exact quantiles per group, with bounded memory regardless of group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.operators.groups import (
    GROUP_LIMIT,
    broadcast_if_few,
    by_group_size,
    join_back,
)
from pulsefold.storage import materialize

# Maps each output column to its input column of doubles and a quantile from 0 to 1.
Quantiles = Mapping[str, tuple[str, float]]

_HISTOGRAM_CELLS = 16_384


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Quantiles,
    *,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute `aggregates` and exact `quantiles` per group. Quantile inputs must be finite or null.

    A quantile q of n values is linearly interpolated at zero-based rank q(n-1). Groups of up to
    `group_limit` rows are sorted in an array; larger groups use a histogram search and are never
    collected. `df` is read more than once.
    """
    keys = list(keys)

    def aggregate_small(small_groups: DataFrame) -> DataFrame:
        return _quantiles_by_sorting(small_groups, keys, aggregates, quantiles)

    def aggregate_large(large_groups: DataFrame) -> DataFrame:
        summary = large_groups.groupBy(*keys).agg(*aggregates)
        return summary.join(
            _quantiles_by_histogram_search(large_groups, keys, quantiles), keys, "left"
        )

    return by_group_size(df, keys, aggregate_small, aggregate_large, group_limit)


def _interpolate_sql(lower: str, upper: str, fraction: str) -> str:
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * ({fraction}))"


def _quantiles_by_sorting(
    df: DataFrame, keys: list[str], aggregates: Sequence[Column], quantiles: Quantiles
) -> DataFrame:
    array_exprs, quantile_exprs = {}, {}
    for name, (column, q) in quantiles.items():
        values = f"sorted_{column}"
        rank = f"{q}D * (size({values}) - 1)"
        array_exprs[values] = f"sort_array(collect_list({column}))"
        quantile_exprs[name] = _interpolate_sql(
            f"get({values}, int(floor({rank})))",
            f"get({values}, int(ceil({rank})))",
            f"{rank} % 1",
        )
    summary = df.groupBy(*keys).agg(*aggregates, *alias_columns(**array_exprs))
    return summary.select("*", *alias_columns(**quantile_exprs)).drop(*array_exprs)


def _quantiles_by_histogram_search(
    df: DataFrame, keys: list[str], quantiles: Quantiles
) -> DataFrame:
    """Narrow search ranges to the two values that bracket each quantile, then interpolate."""
    series_keys = [*keys, "measure"]
    columns = sorted({column for column, _ in quantiles.values()})
    value_counts = materialize(
        df.unpivot(keys, columns, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*series_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    specs_sql = ", ".join(
        f"('{name}', '{column}', {q}D)" for name, (column, q) in quantiles.items()
    )
    targets = materialize(
        value_counts.groupBy(*series_keys)
        .agg(*alias_columns(n="sum(n)", low="min(value)", high="max(value)"))
        .selectExpr("*", f"inline(array({specs_sql})) AS (name, described, q)")
        .filter("measure = described")
        .selectExpr(
            *series_keys,
            "name",
            "q * (n - 1) % 1 AS fraction",
            "posexplode(array(floor(q * (n - 1)), ceil(q * (n - 1)))) AS (side, rank)",
            "low",
            "high",
        )
    )
    while not targets.filter("low < high").isEmpty():
        targets = materialize(_narrow_search_ranges(targets, value_counts, series_keys))
    return (
        targets.groupBy(*keys, "name", "fraction")
        .agg(*alias_columns(value=_interpolate_sql("min(low)", "max(low)", "fraction")))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                **{name: f"max(if(name = '{name}', value, NULL))" for name in quantiles}
            )
        )
    )


def _narrow_search_ranges(
    targets: DataFrame, value_counts: DataFrame, series_keys: list[str]
) -> DataFrame:
    """Narrow each target's range (`low` to `high`) to the histogram bin containing its `rank`.

    The maximum value gets its own bin, so a range with two distinct values always shrinks.
    """
    target_keys = [*series_keys, "name", "fraction", "side"]
    bin_sql = f"""if(value = high, {_HISTOGRAM_CELLS + 1},
                  floor((value - low) / (high - low) * {_HISTOGRAM_CELLS})) AS cell"""
    count_below = F.sum("n").over(
        Window.partitionBy(*target_keys).orderBy("cell")
    ) - F.col("n")
    return (
        join_back(value_counts, broadcast_if_few(targets), series_keys)
        .filter("value BETWEEN low AND high")
        .groupBy(*target_keys, "rank", F.expr(bin_sql))
        .agg(*alias_columns(n="sum(n)", low="min(value)", high="max(value)"))
        .withColumn("rank", F.col("rank") - count_below)
        .filter("rank >= 0 AND rank < n")
        .drop("cell", "n")
    )
