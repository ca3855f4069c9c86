"""Window functions over series of any length.

A window partitioned by recording would sort a whole recording in one task. These operators split
a series into time blocks and process them in parallel, with the same results as a single window
over the whole series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName, alias_columns
from pulsefold.storage import store


def with_row_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block_width: int | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add window `columns` that read at most `reach` preceding or following rows, across any gap.

    Blocks are `block_width` wide along the first `order_by` column. If that column is heavily
    skewed, omit the width to get equal-sized blocks, at the cost of storing the rows once.
    `order_by` must have no ties.

    Most rows are computed within their own block. Only the few rows at block boundaries, and the
    neighbours they depend on, go through a window over the whole series.
    """
    if block_width is None:
        df = _partition_by_range(df, keys, order_by)
        block = F.col("key_range.number")
    else:
        block = F.floor(F.col(order_by[0]) / block_width)
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    series_window = Window.partitionBy(*keys).orderBy(*order_by)

    def is_near_boundary(offset: int) -> Column:
        preceding = F.lag(order_by[0], offset)
        following = F.lead(order_by[0], offset)
        return (
            preceding.over(block_window).isNull()
            | following.over(block_window).isNull()
        )

    block_cols = columns(block_window)
    flagged = df.select(
        "*",
        *alias_columns(
            **block_cols,
            at_end=is_near_boundary(reach),
            near_end=is_near_boundary(2 * reach),
        ),
    )
    boundary_rows = (
        flagged.filter("near_end")
        .select(*df.columns, *alias_columns(**columns(series_window)), "at_end")
        .filter("at_end")
    )
    interior_rows = flagged.filter("NOT at_end").drop("near_end")
    return interior_rows.unionByName(boundary_rows).drop("at_end", "key_range")


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block_width: int,
    back: int,
    ahead: int = 0,
) -> DataFrame:
    """Add window `columns` whose range on `order_col` is bounded by `back` and `ahead`.

    Rows near a block boundary are replicated to neighbouring blocks. `columns` may reference the
    block number as `block`.
    """
    source_block, first_block, last_block = (
        f"floor(({order_col} + {offset}) / {block_width})"
        for offset in (0, -ahead, back)
    )
    return (
        df.selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
        .select(
            "*",
            *alias_columns(
                **columns(Window.partitionBy(*keys, "block").orderBy(order_col))
            ),
        )
        .filter(f"block = {source_block}")
        .drop("block")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add a column `name` with the sum of `amount` over the preceding rows of the same group.

    Rows are range-partitioned into roughly equal sizes, regardless of group size. Each range is
    summed independently, and only the range totals are combined. Null keys form a regular group.
    """
    ranges = _partition_by_range(df, keys, order_by)
    group_window = Window.partitionBy(*(f"key_range.{key}" for key in keys)).orderBy(
        "key_range.number"
    )
    range_window = Window.partitionBy("key_range").orderBy(*order_by)
    totals = ranges.groupBy("key_range").agg(F.sum(amount).alias("total"))

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        prefix_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Without the cast, decimals at maximum precision would lose scale when added.
        return F.coalesce(prefix_sum, F.lit(0)).cast(totals.schema["total"].dataType)

    offsets = totals.select(
        "key_range", sum_preceding(F.col("total"), group_window).alias("range_offset")
    )
    return ranges.join(offsets, "key_range").select(
        *df.columns,
        (F.col("range_offset") + sum_preceding(amount, range_window)).alias(name),
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and store `df`, adding `key_range`: ordered partition `number` and keys."""
    key_range = F.struct(F.spark_partition_id().alias("number"), *keys).alias(
        "key_range"
    )
    return store(df.repartitionByRange(*keys, *order_by).select("*", key_range))
