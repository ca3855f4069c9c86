"""Consecutive runs, sessionization and range joins."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.clock import MINUTES_PER_DAY

# Maps each column retained in a merged interval to its aggregate function. The function must
# support re-aggregating partial results, as sum, min and max do.
Totals = Mapping[str, Callable[[str], Column]]


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: float, aggs: Totals
) -> DataFrame:
    """Merge each key's intervals (`start` to `end`) that overlap or are at most `max_gap` apart.

    All intervals for a key go to one task. If their number is unbounded, use `merge_in_blocks`.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_interval = F.col("start") - previous_max_end > max_gap
    return (
        intervals.select(
            "*", F.count_if(starts_new_interval).over(window).alias("stretch")
        )
        .groupBy(*keys, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(agg_func(name).alias(name) for name, agg_func in aggs.items()),
        )
        .drop("stretch")
    )


def merge_in_blocks(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: float,
    aggs: Totals,
    block_width: int,
) -> DataFrame:
    """Apply `merge_intervals` in two phases to support any number of intervals per key.

    Input intervals must not cross a block boundary. Each block is merged independently first. Only
    intervals within `max_gap` of a boundary are then merged across blocks; the rest stay
    partitioned by block.
    """
    with_block = intervals.selectExpr("*", f"floor(start / {block_width}) AS block")
    is_interior = (
        f"start - block * {block_width} > {max_gap} "
        f"AND (block + 1) * {block_width} - end > {max_gap}"
    )
    merged = merge_intervals(with_block, [*keys, "block"], max_gap, aggs)
    merged = merged.withColumn("block", F.expr(f"if({is_interior}, block, NULL)"))
    return merge_intervals(merged, [*keys, "block"], max_gap, aggs).drop("block")


def event_cells(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Bin events by time `t` into cells too narrow to contain a session gap.

    Returns the keys, cell, start, end and events.
    """
    return events.groupBy(*keys, F.expr(f"floor(t / {max_gap}) AS cell")).agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count("*").alias("events")
    )


def cell_sessions(cells: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge `event_cells` into sessions (start, end, events), splitting on gaps over `max_gap`."""
    return merge_in_blocks(
        cells, keys, max_gap, {"events": F.sum}, block_width=10_000 * max_gap
    )


def minute_runs(
    minutes: DataFrame, keys: Sequence[str], aggs: Totals | None = None
) -> DataFrame:
    """Return the maximal runs (start, end, minutes) of consecutive `epoch_minute` values."""
    intervals = minutes.selectExpr("*", "epoch_minute AS start", "epoch_minute AS end")
    runs = merge_in_blocks(
        intervals, keys, 1, aggs or {}, block_width=7 * MINUTES_PER_DAY
    )
    return runs.selectExpr("*", "end - start + 1 AS minutes")


def points_in_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    point_col: str,
    block_width: int,
) -> DataFrame:
    """Left join each interval to the points with the same key from `start` to `end`, inclusive.

    Each interval is exploded to one row per block it overlaps, which turns the range join into an
    equi-join and distributes a long series across tasks. As a result, an interval produces one
    null-padded row for every block in which it has no matching points.
    """
    blocks = f"sequence(floor(start / {block_width}), floor(end / {block_width}))"
    exploded = intervals.selectExpr("*", f"explode({blocks}) AS block").alias("i")
    binned = points.selectExpr(
        "*", f"floor({point_col} / {block_width}) AS block"
    ).alias("p")
    keys_match = " AND ".join(f"i.{key} = p.{key}" for key in (*keys, "block"))
    join_condition = F.expr(f"{keys_match} AND p.{point_col} BETWEEN i.start AND i.end")
    return exploded.join(binned.hint("merge"), join_condition, "left").select(
        *(f"i.{name}" for name in intervals.columns),
        *(f"p.{name}" for name in points.columns if name not in keys),
    )
