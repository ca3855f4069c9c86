"""Shape-preserving downsampling and compression of raw heart rate."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.operators.readings import (
    filter_heart_rate_samples,
    average_per_timestamp,
    timed,
)
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize, resolve_output_folder


def heart_rate_plot_points(
    spark: SparkSession, data: Tables, width: int = 300
) -> DataFrame:
    """Keep the first, last, lowest and highest point per `width`-second bucket (M4 downsampling).

    With one bucket per pixel column, a line chart of these points looks like the full series.
    """
    point_types = ("first", "last", "lowest", "highest")
    bucket = F.expr(f"timestamp_seconds(floor(t / {width}) * {width}) AS bucket")
    extremes = (
        timed(filter_heart_rate_samples(read_table(spark, data, "grouped_samples")))
        .groupBy("recording_id", bucket)
        .agg(
            *alias_columns(
                first="min(struct(t, value))",
                last="max(struct(t, value))",
                lowest="min_by(struct(t, value), struct(value, t))",
                highest="min_by(struct(t, value), struct(-value, t))",
            )
        )
    )
    return extremes.withColumn(
        "point", F.explode(F.array_distinct(F.array(*point_types)))
    ).selectExpr(
        "recording_id",
        "point.*",
        "bucket",
        *(f"point = {name} AS is_{name}" for name in point_types),
    )


def compress_heart_rate(
    spark: SparkSession,
    data: Tables,
    output_dir: str | None = None,
    max_error: float = 5,
    block_seconds: int = 3600,
) -> DataFrame:
    """Compress heart rate into piecewise-constant segments within `max_error` of every reading.

    Writes `heart_rate_segments` and returns each reading with its segment's start and level.

    Time blocks are segmented greedily and in parallel. The first and last segments of each block
    are then merged across blocks by the same rule. Merging only widens a segment's value range, so
    no two adjacent segments in the result can be merged further.
    """
    block_keys = ["recording_id", "block"]
    readings = average_per_timestamp(
        filter_heart_rate_samples(read_table(spark, data, "grouped_samples"))
    )
    readings = readings.selectExpr(
        "recording_id",
        f"floor(t / {block_seconds}) AS block",
        "t AS start",
        "value AS low",
        "value AS high",
        "false AS opens",
    )
    readings = materialize(
        _assign_segments(readings, block_keys, 2 * max_error, "piece_start")
    )

    block_window = Window.partitionBy(*block_keys).orderBy("start")
    block_segments = materialize(
        readings.groupBy(*block_keys, F.col("piece_start").alias("start"))
        .agg(
            *alias_columns(
                end="max(start)", readings="count(*)", low="min(low)", high="max(high)"
            )
        )
        .withColumn("opens", F.lag("start").over(block_window).isNotNull())
        .withColumn(
            "inner", F.col("opens") & F.lead("start").over(block_window).isNotNull()
        )
    )
    segment_window = Window.partitionBy("recording_id", "segment_start")
    boundary_segments = _assign_segments(
        block_segments.filter(~F.col("inner")),
        ["recording_id"],
        2 * max_error,
        "segment_start",
    )
    boundary_segments = materialize(
        boundary_segments.withColumns(
            {
                "low": F.min("low").over(segment_window),
                "high": F.max("high").over(segment_window),
            }
        )
    )
    block_segments = (
        block_segments.filter(F.col("inner"))
        .withColumn("segment_start", F.col("start"))
        .unionByName(boundary_segments)
        .withColumn("level", F.expr("low / 2 + high / 2"))
    )

    segments = block_segments.groupBy("recording_id", "segment_start", "level").agg(
        *alias_columns(segment_end="max(end)", readings="sum(readings)")
    )
    write_table(
        segments, resolve_output_folder(spark, output_dir), "heart_rate_segments"
    )
    levels = block_segments.selectExpr(
        *block_keys, "start AS piece_start", "segment_start", "level"
    )
    return readings.join(levels, [*block_keys, "piece_start"]).selectExpr(
        "recording_id", "start AS t", "low AS value", "segment_start", "level"
    )


def _assign_segments(
    ranges: DataFrame, keys: list[str], max_width: float, label: str
) -> DataFrame:
    """Label each key's value ranges (`low` to `high`) with the `start` of their segment.

    In `start` order, a range extends the current segment unless its `opens` flag is set or the
    combined value range would exceed `max_width`.
    """
    is_first = F.lag("start").over(Window.partitionBy(*keys).orderBy("start")).isNull()
    return (
        ranges.repartition(*keys)
        .withColumn("opens", F.col("opens") | is_first)
        .sortWithinPartitions(*keys, "start")
        .mapInArrow(
            partial(_label_segments, max_width=max_width, label=label),
            f"{ranges.schema.toDDL()}, {label} double",
        )
    )


def _label_segments(
    batches: Iterator[pa.RecordBatch], max_width: float, label: str
) -> Iterator[pa.RecordBatch]:
    # Carry the open segment across batches by prepending it to each one as an extra range.
    open_segment = {"start": np.nan, "low": -np.inf, "high": np.inf, "opens": True}
    for batch in batches:
        start, low, high, is_forced_start = (
            np.append(value, batch[name].to_numpy(zero_copy_only=False))
            for name, value in open_segment.items()
        )
        start_indices = _trace_segment_starts(
            _find_segment_ends(low, high, is_forced_start, max_width)
        )
        labels = np.repeat(
            start[start_indices], np.diff(start_indices, append=len(start))
        )
        last_segment = slice(start_indices[-1], None)
        open_segment |= {
            "start": labels[-1],
            "low": low[last_segment].min(),
            "high": high[last_segment].max(),
        }
        yield batch.append_column(label, pa.array(labels[1:]))


def _find_segment_ends(
    low: np.ndarray, high: np.ndarray, is_forced_start: np.ndarray, max_width: float
) -> np.ndarray:
    """Find the exclusive end of a segment starting at each range, using binary lifting."""
    sparse_table = [(1, low, high)]
    while 2 * sparse_table[-1][0] < len(low):
        stride, lows, highs = sparse_table[-1]
        lows = np.minimum(lows[:-stride], lows[stride:])
        highs = np.maximum(highs[:-stride], highs[stride:])
        sparse_table.append((2 * stride, lows, highs))

    limits = np.append(np.flatnonzero(is_forced_start), len(low))[
        np.cumsum(is_forced_start)
    ]
    ends = np.arange(len(low)) + 1
    for stride, lows, highs in reversed(sparse_table):
        candidate_low = np.minimum(low, lows.take(ends, mode="clip"))
        candidate_high = np.maximum(high, highs.take(ends, mode="clip"))
        can_extend = (ends + stride <= limits) & (
            candidate_high - candidate_low <= max_width
        )
        low = np.where(can_extend, candidate_low, low)
        high = np.where(can_extend, candidate_high, high)
        ends += stride * can_extend
    return ends


def _trace_segment_starts(ends: np.ndarray) -> np.ndarray:
    """Return the segment start indices by following `ends` from index 0 with pointer doubling."""
    jumps = np.append(ends, len(ends))
    starts = np.array([0])
    while starts[-1] < len(ends):
        starts = np.append(starts, jumps[starts])
        jumps = jumps[jumps]
    return starts[starts < len(ends)]
