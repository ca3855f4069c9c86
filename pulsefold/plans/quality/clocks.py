"""Sample timestamp checks: gaps, effective sampling rates, and clock or counter jumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.clock import (
    MAX_EPOCH_SECONDS,
    MINUTES_PER_DAY,
    floor_minute,
    epoch_minute_to_timestamp,
)
from pulsefold.functions.columns import alias_columns
from pulsefold.operators.ordered import with_row_window
from pulsefold.operators.quantiles import aggregate_with_quantiles
from pulsefold.operators.readings import timed
from pulsefold.sources.file_rows import filter_complete_flat_files, with_sensor_columns
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize

_SERIES_KEYS = ["recording_id", "channel"]


def sensor_gaps(spark: SparkSession, data: Tables) -> DataFrame:
    """List every gap of more than 60 seconds in the accelerometer and heart-rate channels.

    Such gaps always cross a minute boundary, so only each minute's first and last timestamps need
    to be sorted.
    """
    minutes = (
        _read_sampled_channels(spark, data)
        .groupBy(*_SERIES_KEYS, "epoch_minute")
        .agg(*alias_columns(to_t="min(t)", last_t="max(t)"))
    )
    intervals = with_row_window(
        minutes,
        _SERIES_KEYS,
        ["epoch_minute"],
        lambda window: {"from_t": F.lag("last_t").over(window)},
        block_width=MINUTES_PER_DAY,
    )
    empty_minutes = F.col("epoch_minute") - floor_minute("from_t") - 1
    return intervals.filter("to_t - from_t > 60").select(
        *_SERIES_KEYS, "from_t", "to_t", empty_minutes.alias("empty_minutes")
    )


def sampling_rates(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute each channel's effective rate and the seconds between its distinct timestamps."""
    flat = timed(read_table(spark, data, "flat_samples")).withColumn(
        "channel", F.lit("flat")
    )
    samples = _read_sampled_channels(spark, data).select(*_SERIES_KEYS, "t")
    intervals = _compute_sample_intervals(
        samples.union(flat.select(*_SERIES_KEYS, "t"))
    )
    quantiles = {"median_interval": ("seconds", 0.5), "p95_interval": ("seconds", 0.95)}
    aggregates = alias_columns(
        samples="sum(samples)",
        times="count(*)",
        max_interval="max(seconds)",
        rate_hz="try_divide(count(*) - 1, max(t) - min(t))",
    )
    return aggregate_with_quantiles(
        intervals, _SERIES_KEYS, aggregates, quantiles
    ).select(*_SERIES_KEYS, "samples", "times", *quantiles, "max_interval", "rate_hz")


def clock_jumps(spark: SparkSession, data: Tables, max_leap: int = 3600) -> DataFrame:
    """Find where an upload's timestamps go backward or jump ahead by more than `max_leap` seconds.

    Timestamps are compared in their stored array order, so no shuffle or sort is needed.
    """
    grouped = with_sensor_columns(read_table(spark, data, "grouped_files")).selectExpr(
        "file_id",
        """stack(2,
            'acc', acc.t,
            'hr', if(array_size(hr.t) = array_size(hr.readings), hr.t, NULL)
        ) AS (channel, times)""",
    )
    flat = filter_complete_flat_files(read_table(spark, data, "flat_files"))
    indexed_sql = "transform(times, (t, position) -> struct(position, t))"
    finite_sql = (
        f"filter({indexed_sql}, sample -> abs(sample.t) < double('inf')) AS samples"
    )
    series = grouped.union(flat.selectExpr("file_id", "'flat'", "timestamps"))
    return (
        _explode_with_previous(series.selectExpr("file_id", "channel", finite_sql))
        .selectExpr(
            "file_id",
            "channel",
            "sample.position",
            "previous.t AS previous_t",
            "sample.t",
        )
        .filter(f"t < previous_t OR t - previous_t > {max_leap}")
        .selectExpr("*", "if(t < previous_t, 'backward', 'forward') AS kind")
    )


def step_counter_check(spark: SparkSession, data: Tables) -> DataFrame:
    """Compare each minute's step event count with the increase in the watch's step counter.

    Published step counts are event counts. A decrease in the counter is treated as a reset, and the
    new reading is used as the increment.
    """
    # Sort samples without a finite reading first, so that the valid readings are contiguous.
    samples_sql = f"""sort_array(filter(
        zip_with(step.t, step.readings, (t, reading) -> struct(
            (abs(reading) < double('inf')) IS TRUE AS counts, t, reading
        )),
        sample -> abs(sample.t) <= {MAX_EPOCH_SECONDS}
    )) AS samples"""
    increment_sql = """CASE
        WHEN NOT sample.counts THEN 0
        WHEN previous.counts IS NOT TRUE THEN 1
        WHEN sample.reading < previous.reading THEN sample.reading
        ELSE sample.reading - previous.reading
    END"""
    counters = (
        with_sensor_columns(read_table(spark, data, "grouped_files"))
        .filter("array_size(step.t) = array_size(step.readings)")
        .selectExpr("file_id", samples_sql)
    )
    return (
        _explode_with_previous(counters)
        .groupBy(
            "file_id",
            epoch_minute_to_timestamp(floor_minute("sample.t")).alias("minute"),
        )
        .agg(
            *alias_columns(
                counted_steps="count(*)", counter_steps=f"sum({increment_sql})"
            )
        )
    )


def _read_sampled_channels(spark: SparkSession, data: Tables) -> DataFrame:
    """Read the acc and hr channels. Steps are events with no fixed rate, so gaps do not apply."""
    return timed(read_table(spark, data, "grouped_samples")).filter(
        "channel IN ('acc', 'hr')"
    )


def _compute_sample_intervals(samples: DataFrame) -> DataFrame:
    """Return each distinct timestamp `t` in a series with the `seconds` since the previous one.

    Timestamps are shuffled as one array per ten-minute block, which is much smaller than one row
    each. A block's first timestamp gets its interval from the previous block, and its row holds the
    `samples` count for its own block.
    """
    blocks = materialize(
        samples.groupBy(*_SERIES_KEYS, F.expr("floor(t / 600) AS block")).agg(
            *alias_columns(samples="count(*)", times="sort_array(collect_set(t + 0))")
        )
    )
    prev_block_end = F.lag(F.array_max("times")).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("block")
    )
    first_rows = blocks.select(
        *_SERIES_KEYS, "samples", *alias_columns(t="times[0]", previous=prev_block_end)
    )
    pairs = (
        "arrays_zip(slice(times, 2, size(times) - 1), slice(times, 1, size(times) - 1))"
    )
    remaining_rows = blocks.selectExpr(
        *_SERIES_KEYS, "0 AS samples", f"inline({pairs}) AS (t, previous)"
    )
    return first_rows.union(remaining_rows).selectExpr("*", "t - previous AS seconds")


def _explode_with_previous(df: DataFrame) -> DataFrame:
    """Explode the `samples` array into `sample` and `previous` (null for the first element)."""
    shifted = F.expr("slice(concat(array(NULL), samples), 1, size(samples))")
    pairs = F.arrays_zip(*alias_columns(sample="samples", previous=shifted))
    return df.select(
        *(name for name in df.columns if name != "samples"), F.inline(pairs)
    )
