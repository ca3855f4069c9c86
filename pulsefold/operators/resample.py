"""Operators for resampling independently clocked channels onto a common per-minute timeline.

They accept any long-format table of recording_id, channel, t and value, so they also work for
sensors the grouped job doesn't support. That job computes all its channels in a single aggregation
instead.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import nan_to_null
from pulsefold.operators.grouped import MAX_SPAN_MINUTES, MINUTE_KEY
from pulsefold.operators.readings import timed


def build_minute_spine(
    samples: DataFrame, channel: str, max_span: int = MAX_SPAN_MINUTES
) -> DataFrame:
    """Generate one row per minute from a channel's first sample to its last, including gaps.

    A span longer than `max_span` minutes indicates a faulty clock: a single timestamp of 0 would
    generate 28 million rows. In that case only the first minute is emitted, with `status`
    span_too_long. `minutes` is the number of minutes a row represents, so it always sums to the span.
    """
    return (
        _filter_channel(samples, channel)
        .groupBy("recording_id")
        .agg(*alias_columns(earliest="min(epoch_minute)", latest="max(epoch_minute)"))
        .selectExpr("*", f"latest - earliest < {max_span} AS listed")
        .selectExpr(
            "recording_id",
            "explode(sequence(earliest, if(listed, latest, earliest))) AS epoch_minute",
            "if(listed, 1, latest - earliest + 1) AS minutes",
            "if(listed, 'ok', 'span_too_long') AS status",
        )
    )


def average_per_minute(
    samples: DataFrame, channel: str, name: str = "mean"
) -> DataFrame:
    """Average a channel's values for each minute that has samples, ignoring nulls and NaNs."""
    mean = F.avg(nan_to_null("value")).alias(name)
    return _filter_channel(samples, channel).groupBy(*MINUTE_KEY).agg(mean)


def minute_event_count(
    samples: DataFrame, channel: str, name: str = "events"
) -> DataFrame:
    """Count a channel's samples, including duplicates, for each minute that has any."""
    return (
        _filter_channel(samples, channel)
        .groupBy(*MINUTE_KEY)
        .agg(F.count("*").alias(name))
    )


def combine_channels(*channels: DataFrame) -> DataFrame:
    """Full outer join per-minute channels on recording and minute."""
    return reduce(lambda left, right: left.join(right, MINUTE_KEY, "full"), channels)


def align_to_spine(spine: DataFrame, channel_minutes: DataFrame) -> DataFrame:
    """Left join a channel onto the spine. Missing minutes stay null and are not forward-filled."""
    return spine.join(channel_minutes, MINUTE_KEY, "left")


def first_minute(minutes: DataFrame) -> DataFrame:
    """Return each recording's earliest epoch_minute."""
    return minutes.groupBy("recording_id").agg(
        F.min("epoch_minute").alias("epoch_minute")
    )


def _filter_channel(samples: DataFrame, channel: str) -> DataFrame:
    return timed(samples.filter(F.col("channel") == channel))
