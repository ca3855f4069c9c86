"""Intermediate stages from grouped-layout samples to output documents."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.functions.clock import format_hour_labels
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import round_to_int
from pulsefold.layouts import GROUPED
from pulsefold.operators import resample
from pulsefold.operators.grouped import null_absent_channel, zero_fill_steps
from pulsefold.operators.readings import with_minute_timestamp
from pulsefold.sources.tables import Tables


def resolve_pin(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each grouped recording's raw pin and its published wearer id."""
    recordings = GROUPED.read(spark, data, "recordings")
    return recordings.select(
        "recording_id", "id_kind", "id_text", GROUPED.identify().alias("pwid")
    )


def minute_spine(spark: SparkSession, data: Tables) -> DataFrame:
    """Generate one row per minute of each accelerometer span, before validation.

    A span of over a year produces only a single row, with its `minutes` and `status`.
    """
    return with_minute_timestamp(
        resample.build_minute_spine(_samples(spark, data), "acc")
    )


def minute_mean(spark: SparkSession, data: Tables, channel: str = "hr") -> DataFrame:
    """Compute a channel's mean per minute, before validation, clipping and rounding."""
    return with_minute_timestamp(
        resample.average_per_minute(_samples(spark, data), channel)
    )


def minute_event_count(
    spark: SparkSession, data: Tables, channel: str = "step"
) -> DataFrame:
    """Count a channel's events per minute, before validation and clipping."""
    return with_minute_timestamp(
        resample.minute_event_count(_samples(spark, data), channel)
    )


def combine_channels(spark: SparkSession, data: Tables) -> DataFrame:
    """Combine mean heart rate and step count into one row for each minute that has either."""
    return with_minute_timestamp(_aggregate_minute_measures(_samples(spark, data)))


def align_to_spine(spark: SparkSession, data: Tables) -> DataFrame:
    """Join heart rate and steps to each grouped recording's `minute_spine`, accepted or not.

    A span that exceeds the length limit has a single row with the measures of its first minute.
    """
    samples = _samples(spark, data)
    recordings = GROUPED.read(spark, data, "recordings")
    channel_flags = recordings.select("recording_id", "has_hr", "has_steps")
    spine = resample.build_minute_spine(samples, "acc").join(
        channel_flags, "recording_id"
    )
    minutes = resample.align_to_spine(
        spine, _aggregate_minute_measures(samples)
    ).select(
        *resample.MINUTE_KEY,
        "minutes",
        "status",
        *alias_columns(
            heart_rate=null_absent_channel("has_hr", round_to_int("heart_rate")),
            step_count=zero_fill_steps("has_steps", "step_count"),
        ),
    )
    return with_minute_timestamp(minutes)


def first_minute(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each accepted grouped recording's first minute, with its hour in both formats."""
    first_hour, name_hour = format_hour_labels("epoch_minute")
    first_minutes = resample.first_minute(GROUPED.read_minutes(spark, data))
    labels = alias_columns(first_hour=first_hour, name_hour=name_hour)
    return with_minute_timestamp(first_minutes.select("*", *labels))


def _samples(spark: SparkSession, data: Tables) -> DataFrame:
    return GROUPED.read(spark, data, "samples")


def _aggregate_minute_measures(samples: DataFrame) -> DataFrame:
    return resample.combine_channels(
        resample.average_per_minute(samples, "hr", "heart_rate"),
        resample.minute_event_count(samples, "step", "step_count"),
    )
