"""Validate and downsample grouped recordings, in which each sensor has its own timestamps.

Samples are reduced to *tallies*: partial counts and sums per recording and minute. Tallies are
additive, so they can come from individual samples, a table or multiple streaming batches, and
Spark can combine them before the shuffle. After aggregation, a recording's size depends on its
duration rather than its sampling rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.clock import MINUTES_PER_DAY, floor_minute, is_bad_time
from pulsefold.functions.columns import ColumnOrName, as_column, alias_columns
from pulsefold.functions.identity import resolve_pin
from pulsefold.functions.numbers import nan_to_null, round_to_int

# Without this limit, one outlier timestamp of 0 would expand a recording to 28 million minutes.
MAX_SPAN_MINUTES = 366 * MINUTES_PER_DAY

MINUTE_KEY = ["recording_id", "epoch_minute"]

TALLY_SCHEMA = """
    recording_id string, epoch_minute bigint, samples bigint, bad_times bigint,
    acc_samples bigint, hr_samples bigint, infinite_hrs bigint, hr_sum double, steps bigint"""

_TALLIES = (
    "samples",
    "bad_times",
    "acc_samples",
    "hr_samples",
    "infinite_hrs",
    "hr_sum",
    "steps",
)
_ACC_MINUTE = "if(acc_samples > 0, epoch_minute, NULL)"
IN_SPAN = "epoch_minute BETWEEN first_minute AND last_minute"


def sample_tallies(samples: DataFrame) -> DataFrame:
    """Convert each sample to a tally row, with a null epoch_minute if it has no valid timestamp."""
    return samples.withColumn("value", nan_to_null("value")).select(
        "recording_id",
        *alias_columns(
            epoch_minute=floor_minute("t"),
            samples="1",
            bad_times=is_bad_time("t").cast("int"),
            acc_samples="int(channel = 'acc')",
            hr_samples="int(channel = 'hr' AND value IS NOT NULL)",
            infinite_hrs="int(channel = 'hr' AND abs(value) <=> double('inf'))",
            hr_sum="if(channel = 'hr', value, NULL)",
            steps="int(channel = 'step')",
        ),
    )


def add_tallies(tallies: DataFrame) -> DataFrame:
    """Sum tallies into one row per recording and minute."""
    sums = alias_columns(**{name: f"sum({name})" for name in _TALLIES})
    return tallies.groupBy("recording_id", "epoch_minute").agg(*sums)


def minute_tallies(samples: DataFrame) -> DataFrame:
    """Compute one tally per recording and minute, covering all channels in one aggregation."""
    return add_tallies(sample_tallies(samples))


def span_findings() -> list[Column]:
    """Return tally aggregates for the span's first_minute and last_minute, and a bad_time flag."""
    return alias_columns(
        first_minute=f"min({_ACC_MINUTE})",
        last_minute=f"max({_ACC_MINUTE})",
        bad_time="bool_or(bad_times > 0)",
    )


def verdicts(
    tallies: DataFrame, recordings: DataFrame, max_span: int = MAX_SPAN_MINUTES
) -> DataFrame:
    """Add the validation status, sample count and span bounds to each recording header.

    Only minutes with an infinite heart rate need their own group. `tallies` can therefore be
    per-sample rows, and little more than one row per recording is shuffled.
    """
    partials = tallies.groupBy(
        "recording_id",
        F.expr("if(infinite_hrs > 0, epoch_minute, NULL) AS epoch_minute"),
    ).agg(F.sum("samples").alias("samples"), *span_findings())
    recording_window = Window.partitionBy("recording_id")
    span = {"first_minute": F.min("first_minute"), "last_minute": F.max("last_minute")}
    checks = (
        partials.withColumns(
            {name: bound.over(recording_window) for name, bound in span.items()}
        )
        .groupBy("recording_id", *span)
        .agg(
            *alias_columns(
                counted="sum(samples)",
                bad_time="bool_or(bad_time)",
                infinite_hr=f"bool_or({IN_SPAN})",
            )
        )
    )
    return recordings.join(checks, "recording_id", "left").select(
        *recordings.columns,
        *alias_columns(status=status(max_span), samples="coalesce(counted, 0)"),
        *span,
    )


def minutes(
    tallies: DataFrame, judged: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return every minute in each accepted recording's span, from `minute_tallies` and `verdicts`.

    The join key includes the minute, so a recording is distributed across tasks, and tallies of
    rejected recordings go unmatched. The maximum span bounds the rows per recording, so downstream
    windows can safely partition by recording.
    """
    spine = judged.filter("status = 'ok'").selectExpr(
        "*", "explode(sequence(first_minute, last_minute)) AS epoch_minute"
    )
    return measure(spine, tallies, keep)


def measure(
    spine: DataFrame, tallies: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the published metrics for each `spine` row (a header plus an epoch_minute).

    Returns recording_id, epoch_minute, pwid, heart_rate and step_count, the underlying acc_samples,
    hr_samples and hr_sum, and the header columns in `keep`.
    """
    pwid = resolve_pin("id_kind", "id_text").alias("pwid")
    mean_hr = F.try_divide("hr_sum", "hr_samples")
    return (
        spine.select(*MINUTE_KEY, pwid, *sorted({"has_hr", "has_steps", *keep}))
        .join(tallies, MINUTE_KEY, "left")
        .select(
            *MINUTE_KEY,
            "pwid",
            *alias_columns(
                heart_rate=null_absent_channel("has_hr", round_to_int(mean_hr)),
                step_count=zero_fill_steps("has_steps", "steps"),
                acc_samples="coalesce(acc_samples, 0)",
                hr_samples="if(has_hr, coalesce(hr_samples, 0), 0)",
                hr_sum=null_absent_channel("has_hr", "hr_sum"),
            ),
            *keep,
        )
    )


def null_absent_channel(has_channel: ColumnOrName, value: ColumnOrName) -> Column:
    """Return `value`, or null if the file lacks the channel, even when samples exist for it."""
    return F.when(as_column(has_channel), as_column(value))


def zero_fill_steps(has_steps: ColumnOrName, steps: ColumnOrName) -> Column:
    """Fill missing step counts with 0, or return null if the recording has no step channel."""
    return null_absent_channel(has_steps, F.coalesce(steps, F.lit(0)))


def status(max_span: int = MAX_SPAN_MINUTES) -> str:
    """Return SQL for the first validation error that reading the file would hit, or 'ok'."""
    return f"""CASE
        WHEN decode_error IS NOT NULL THEN 'unreadable'
        WHEN root_group IS NULL THEN 'no_root_group'
        WHEN NOT has_acc_data THEN 'missing_acc'
        WHEN has_hr AND NOT has_hr_data THEN 'missing_hr_data'
        WHEN has_steps AND NOT has_step_data THEN 'missing_step_data'
        WHEN NOT lengths_match THEN 'length_mismatch'
        WHEN bad_time THEN 'bad_timestamp'
        WHEN first_minute IS NULL THEN 'empty_acc'
        WHEN infinite_hr THEN 'nonfinite_value'
        WHEN last_minute - first_minute + 1 > {max_span} THEN 'span_too_long'
        ELSE 'ok'
    END"""
