"""Coverage checks: how much recorded data is included in the published minutes or dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.clock import floor_minute, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import finite_or_null, nan_to_null
from pulsefold.layouts import GROUPED
from pulsefold.operators.groups import join_back
from pulsefold.operators.readings import timed
from pulsefold.sources.file_rows import SENSORS
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize

_SAMPLE_OUTCOME_SQL = """CASE
    WHEN status IS NULL THEN 'orphan'
    WHEN status != 'ok' THEN 'rejected'
    WHEN NOT (channel = 'acc' OR channel = 'hr' AND has_hr OR channel = 'step' AND has_steps)
        THEN 'unused_channel'
    WHEN epoch_minute IS NULL THEN 'no_time'
    WHEN epoch_minute < first_minute THEN 'before_span'
    WHEN epoch_minute > last_minute THEN 'after_span'
    WHEN channel = 'hr' AND NOT has_value THEN 'no_value'
    ELSE 'used'
END"""


def sample_accounting(spark: SparkSession, data: Tables) -> DataFrame:
    """Count grouped samples by outcome: used in a published minute, or the reason for dropping."""
    group_keys = alias_columns(
        epoch_minute=floor_minute("t"), has_value=nan_to_null("value").isNotNull()
    )
    samples = read_table(spark, data, "grouped_samples")
    counts = samples.groupBy("recording_id", "channel", *group_keys).count()
    return (
        join_back(counts, GROUPED.read_verdicts(spark, data), ["recording_id"], "left")
        .groupBy("recording_id", "channel", *alias_columns(fate=_SAMPLE_OUTCOME_SQL))
        .agg(F.sum("count").alias("samples"))
    )


def channel_coverage(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the minutes with data for each sensor within each accepted grouped recording's span."""
    running_window = Window.partitionBy("recording_id").orderBy("epoch_minute")
    last_measured = F.coalesce(
        F.max(F.expr("if(heart_rate IS NULL, NULL, epoch_minute)")).over(
            running_window
        ),
        F.min("epoch_minute").over(running_window) - 1,
    )
    return (
        GROUPED.read_minutes(spark, data)
        .withColumn("last_measured", last_measured)
        .groupBy("recording_id")
        .agg(
            *alias_columns(
                first_minute=epoch_minute_to_timestamp(F.min("epoch_minute")),
                last_minute=epoch_minute_to_timestamp(F.max("epoch_minute")),
                span_minutes="count(*)",
                acc_minutes="count_if(acc_samples > 0)",
                hr_minutes="count(heart_rate)",
                step_minutes="sum(int(step_count > 0))",
                hr_share="count(heart_rate) / count(*)",
                longest_hr_gap="max(epoch_minute - last_measured)",
            )
        )
    )


def channel_minutes(spark: SparkSession, data: Tables) -> DataFrame:
    """Pivot channels to one row per minute, unvalidated and unclipped, to recover dropped data.

    in_span indicates whether the minute lies within the accelerometer's span.
    """
    samples = (
        timed(read_table(spark, data, "grouped_samples"))
        .filter(F.col("channel").isin(*SENSORS))
        .withColumn("value", finite_or_null("value"))
    )
    minute_aggs = materialize(GROUPED.tally(samples))
    spans = (
        minute_aggs.filter("acc_samples > 0")
        .groupBy("recording_id")
        .agg(
            *alias_columns(
                first_minute="min(epoch_minute)", last_minute="max(epoch_minute)"
            )
        )
    )
    return join_back(minute_aggs, spans, ["recording_id"], "left").select(
        "recording_id",
        *alias_columns(
            minute=epoch_minute_to_timestamp("epoch_minute"),
            acc_samples="acc_samples",
            hr_samples="hr_samples",
            heart_rate="try_divide(hr_sum, hr_samples)",
            step_count="steps",
            in_span="(epoch_minute BETWEEN first_minute AND last_minute) IS TRUE",
        ),
    )
