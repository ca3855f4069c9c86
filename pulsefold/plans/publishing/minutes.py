"""Downsample recordings to per-minute tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import iso_minute
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import round_to_int
from pulsefold.layouts import FLAT, GROUPED, Layout
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import resolve_output_folder


def downsample_grouped(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write `grouped_minutes`: heart rate and steps for every minute of each accelerometer span.

    heart_rate is the per-minute mean, rounded half to even, and step_count counts step events.
    A sensor missing from the file is null in every row; otherwise, minutes without steps are 0.
    """
    return _downsample(GROUPED, spark, data, output_dir)


def downsample_flat(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write `flat_minutes`: mean heart rate, mean axes and summed steps per observed minute."""
    return _downsample(FLAT, spark, data, output_dir)


def grouped_coarser_buckets(
    spark: SparkSession, data: Tables, widths: Sequence[int] = (300, 3600, 86_400)
) -> DataFrame:
    """Downsample grouped recordings to epoch-aligned buckets of the given `widths`, in seconds.

    Buckets are rolled up from the published minutes, so totals match at every width. heart_rate is
    the mean of the raw readings, not of the per-minute means.
    """
    if any(width <= 0 or width % 60 for width in widths):
        raise ValueError(f"Bucket widths must be whole minutes, not {widths} seconds.")
    bucket = "timestamp_seconds(floor(epoch_minute * 60 / width_seconds) * width_seconds) AS bucket"
    return (
        GROUPED.read_minutes(spark, data)
        .withColumn("width_seconds", F.explode(F.lit(sorted(set(widths)))))
        .groupBy("recording_id", "width_seconds", F.expr(bucket))
        .agg(
            *alias_columns(
                minutes="count(*)",
                hr_samples="sum(hr_samples)",
                heart_rate=round_to_int(
                    F.expr("try_divide(sum(hr_sum), sum(hr_samples))")
                ),
                step_count="sum(step_count)",
            )
        )
    )


def _downsample(
    layout: Layout, spark: SparkSession, data: Tables, output_dir: str | None
) -> DataFrame:
    minutes = layout.read_minutes(spark, data).select(
        "recording_id",
        iso_minute("epoch_minute").alias("timestamp"),
        layout.document.identity,
        *layout.measures,
    )
    return write_table(
        minutes, resolve_output_folder(spark, output_dir), f"{layout.name}_minutes"
    )
