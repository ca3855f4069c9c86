"""Select the inputs to signal jobs: samples with valid timestamps and values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.clock import (
    floor_minute,
    is_usable_time,
    epoch_minute_to_timestamp,
)
from pulsefold.functions.numbers import is_finite

AXES = ("x", "y", "z")

# Standard gravity in m/s2.
GRAVITY = 9.80665


def timed(samples: DataFrame) -> DataFrame:
    """Filter to samples with a valid timestamp and add epoch_minute."""
    return samples.filter(is_usable_time("t")).withColumn(
        "epoch_minute", floor_minute("t")
    )


def with_minute_timestamp(df: DataFrame) -> DataFrame:
    """Replace epoch_minute with a `minute` timestamp column."""
    renamed = df.withColumnRenamed("epoch_minute", "minute")
    return renamed.withColumn("minute", epoch_minute_to_timestamp("minute"))


def filter_heart_rate_samples(samples: DataFrame) -> DataFrame:
    """Return grouped heart-rate samples with a finite value, where 0 means no pulse detected."""
    return samples.filter("channel = 'hr'").filter(is_finite("value"))


def filter_pulse_samples(samples: DataFrame) -> DataFrame:
    """Return grouped heart-rate samples in which a pulse was detected."""
    return filter_heart_rate_samples(samples).filter("value > 0")


def average_per_timestamp(readings: DataFrame) -> DataFrame:
    """Average the values per recording and valid timestamp, returning recording_id, t and value."""
    return (
        timed(readings).groupBy("recording_id", "t").agg(F.avg("value").alias("value"))
    )


def get_acceleration_samples(samples: DataFrame) -> DataFrame:
    """Filter to flat samples whose three axes are finite and add their magnitude."""
    finite_samples = samples.filter(is_finite("x") & is_finite("y") & is_finite("z"))
    return finite_samples.selectExpr("*", "sqrt(x * x + y * y + z * z) AS magnitude")
