"""Movement features, summary statistics and non-wear detection from raw flat-layout samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import finite_or_null
from pulsefold.layouts import FLAT
from pulsefold.operators.intervals import minute_runs
from pulsefold.operators.movement import compute_intensity, find_dominant_frequency
from pulsefold.operators.quantiles import aggregate_with_quantiles
from pulsefold.operators.readings import (
    AXES,
    GRAVITY,
    get_acceleration_samples,
    timed,
    with_minute_timestamp,
)
from pulsefold.sources.tables import Tables, read_table

_MEASURES = ("heart_rate", "steps", *AXES)


def read_minutes_with_movement(spark: SparkSession, data: Tables) -> DataFrame:
    """Read the minutes of accepted flat recordings with `mad`, null if no sample is complete.

    `movement` is `mad` normalised so that the minute's mean magnitude equals gravity, which makes
    it comparable across recordings regardless of their actual units.
    """
    intensity = compute_intensity(read_table(spark, data, "flat_samples"))
    return (
        FLAT.read_minutes(spark, data)
        .join(intensity, ["recording_id", "epoch_minute"], "left")
        .withColumn(
            "movement", finite_or_null(F.try_divide("mad", "mean_magnitude") * GRAVITY)
        )
    )


def movement_intensity(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute per-minute intensity from acceleration magnitude, as motion cancels in axis means.

    `enmo` is the mean excess over gravity and `mad` the mean absolute deviation, both in m/s2.
    """
    return with_minute_timestamp(
        compute_intensity(read_table(spark, data, "flat_samples"))
    )


def movement_rhythm(
    spark: SparkSession, data: Tables, min_samples: int = 300
) -> DataFrame:
    """Find the dominant frequency of densely sampled minutes to cross-check their step count."""
    frequencies = with_minute_timestamp(
        find_dominant_frequency(read_table(spark, data, "flat_samples"), min_samples)
    )
    return frequencies.selectExpr("* EXCEPT (steps)", "steps")


def flat_minute_stats(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute counts, min, max, mean, median and standard deviation per flat measure and minute."""
    samples = timed(read_table(spark, data, "flat_samples")).withColumns(
        {name: finite_or_null(name) for name in _MEASURES}
    )
    aggregations = {name: f"""struct(
            count({name}) AS readings, count_if({name} IS NULL) AS missing,
            min({name}) AS lowest, max({name}) AS highest, avg({name}) AS mean,
            if(min({name}) = max({name}), 0, stddev_pop({name})) AS deviation
        )""" for name in _MEASURES}
    medians = {f"{name}_median": (name, 0.5) for name in _MEASURES}
    minute_keys = ["recording_id", "epoch_minute"]
    wide_stats = aggregate_with_quantiles(
        samples, minute_keys, alias_columns(**aggregations), medians
    )
    stack_args = ", ".join(f"'{name}', {name}, {name}_median" for name in _MEASURES)
    long_stats = wide_stats.selectExpr(
        *minute_keys,
        f"stack({len(_MEASURES)}, {stack_args}) AS (measure, stats, median)",
    )
    stat_columns = (
        f"stats.{name}" for name in ("readings", "missing", "lowest", "highest", "mean")
    )
    return with_minute_timestamp(
        long_stats.select(
            *minute_keys, "measure", *stat_columns, "median", "stats.deviation"
        )
    )


def non_wear_periods(
    spark: SparkSession, data: Tables, max_range: float = 0.125, min_minutes: int = 10
) -> DataFrame:
    """Find periods of at least `min_minutes` in which a flat-layout watch was stationary.

    A stationary minute has at least three distinct sample times and no axis range over `max_range`.
    """
    axis_ranges_sql = ", ".join(f"max({axis}) - min({axis})" for axis in AXES)
    stationary_minutes = (
        timed(get_acceleration_samples(read_table(spark, data, "flat_samples")))
        .groupBy("recording_id", "epoch_minute")
        .agg(
            *alias_columns(
                times="count(DISTINCT t)", widest=f"greatest({axis_ranges_sql})"
            )
        )
        .filter(f"times >= 3 AND widest <= {max_range}")
    )
    return (
        minute_runs(stationary_minutes, ["recording_id"])
        .filter(f"minutes >= {min_minutes}")
        .select(
            "recording_id",
            *alias_columns(
                first_minute=epoch_minute_to_timestamp("start"),
                last_minute=epoch_minute_to_timestamp("end"),
            ),
            "minutes",
        )
    )
