"""Wearer heart-rate reports by local day, week and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.clock import MINUTES_PER_DAY, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.operators.ordered import with_range_window
from pulsefold.operators.timeline import with_local_time
from pulsefold.plans.study.wear import read_local_timeline, read_timeline
from pulsefold.sources.tables import Tables, read_table

_HEART_RATE_ZONE_SQL = """CASE
    WHEN birth_year IS NULL THEN 'unknown'
    WHEN 100D * heart_rate >= 70 * maximum THEN 'vigorous'
    WHEN 100D * heart_rate >= 50 * maximum THEN 'moderate'
    ELSE 'light'
END"""


def resting_heart_rate(
    spark: SparkSession, data: Tables, quiet_minutes: int = 10, baseline_days: int = 7
) -> DataFrame:
    """Estimate each wearer's daily resting heart rate, with a rolling baseline of preceding days.

    The estimate is the lowest mean of `quiet_minutes` consecutive minutes with a pulse and no steps.
    """
    lookback_minutes = quiet_minutes - 1

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-lookback_minutes, 0)
        return {
            "minutes": F.count("*").over(frame),
            "resting": F.avg("heart_rate").over(frame),
        }

    resting_minutes = read_timeline(spark, data).filter(
        "heart_rate > 0 AND step_count = 0"
    )
    rest_windows = (
        with_range_window(
            resting_minutes,
            ["pwid"],
            "epoch_minute",
            compute_rolling_stats,
            block_width=MINUTES_PER_DAY,
            back=lookback_minutes,
        )
        .filter(f"minutes = {quiet_minutes}")
        .selectExpr(
            "pwid", f"epoch_minute - {lookback_minutes} AS epoch_minute", "resting"
        )
    )
    daily_minimums = (
        with_local_time(rest_windows, read_table(spark, data, "wearers"))
        .groupBy("pwid", "day")
        .agg(*alias_columns(lowest="min(struct(resting, epoch_minute))"))
    )
    baseline_window = (
        Window.partitionBy("pwid")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    return daily_minimums.select(
        "pwid",
        "day",
        "lowest.resting",
        *alias_columns(
            window_start=epoch_minute_to_timestamp("lowest.epoch_minute"),
            baseline=F.avg("lowest.resting").over(baseline_window),
            baseline_days=F.count("*").over(baseline_window),
        ),
    )


def heart_rate_zones(spark: SparkSession, data: Tables) -> DataFrame:
    """Count each wearer's minutes and steps per local week in light, moderate and vigorous zones.

    The zone thresholds are 50 and 70 percent of maximum heart rate, estimated as 220 minus age.
    """
    return (
        read_local_timeline(spark, data)
        .filter("heart_rate > 0")
        .selectExpr("*", "220D - year(day) + birth_year AS maximum")
        .groupBy(
            "pwid", *alias_columns(week="trunc(day, 'week')", zone=_HEART_RATE_ZONE_SQL)
        )
        .agg(*alias_columns(minutes="count(*)", steps="sum(step_count)"))
    )


def hourly_profile(spark: SparkSession, data: Tables) -> DataFrame:
    """Average heart rate and steps per site and local hour, separately for weekdays and weekends.

    Means are taken per wearer first, so that wearers with more data don't skew the result.
    """
    group_keys = {
        "site": "coalesce(site, 'unknown')",
        "weekend": "weekday(day) >= 5",
        "hour": "hour(local_time)",
    }
    return (
        read_local_timeline(spark, data)
        .groupBy("pwid", *alias_columns(**group_keys))
        .agg(
            *alias_columns(
                minutes="count(*)",
                heart_rate="avg(heart_rate) FILTER (WHERE heart_rate > 0)",
                steps="avg(step_count)",
            )
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                wearers="count(*)",
                minutes="sum(minutes)",
                heart_rate="avg(heart_rate)",
                steps_per_minute="avg(steps)",
            )
        )
    )
