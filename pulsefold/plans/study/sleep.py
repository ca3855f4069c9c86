"""Nightly sleep, estimated from wrist movement and heart rate."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.clock import MINUTES_PER_DAY, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.operators.groups import first_per_group
from pulsefold.operators.intervals import merge_intervals
from pulsefold.operators.ordered import with_range_window
from pulsefold.operators.timeline import build_device_timeline, with_local_time
from pulsefold.plans.signals.movement import read_minutes_with_movement
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize

# Local hours at which nightly sleep detection starts (inclusive) and ends (exclusive).
EVENING_HOUR, MORNING_HOUR = 20, 11

_REST_WINDOW_MINUTES = 5
_HEART_RATE_MARGIN = 1.15


def sleep_periods(
    spark: SparkSession,
    data: Tables,
    max_movement: float = 0.075,
    max_interruption: int = 45,
    min_sleep: int = 20,
) -> DataFrame:
    """Estimate each wearer's main sleep period per night: onset, wake time and interruptions.

    Five consecutive minutes count as sleep if they have no steps, mean movement below
    `max_movement` (in m/s2), and a mean heart rate at most 15 percent above the wearer's resting
    mean. Requiring a pulse distinguishes sleep from non-wear. Bouts up to `max_interruption`
    minutes apart are merged into one period, whether the gap is wake time or missing data.
    Each night is keyed by the local date of its evening and reports the period with the most
    sleep, provided that is at least `min_sleep` minutes.
    """
    night_keys = ["pwid", "night"]
    rest_windows = _find_rest_windows(
        read_minutes_with_movement(spark, data), max_movement
    )
    sleep_intervals = (
        with_local_time(rest_windows, read_table(spark, data, "wearers"), on="deviceid")
        .filter(
            f"hour(local_time) >= {EVENING_HOUR} OR hour(local_time) < {MORNING_HOUR}"
        )
        .selectExpr(
            "pwid",
            f"date(local_time - INTERVAL {MORNING_HOUR} HOURS) AS night",
            f"epoch_minute - {_REST_WINDOW_MINUTES - 1} AS start",
            "epoch_minute AS end",
            "pulse",
        )
    )
    bouts = merge_intervals(sleep_intervals, night_keys, 1, {"pulse": F.min})
    periods = merge_intervals(
        bouts.selectExpr("*", "end - start + 1 AS asleep", "1 AS bouts"),
        night_keys,
        max_interruption + 1,
        {"pulse": F.min, "asleep": F.sum, "bouts": F.sum},
    )
    candidate_periods = periods.filter(f"asleep >= {min_sleep}")
    main_periods = first_per_group(
        candidate_periods, night_keys, [F.desc("asleep"), "start"]
    )
    return main_periods.select(
        *night_keys,
        *alias_columns(
            onset=epoch_minute_to_timestamp("start"),
            waking=epoch_minute_to_timestamp(F.col("end") + 1),
            asleep_minutes="asleep",
            interruptions="bouts - 1",
            interrupted_minutes="end - start + 1 - asleep",
            lowest_heart_rate="pulse",
        ),
    )


def _find_rest_windows(minutes: DataFrame, max_movement: float) -> DataFrame:
    """Return the last `epoch_minute` and mean heart rate of candidate sleep windows per device."""
    resting_minutes = materialize(
        build_device_timeline(minutes)
        .filter("heart_rate > 0 AND step_count <= 0")
        .select("deviceid", "epoch_minute", "heart_rate", "movement")
    )
    baselines = resting_minutes.groupBy("deviceid").agg(
        F.avg("heart_rate").alias("usual_pulse")
    )

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - _REST_WINDOW_MINUTES, 0)
        return {
            "minutes": F.count("*").over(frame),
            "stir": F.avg("movement").over(frame),
            "pulse": F.avg("heart_rate").over(frame),
        }

    return (
        with_range_window(
            resting_minutes,
            ["deviceid"],
            "epoch_minute",
            compute_rolling_stats,
            block_width=MINUTES_PER_DAY,
            back=_REST_WINDOW_MINUTES,
        )
        .filter(f"minutes = {_REST_WINDOW_MINUTES} AND stir < {max_movement}")
        .join(baselines, "deviceid")
        .filter(f"pulse <= usual_pulse * {_HEART_RATE_MARGIN}")
    )
