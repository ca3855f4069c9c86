"""Per-minute heart rate that is robust to sampling bursts, spikes, jitter and short gaps."""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.clock import floor_minute, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import round_to_int
from pulsefold.layouts import GROUPED
from pulsefold.operators.ordered import with_row_window
from pulsefold.operators.readings import (
    average_per_timestamp,
    filter_pulse_samples,
    timed,
)
from pulsefold.sources.tables import Tables, read_table

_BLOCK_SECONDS = 3600

# Smoothing weights decay by a factor of e per minute. After this many hours even the largest
# double underflows to zero, so older hours contribute nothing.
_MAX_DECAY_HOURS = math.ceil(
    (math.log(sys.float_info.max) - math.log(math.ulp(0))) / 60
)


def time_weighted_heart_rate(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute time-weighted mean heart rate per minute, so that sampling bursts don't dominate.

    A reading is weighted by the time to the next one, capped at 60 seconds. The last has no weight.
    """
    readings = with_row_window(
        average_per_timestamp(_read_heart_rate_samples(spark, data)),
        ["recording_id"],
        ["t"],
        lambda window: {"next_t": F.lead("t").over(window)},
        block_width=_BLOCK_SECONDS,
    )
    intervals = readings.filter("next_t IS NOT NULL").select(
        "*",
        *alias_columns(
            own=floor_minute("t"),
            border="(own + 1) * 60",
            until="least(next_t, t + 60)",
        ),
    )
    split_intervals = intervals.selectExpr(
        "recording_id",
        "value",
        "stack(2, own, least(until, border) - t, own + 1, until - border) AS (epoch_minute, held)",
    )
    return (
        split_intervals.filter("held > 0")
        .groupBy(
            "recording_id", epoch_minute_to_timestamp("epoch_minute").alias("minute")
        )
        .agg(
            *alias_columns(
                seconds="least(sum(held), 60)",
                heart_rate="sum(value * held) / sum(held)",
            )
        )
    )


def despiked_heart_rate(
    spark: SparkSession, data: Tables, max_jump: float = 30
) -> DataFrame:
    """Downsample heart rate to minutes, excluding sensor zeros and isolated spikes.

    A spike differs by more than `max_jump` from the median of a centred five-reading window.
    """
    # Three consecutive equal readings fix the median of any window centred on one of them. Longer
    # runs (e.g. a stuck sensor) are therefore capped at three rows, the first weighted for the rest.
    readings = (
        timed(_read_heart_rate_samples(spark, data))
        .groupBy("recording_id", "t", "value")
        .count()
        .selectExpr("*", "explode(sequence(1, least(count, 3))) AS copy")
        .selectExpr(
            "* EXCEPT (count)", "if(copy = 1, greatest(count - 2, 1), 1) AS weight"
        )
    )

    def collect_window_values(window: WindowSpec) -> dict[str, Column]:
        values = (F.lag("value", offset).over(window) for offset in range(-2, 3))
        return {"around": F.array(*values)}

    median_sql = "(around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2"
    despiked_mean_sql = (
        "sum(if(spike, NULL, value * weight)) / sum(if(spike, NULL, weight))"
    )
    return (
        with_row_window(
            readings,
            ["recording_id"],
            ["t", "value", "copy"],
            collect_window_values,
            reach=2,
        )
        .withColumn("around", F.sort_array(F.array_compact("around")))
        .selectExpr("*", f"abs(value - {median_sql}) > {max_jump} AS spike")
        .groupBy(
            "recording_id", epoch_minute_to_timestamp(floor_minute("t")).alias("minute")
        )
        .agg(
            *alias_columns(
                readings="sum(weight)",
                spikes="sum(if(spike, weight, 0))",
                heart_rate=round_to_int(F.expr(despiked_mean_sql)),
            )
        )
    )


def smoothed_heart_rate(spark: SparkSession, data: Tables) -> DataFrame:
    """Exponentially smooth irregular readings and return the last level of each minute.

    A reading v, d seconds after the previous one, updates the level to v + (level - v) exp(-d/60).
    This recurrence unrolls to a sum of decaying contributions v (1 - exp(-d/60)), so no loop is
    needed. Contributions are summed per minute and per hour. Each hour's initial level comes from
    the preceding hours, and a running sum gives the level for each minute within it.
    """
    readings = with_row_window(
        average_per_timestamp(_read_heart_rate_samples(spark, data)),
        ["recording_id"],
        ["t"],
        lambda window: {"previous_t": F.lag("t").over(window)},
        block_width=_BLOCK_SECONDS,
    )
    contribution_sql = "value * coalesce(-expm1((previous_t - t) / 60), 1)"
    hour_keys = ["recording_id", "hour"]
    decay_to_hour_end_sql = "exp((t - (hour + 1) * 3600) / 60)"
    minutes = (
        readings.withColumn("epoch_minute", floor_minute("t"))
        .selectExpr("*", "floor(epoch_minute / 60) AS hour")
        .groupBy(*hour_keys, "epoch_minute")
        .agg(
            *alias_columns(
                readings="count(*)",
                shares=f"sum({contribution_sql} * {decay_to_hour_end_sql})",
                last_fading=f"max({decay_to_hour_end_sql})",
            )
        )
    )

    # Apply the decay in two halves, as the full factor would underflow before the product does.
    half_decay_sql = "exp((past.hour - hour) * 30)"
    carryover_sql = f"aggregate(pasts, 0D, (sum, past) -> sum + past.shares * {half_decay_sql} * {half_decay_sql})"
    lookback_window = (
        Window.partitionBy("recording_id")
        .orderBy("hour")
        .rangeBetween(-_MAX_DECAY_HOURS, -1)
    )
    hours = (
        minutes.groupBy(*hour_keys)
        .agg(F.sum("shares").alias("shares"))
        .withColumn(
            "pasts", F.collect_list(F.struct("hour", "shares")).over(lookback_window)
        )
        .select(*hour_keys, *alias_columns(carried=carryover_sql))
    )
    running_sum = F.sum("shares").over(
        Window.partitionBy(*hour_keys).orderBy("epoch_minute")
    )
    return minutes.join(hours, hour_keys).select(
        "recording_id",
        *alias_columns(
            minute=epoch_minute_to_timestamp("epoch_minute"),
            readings="readings",
            level=(F.col("carried") + running_sum) / F.col("last_fading"),
        ),
    )


def fill_heart_rate_gaps(
    spark: SparkSession, data: Tables, max_gap: int = 5
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap` minutes and label each value's source.

    A gap is never partially filled, and must have a positive heart rate on both sides.
    """
    window = Window.partitionBy("recording_id").orderBy("epoch_minute")
    measurement_sql = (
        "if(heart_rate IS NULL, NULL, struct(epoch_minute AS at, heart_rate AS bpm))"
    )
    interpolation_sql = f"""if(
        after.at - before.at - 1 <= {max_gap} AND before.bpm > 0 AND after.bpm > 0,
        before.bpm
            + double(after.bpm - before.bpm) * (epoch_minute - before.at) / (after.at - before.at),
        NULL
    )"""
    return (
        GROUPED.read_minutes(spark, data)
        .withColumn(
            "before", F.expr(f"lag({measurement_sql}) IGNORE NULLS").over(window)
        )
        .withColumn(
            "after", F.expr(f"lead({measurement_sql}) IGNORE NULLS").over(window)
        )
        .withColumn("line", F.expr(interpolation_sql))
        .select(
            "recording_id",
            *alias_columns(
                minute=epoch_minute_to_timestamp("epoch_minute"),
                heart_rate="coalesce(heart_rate, line)",
                source="nvl2(heart_rate, 'measured', nvl2(line, 'filled', 'missing'))",
            ),
        )
    )


def _read_heart_rate_samples(spark: SparkSession, data: Tables) -> DataFrame:
    return filter_pulse_samples(read_table(spark, data, "grouped_samples"))
