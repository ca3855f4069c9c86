"""Heart rate at step events, during walking bouts and in recovery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pulsefold.functions.clock import epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import is_finite
from pulsefold.layouts import GROUPED
from pulsefold.operators.intervals import (
    cell_sessions,
    event_cells,
    merge_intervals,
    points_in_intervals,
)
from pulsefold.operators.ordered import with_range_window
from pulsefold.operators.readings import filter_pulse_samples, timed
from pulsefold.sources.tables import Tables, read_table


def heart_rate_at_steps(
    spark: SparkSession, data: Tables, max_age: int = 30
) -> DataFrame:
    """Match each step time to the latest heart-rate reading that is at most `max_age` seconds old.

    This is an as-of join, implemented as a single time-ordered window over both channels.
    """
    is_valid_heart_rate = (F.col("channel") == "hr") & is_finite("value")
    events_by_time = (
        timed(read_table(spark, data, "grouped_samples"))
        .filter(F.expr("channel = 'step'") | is_valid_heart_rate)
        .groupBy("recording_id", "t")
        .agg(
            *alias_columns(
                steps="count_if(channel = 'step')",
                bpm="max(if(channel = 'hr', value, NULL))",
            )
        )
    )

    def get_latest_reading(window: WindowSpec) -> dict[str, Column]:
        return {
            "latest_t": F.max(F.expr("nvl2(bpm, t, NULL)")).over(window),
            "latest_bpm": F.last("bpm", ignorenulls=True).over(window),
        }

    aligned = with_range_window(
        events_by_time,
        ["recording_id"],
        "t",
        get_latest_reading,
        block_width=3600,
        back=max_age + 1,
    )
    return aligned.filter("steps > 0").selectExpr(
        "recording_id",
        "t",
        "steps",
        f"if(t - latest_t <= {max_age}, latest_t, NULL) AS hr_t",
        f"if(t - latest_t <= {max_age}, latest_bpm, NULL) AS heart_rate",
    )


def walking_bouts(
    spark: SparkSession, data: Tables, max_pause: int = 5, min_steps: int = 30
) -> DataFrame:
    """Sessionize step events into walking bouts, each with its cadence and mean heart rate.

    A gap of over `max_pause` seconds ends a bout. Bouts with under `min_steps` steps are dropped.
    """
    samples = timed(read_table(spark, data, "grouped_samples"))
    cells = event_cells(samples.filter("channel = 'step'"), ["recording_id"], max_pause)
    bouts = cell_sessions(cells, ["recording_id"], max_pause).filter(
        f"events >= {min_steps}"
    )
    readings = filter_pulse_samples(samples).select("recording_id", "t", "value")
    return (
        points_in_intervals(bouts, readings, ["recording_id"], "t", block_width=300)
        .groupBy("recording_id", "start", "end", "events")
        .agg(F.avg("value").alias("heart_rate"))
        .selectExpr(
            "recording_id",
            "start AS start_t",
            "end AS end_t",
            "events AS steps",
            "try_divide(60 * (events - 1), end - start) AS cadence",
            "heart_rate",
        )
    )


def heart_rate_recovery(
    spark: SparkSession,
    data: Tables,
    effort_steps: int = 60,
    effort_minutes: int = 3,
    rest_steps: int = 20,
    rest_minutes: int = 3,
) -> DataFrame:
    """Measure the drop from peak heart rate after each sustained walk or run.

    An effort is `effort_minutes` or more consecutive minutes of at least `effort_steps` steps each.
    Recovery is measured `rest_minutes` later, provided those minutes all stayed below `rest_steps`.
    """
    window = Window.partitionBy("recording_id").orderBy("epoch_minute")
    rest_window = window.rowsBetween(1, rest_minutes)
    is_followed_by_rest = (
        F.count_if(F.col("step_count") < rest_steps).over(rest_window) == rest_minutes
    )
    active_minutes = (
        GROUPED.read_minutes(spark, data)
        .selectExpr("*", "if(heart_rate > 0, heart_rate, NULL) AS peak")
        .withColumn(
            "recovered",
            F.when(is_followed_by_rest, F.lead("peak", rest_minutes).over(window)),
        )
        .filter(f"step_count >= {effort_steps}")
        .selectExpr("*", "epoch_minute AS start", "epoch_minute AS end")
    )
    # Only an effort's last minute is followed by rest, so only it can have a `recovered` value.
    aggregations = {"peak": F.max, "recovered": F.max}
    efforts = merge_intervals(active_minutes, ["recording_id", "pwid"], 1, aggregations)
    return efforts.select(
        "recording_id",
        *alias_columns(
            last_minute=epoch_minute_to_timestamp("end"),
            pwid="pwid",
            minutes="end - start + 1",
        ),
        "peak",
        "recovered",
        F.expr("peak - recovered AS fall"),
    ).filter(f"minutes >= {effort_minutes}")
