"""Wearer timelines, wear time, compliance and agreement between watches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.clock import epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import FLAT, GROUPED
from pulsefold.operators.timeline import (
    build_device_timeline,
    with_local_time,
    build_wearer_timeline,
)
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import resolve_output_folder

PEAK_CADENCE_MINUTES = 30


def read_timeline(spark: SparkSession, data: Tables) -> DataFrame:
    """Return one row per wearer and minute, merged from the accepted grouped recordings."""
    return build_wearer_timeline(
        GROUPED.read_minutes(spark, data, keep=["uploaded_at"])
    )


def read_local_timeline(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the timeline in local time for each wearer in the `wearers` table."""
    return with_local_time(
        read_timeline(spark, data), read_table(spark, data, "wearers")
    )


def wearer_timeline(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write `wearer_timeline`: one series per wearer, deduplicated so steps count only once."""
    timeline = read_timeline(spark, data).select(
        "pwid",
        epoch_minute_to_timestamp("epoch_minute").alias("minute"),
        "recording_id",
        *GROUPED.measures,
        "sources",
    )
    return write_table(
        timeline, resolve_output_folder(spark, output_dir), "wearer_timeline"
    )


def wearer_days(spark: SparkSession, data: Tables) -> DataFrame:
    """Summarise wear time, heart rate and steps per wearer and local day.

    A minute is worn if it has a pulse. `peak_cadence` averages the top 30 per-minute step counts.
    """
    top_step_counts_sql = (
        f"slice(sort_array(collect_list(step_count), false), 1, {PEAK_CADENCE_MINUTES})"
    )
    peak_cadence_sql = f"aggregate({top_step_counts_sql}, 0D, (total, steps) -> total + steps) / {PEAK_CADENCE_MINUTES}"
    return (
        read_local_timeline(spark, data)
        .groupBy("pwid", "day")
        .agg(
            *alias_columns(
                recorded_minutes="count(*)",
                worn_minutes="count_if(heart_rate > 0)",
                mean_heart_rate="avg(heart_rate) FILTER (WHERE heart_rate > 0)",
                max_heart_rate="max(heart_rate) FILTER (WHERE heart_rate > 0)",
                steps="sum(step_count)",
                peak_cadence=f"if(count(step_count) >= {PEAK_CADENCE_MINUTES}, {peak_cadence_sql}, NULL)",
            )
        )
    )


def wear_compliance(
    spark: SparkSession,
    data: Tables,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 17),
    min_worn_minutes: int = 30,
) -> DataFrame:
    """Report each wearer's worn days and longest lapse over their enrolled days in a period.

    A lapse is the gap between worn days or to a period boundary, so unworn days need no rows.
    """
    enrolment = read_table(spark, data, "wearers").select(
        "pwid",
        "site",
        *alias_columns(
            since=F.greatest("enrolled_on", F.lit(first_day)),
            until=F.least("left_on", F.lit(last_day)),
            expected_days="bigint(greatest(datediff(until, since) + 1, 0))",
        ),
    )
    previous_worn_day = F.lag("day").over(Window.partitionBy("pwid").orderBy("day"))
    wear_stats = (
        wearer_days(spark, data)
        .filter(f"worn_minutes >= {min_worn_minutes}")
        .join(enrolment, "pwid")
        .filter("day BETWEEN since AND until")
        .withColumn(
            "lapse", F.datediff("day", F.coalesce(previous_worn_day + 1, "since"))
        )
        .groupBy("pwid")
        .agg(*alias_columns(worn="count(*)", last_worn="max(day)", lapse="max(lapse)"))
    )
    return enrolment.join(wear_stats, "pwid", "left").selectExpr(
        "pwid",
        "site",
        "expected_days",
        "coalesce(worn, 0) AS worn_days",
        "try_divide(worn_days, expected_days) AS share",
        "coalesce(greatest(lapse, datediff(until, last_worn)), expected_days) AS longest_lapse",
    )


def watch_agreement(spark: SparkSession, data: Tables) -> DataFrame:
    """Compare heart rate and steps between layouts for minutes when a wearer wore both watches.

    `bias`, `mean_error` and `deviation` are computed on grouped minus flat heart rate.
    """
    flat_timeline = build_device_timeline(FLAT.read_minutes(spark, data)).selectExpr(
        "deviceid",
        "epoch_minute",
        "heart_rate AS flat_rate",
        "step_count AS flat_count",
    )
    return (
        read_timeline(spark, data)
        .join(read_table(spark, data, "wearers"), "pwid")
        .join(flat_timeline, ["deviceid", "epoch_minute"])
        .filter("heart_rate > 0 AND flat_rate > 0")
        .groupBy("pwid")
        .agg(
            *alias_columns(
                minutes="count(*)",
                bias="avg(heart_rate - flat_rate)",
                mean_error="avg(abs(heart_rate - flat_rate))",
                deviation="stddev_samp(heart_rate - flat_rate)",
                grouped_steps="sum(step_count)",
                flat_steps="try_sum(flat_count) FILTER (WHERE step_count IS NOT NULL)",
            )
        )
    )
