"""Archive-wide statistics from mergeable summaries: sketches and bitmasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import to_utc_date
from pulsefold.functions.columns import alias_columns
from pulsefold.operators.readings import filter_pulse_samples, timed
from pulsefold.operators.timeline import get_recording_wearers
from pulsefold.sources.tables import Tables, read_table

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^16 registers give a standard error of 0.4 percent.
_HLL_BITS = 16


def approx_heart_rate_percentiles(
    spark: SparkSession, data: Tables, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of raw heart rate per layout, for each UTC day and for `all` days.

    Each estimate is an observed reading with a relative rank error of at most `rank_error`.
    """
    grouped_samples = read_table(spark, data, "grouped_samples")
    flat_samples = read_table(spark, data, "flat_samples")
    samples = grouped_samples.selectExpr(
        "'grouped' AS layout", "channel", "t", "value"
    ).union(flat_samples.selectExpr("'flat'", "'hr'", "t", "heart_rate"))
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        timed(filter_pulse_samples(samples))
        .withColumn("day", to_utc_date("t"))
        .groupingSets([["layout", "day"], ["layout"]], "layout", "day")
        .agg(*alias_columns(readings="count(*)", estimates=estimates))
        .selectExpr(
            "layout",
            "coalesce(string(day), 'all') AS day",
            "readings",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def approx_active_wearers(spark: SparkSession, data: Tables) -> DataFrame:
    """Count distinct wearers and recorded wearer-minutes per UTC day and per trailing week.

    Wearer counts use a daily HyperLogLog sketch. Minute counts are exact and cheaper than a
    sketch: an hour's minutes fit in a bitmask, masks merge by bitwise OR, and days don't overlap.
    """
    wearer_hours = (
        timed(read_table(spark, data, "grouped_samples").filter("channel = 'acc'"))
        .groupBy("recording_id", F.expr("floor(epoch_minute / 60) AS hour"))
        .agg(*alias_columns(mask="bit_or(shiftleft(1L, int(pmod(epoch_minute, 60))))"))
        .join(
            get_recording_wearers(read_table(spark, data, "grouped_recordings")),
            "recording_id",
        )
        .groupBy("pwid", "hour")
        .agg(*alias_columns(minutes="bit_count(bit_or(mask))"))
    )
    daily_summaries = wearer_hours.groupBy(
        to_utc_date(F.col("hour") * 3600).alias("day")
    ).agg(
        *alias_columns(
            sketch=f"hll_sketch_agg(xxhash64(pwid), {_HLL_BITS})",
            minutes="sum(minutes)",
        )
    )
    return (
        daily_summaries.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *alias_columns(
                wearers="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
                wearer_minutes="max(if(age = 0, minutes, NULL))",
                week_wearers="hll_sketch_estimate(hll_union_agg(sketch))",
                week_minutes="sum(minutes)",
            )
        )
        .filter("wearers IS NOT NULL")
    )
