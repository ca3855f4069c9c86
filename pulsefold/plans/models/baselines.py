"""Per-wearer baseline heart rate and heart rate response to steps."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import snap_to_zero
from pulsefold.layouts import GROUPED
from pulsefold.operators.groups import (
    GROUP_LIMIT,
    broadcast_if_few,
    by_group_size,
    join_back,
)
from pulsefold.operators.readings import filter_pulse_samples
from pulsefold.operators.timeline import get_recording_wearers, filter_known_wearers
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize

# Outliers are more than this many standard deviations from the mean, plus a rounding tolerance.
OUTLIER_DEVIATIONS = 3
_TOLERANCE = 1e-9


def clipped_heart_rate_baseline(
    spark: SparkSession, data: Tables, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute each wearer's sigma-clipped heart rate mean and standard deviation.

    Clipping repeats until no outliers remain. It runs on a histogram per wearer, so the samples
    are read only once.
    """
    histograms = materialize(
        filter_pulse_samples(read_table(spark, data, "grouped_samples"))
        .groupBy("recording_id", "value")
        .count()
        .join(
            get_recording_wearers(read_table(spark, data, "grouped_recordings")),
            "recording_id",
        )
        .groupBy("pwid", "value")
        .agg(F.sum("count").alias("n"))
    )
    return by_group_size(
        histograms,
        ["pwid"],
        _sigma_clip_per_group,
        _sigma_clip_distributed,
        group_limit,
    )


def heart_rate_response(
    spark: SparkSession, data: Tables, max_lag: int = 3, min_pairs: int = 20
) -> DataFrame:
    """Regress heart rate on lagged step count, per wearer and lag from 0 to `max_lag` minutes.

    The lag with the highest r_squared is the wearer's response delay. slope is in bpm per step/min.
    """
    recording_window = Window.partitionBy("recording_id").orderBy("epoch_minute")
    lagged_steps = F.array(
        *(F.lag("step_count", lag).over(recording_window) for lag in range(max_lag + 1))
    )
    moments = (
        filter_known_wearers(GROUPED.read_minutes(spark, data))
        .withColumn("earlier", lagged_steps)
        .filter("heart_rate > 0")
        .selectExpr("pwid", "heart_rate", "posexplode(earlier) AS (lag_minutes, steps)")
        .filter("steps IS NOT NULL")
        .groupBy("pwid", "lag_minutes")
        .agg(
            *alias_columns(
                pairs="count(*)",
                mean_steps="avg(steps)",
                mean_rate="avg(heart_rate)",
                steps_variance="var_pop(steps)",
                rate_variance="var_pop(heart_rate)",
                covariance="covar_pop(steps, heart_rate)",
                steps_vary="min(steps) < max(steps)",
                rate_varies="min(heart_rate) < max(heart_rate)",
            )
        )
        .filter(f"pairs >= {min_pairs} AND steps_vary")
        .selectExpr("*", "if(rate_varies, covariance / steps_variance, 0) AS gain")
    )
    regression_exprs = {
        "intercept": "mean_rate - gain * mean_steps",
        "slope": "gain",
        "r_squared": "if(rate_varies, gain * covariance / rate_variance, NULL)",
    }
    regression_cols = {
        name: snap_to_zero(F.expr(expr), 1e-12)
        for name, expr in regression_exprs.items()
    }
    return moments.select(
        "pwid", "lag_minutes", "pairs", *alias_columns(**regression_cols)
    )


def _sigma_clip_per_group(histograms: DataFrame) -> DataFrame:
    return histograms.groupBy("pwid").applyInArrow(
        _sigma_clip,
        "pwid string, readings bigint, kept bigint, rounds int, mean double, deviation double",
    )


def _sigma_clip(histogram: pa.Table) -> pa.Table:
    values = histogram["value"].to_numpy()
    counts = histogram["n"].to_numpy()
    total_readings, iterations = counts.sum(), 0
    while True:
        mean = np.average(values, weights=counts) if len(values) > 1 else values[0]
        stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
        is_outlier = np.abs(values - mean) - OUTLIER_DEVIATIONS * stddev > _TOLERANCE
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1
    return pa.table(
        {
            "pwid": histogram["pwid"][:1],
            "readings": [total_readings],
            "kept": [counts.sum()],
            "rounds": [np.int32(iterations)],
            "mean": [mean],
            "deviation": [stddev],
        }
    )


def _sigma_clip_distributed(histograms: DataFrame) -> DataFrame:
    """Run the `_sigma_clip` algorithm as iterative Spark jobs.

    A wearer's retained values always form a single range, from `low` to `high`.
    """

    def is_outlier_sql(value_col: str) -> str:
        return f"nanvl(abs({value_col} - mean) - {OUTLIER_DEVIATIONS} * deviation, 0) > {_TOLERANCE}"

    def compute_stats(inliers: DataFrame) -> DataFrame:
        means = materialize(
            inliers.groupBy("pwid").agg(*alias_columns(mean="sum(value * n) / sum(n)"))
        )
        stddev_sql = "sqrt(sum(n * pow(value - mean, 2)) / sum(n))"
        return materialize(
            join_back(inliers, broadcast_if_few(means), ["pwid"])
            .groupBy("pwid", "rounds", "mean")
            .agg(
                *alias_columns(
                    kept="sum(n)",
                    low="min(value)",
                    high="max(value)",
                    deviation=f"if(count(*) = 1, 0, {stddev_sql})",
                )
            )
            .selectExpr(
                "*",
                f"{is_outlier_sql('low')} OR {is_outlier_sql('high')} AS has_outliers",
            )
        )

    histograms = materialize(histograms)
    stats = compute_stats(histograms.withColumn("rounds", F.lit(0)))
    while not stats.filter("has_outliers").isEmpty():
        stats = compute_stats(
            join_back(histograms, broadcast_if_few(stats), ["pwid"])
            .filter(f"value BETWEEN low AND high AND NOT {is_outlier_sql('value')}")
            .selectExpr("pwid", "value", "n", "rounds + int(has_outliers) AS rounds")
        )
    total_readings = histograms.groupBy("pwid").agg(F.sum("n").alias("readings"))
    return total_readings.join(
        stats.select("pwid", "kept", "rounds", "mean", "deviation"), "pwid"
    )
