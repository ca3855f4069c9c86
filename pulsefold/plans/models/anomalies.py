"""Rank accepted recordings by anomaly score."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import GROUPED
from pulsefold.operators.quantiles import aggregate_with_quantiles
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder


class AnomalyFeature(NamedTuple):
    """A per-recording feature for anomaly detection. Values are compared as ratios."""

    measure: str  # SQL aggregate over a recording's minutes
    known_if: (
        str  # SQL predicate: whether there are enough minutes to compute the feature
    )
    floor: float  # values are clamped to this minimum to keep log ratios finite


ANOMALY_FEATURES = {
    "resting_heart_rate": AnomalyFeature(
        "avg(still_pulse)", "count(still_pulse) >= 3", floor=1
    ),
    "heart_rate_jitter": AnomalyFeature("avg(change)", "count(change) >= 5", floor=0.1),
    "changing_heart_rate": AnomalyFeature(
        "avg(int(change > 0))", "count(change) >= 5", floor=0.1
    ),
    "minutes_with_pulse": AnomalyFeature(
        "count(pulse) / count(*)", "count_if(has_hr) >= 5", floor=0.55
    ),
    "cadence": AnomalyFeature("avg(cadence)", "count(cadence) >= 3", floor=1),
    "response_to_steps": AnomalyFeature(
        "100 * (avg(walking_pulse) - avg(still_pulse)) / avg(cadence)",
        "count(walking_pulse) >= 3 AND count(still_pulse) >= 3",
        floor=2.5,
    ),
}

# Floor each feature's spread at about 15 percent; otherwise a near-constant feature would
# dominate the scores.
_MIN_SPREAD = 0.15
_WALKING_STEPS = 60
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def unusual_recordings(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Rank accepted grouped recordings by anomaly score for review.

    This surfaces issues such as stuck sensors or a heart rate that does not respond to steps. The
    baseline for each of the `ANOMALY_FEATURES` is a median and an IQR-based spread, both robust to
    outliers, and is written to `recording_norms`. A recording's score is the largest absolute
    robust z-score of its features, on a log scale. That feature is reported as the reason, with
    its value and the median. A recording too short to compute any feature scores 0.
    """
    recordings = materialize(
        _compute_features(GROUPED.read_minutes(spark, data, keep=["has_hr"]))
    )
    feature_values = recordings.unpivot(
        "recording_id", list(ANOMALY_FEATURES), "reason", "value"
    ).dropna()
    baselines = write_table(
        _compute_feature_baselines(feature_values),
        resolve_output_folder(spark, output_dir),
        "recording_norms",
    )

    score_sql = f"round(abs({_log_ratio_sql('value', 'usual')}) / spread, 2) AS score"
    top_features = (
        feature_values.join(F.broadcast(baselines), "reason")
        .groupBy("recording_id")
        .agg(*alias_columns(oddest=f"max(struct({score_sql}, reason, value, usual))"))
        .select("recording_id", "oddest.*")
    )
    scored = materialize(
        recordings.drop(*ANOMALY_FEATURES)
        .join(top_features, "recording_id", "left")
        .fillna({"score": 0.0})
    )
    return scored.join(F.broadcast(_rank_scores(scored)), "score").select(
        *scored.columns, "rank"
    )


def _compute_features(minutes: DataFrame) -> DataFrame:
    recording_window = Window.partitionBy("recording_id").orderBy("epoch_minute")
    signals = minutes.selectExpr(
        "*",
        "if(heart_rate > 0, hr_sum / hr_samples, NULL) AS pulse",
        f"if(step_count >= {_WALKING_STEPS}, step_count, NULL) AS cadence",
        "if(step_count = 0, pulse, NULL) AS still_pulse",
        "nvl2(cadence, pulse, NULL) AS walking_pulse",
    )
    feature_exprs = {
        name: f"if({feature.known_if}, {feature.measure}, NULL)"
        for name, feature in ANOMALY_FEATURES.items()
    }
    return (
        signals.withColumn(
            "change", F.abs(F.col("pulse") - F.lag("pulse").over(recording_window))
        )
        .groupBy("recording_id", "pwid")
        .agg(*alias_columns(minutes="count(*)", **feature_exprs))
    )


def _compute_feature_baselines(feature_values: DataFrame) -> DataFrame:
    """Return one row per feature with its median, floor and log-scale spread."""
    quartiles = {
        "lower": ("value", 0.25),
        "usual": ("value", 0.5),
        "upper": ("value", 0.75),
    }
    floors_sql = ", ".join(
        f"'{name}', {feature.floor}D" for name, feature in ANOMALY_FEATURES.items()
    )
    spread_sql = (
        f"greatest({_log_ratio_sql('upper', 'lower')} / {_NORMAL_IQR}, {_MIN_SPREAD})"
    )
    return (
        aggregate_with_quantiles(
            feature_values, ["reason"], alias_columns(recordings="count(*)"), quartiles
        )
        .selectExpr("*", f"map({floors_sql})[reason] AS floor")
        .selectExpr("reason", "recordings", "usual", "floor", f"{spread_sql} AS spread")
    )


def _log_ratio_sql(numerator: str, denominator: str) -> str:
    return f"ln(greatest({numerator}, floor) / greatest({denominator}, floor))"


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Return the rank of each distinct score, highest first.

    The unpartitioned window is safe: no feature value exceeds 1e21, so scores stay below 400, and
    at two decimal places there are at most 40,000 distinct scores.
    """
    higher_score_count = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col(
        "count"
    )
    return (
        scored.groupBy("score")
        .count()
        .select("score", (higher_score_count + 1).alias("rank"))
    )
