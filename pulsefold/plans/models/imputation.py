"""Impute missing per-minute heart rates with linear regression."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import GROUPED
from pulsefold.plans.models.holdout import DEFAULT_TEST_FROM, is_held_out
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder

LOWEST_BPM, HIGHEST_BPM = 25, 250

# The weight (`trust`) of the nearest measured minute decays by a factor of e over this many minutes.
_TRUST_MINUTES = 8
_MAX_CADENCE = 250
_RECORDING_WINDOW_SQL = "PARTITION BY recording_id ORDER BY epoch_minute"


def impute_heart_rate(
    spark: SparkSession,
    data: Tables,
    output_dir: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Impute heart rate from steps and a recording's other minutes, and evaluate on held-out days.

    Returns estimates for every minute without a pulse (role `missing`) and every measured minute
    from `test_from` onward (role `test`), predicted with its own pulse masked. Saves the model as
    `heart_rate_model` and writes its test error to `imputation_error`.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    minutes = GROUPED.read_minutes(spark, data)
    minutes = materialize(
        minutes.select("recording_id", "epoch_minute", *GROUPED.measures)
    )
    held_out = is_held_out(test_from)
    minutes_to_predict = _build_features(
        _with_context_features(minutes).filter(F.col("pulse").isNull() | held_out)
    )

    train_minutes = minutes.filter(~held_out)
    if train_minutes.filter("heart_rate > 0").isEmpty():
        predictions = minutes_to_predict.selectExpr("*", "double(NULL) AS prediction")
    else:
        # Measured minutes nearly always have measured neighbours, but minutes in a long gap don't.
        # To cover both cases, duplicate each training example with its neighbours masked.
        examples = _with_context_features(train_minutes).filter("pulse IS NOT NULL")
        examples = examples.withColumn("trust", F.expr("explode(array(trust, 0D))"))
        regression = LinearRegression(labelCol="pulse", solver="normal", regParam=1e-3)
        model = regression.fit(_build_features(examples))
        model.write().overwrite().save(f"{output_folder}/heart_rate_model")
        predictions = model.transform(minutes_to_predict)

    estimates = materialize(
        predictions.select(
            "recording_id",
            *alias_columns(
                minute=epoch_minute_to_timestamp("epoch_minute"),
                role="nvl2(pulse, 'test', 'missing')",
                heart_rate="heart_rate",
                estimate=f"nvl2(prediction, {_clamp_bpm_sql('round(prediction, 2)')}, NULL)",
            ),
        )
    )
    metrics = alias_columns(
        minutes="count(*)",
        rms_error="sqrt(avg(pow(estimate - heart_rate, 2)))",
        mean_error="avg(abs(estimate - heart_rate))",
    )
    write_table(
        estimates.filter("role = 'test'").agg(*metrics),
        output_folder,
        "imputation_error",
    )
    return estimates


def _clamp_bpm_sql(bpm: str) -> str:
    return f"least(greatest(double({bpm}), {LOWEST_BPM}), {HIGHEST_BPM})"


def _with_context_features(minutes: DataFrame) -> DataFrame:
    """Add the target `pulse` and recording context features that exclude the minute's own pulse."""
    capped_steps_sql = f"least(coalesce(step_count, 0), {_MAX_CADENCE})"
    neighbour_exprs = {
        f"{side}_{name}": f"{window_func}({value}) IGNORE NULLS OVER ({_RECORDING_WINDOW_SQL})"
        for side, window_func in (("before", "lag"), ("after", "lead"))
        for name, value in (("bpm", "pulse"), ("at", "nvl2(pulse, epoch_minute, NULL)"))
    }
    lagged_steps_sql = ", ".join(
        f"lag({capped_steps_sql}, {lag}, 0) OVER ({_RECORDING_WINDOW_SQL})"
        for lag in range(-1, 4)
    )
    over_recording = "OVER (PARTITION BY recording_id)"
    return (
        minutes.selectExpr(
            "*", f"if(heart_rate > 0, {_clamp_bpm_sql('heart_rate')}, NULL) AS pulse"
        )
        .select(
            "*",
            *alias_columns(
                **neighbour_exprs,
                steps=f"array({lagged_steps_sql})",
                level=f"""try_divide(sum(pulse) {over_recording} - coalesce(pulse, 0),
                                     count(pulse) {over_recording} - nvl2(pulse, 1, 0))""",
            ),
        )
        .selectExpr(
            "*",
            """coalesce(
                before_bpm
                + (after_bpm - before_bpm) * (epoch_minute - before_at) / (after_at - before_at),
                before_bpm, after_bpm, 0
            ) AS bridge""",
            "least(epoch_minute - before_at, after_at - epoch_minute) AS distance",
            f"coalesce(exp((1 - distance) / {_TRUST_MINUTES}), 0) AS trust",
        )
    )


def _build_features(context: DataFrame) -> DataFrame:
    """Build a feature vector that blends two linear models, weighted by `trust`.

    One model uses the linear interpolation between neighbours (`bridge`); the other does not.
    """
    shared_features_sql = "concat(array(nvl2(level, 1, 0), coalesce(level, 0)), steps)"
    weighted_features_sql = f"""concat(
        transform(array_append({shared_features_sql}, bridge), value -> value * trust),
        transform({shared_features_sql}, value -> value * (1 - trust))
    )"""
    return context.withColumn(
        "features", array_to_vector(F.expr(weighted_features_sql))
    )
