"""Cluster minutes into activity states with k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import is_finite
from pulsefold.operators.kmeans import k_means
from pulsefold.plans.signals.movement import read_minutes_with_movement
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder

FEATURES = {
    "pulse": "double(heart_rate)",
    "steps": "double(step_count)",
    "stir": "ln(0.01 + mad)",
}


def minute_states(
    spark: SparkSession, data: Tables, output_dir: str | None = None, states: int = 5
) -> DataFrame:
    """Cluster flat minutes that have a positive heart rate by heart rate, steps and movement.

    Returns each minute's state and its distance from the centroid, in standard deviations.
    Writes `state_scaling` and `state_centres`, which together can assign states to new minutes.
    """
    folder = resolve_output_folder(spark, output_dir)
    minutes = materialize(
        read_minutes_with_movement(spark, data)
        .filter((F.col("heart_rate") > 0) & is_finite("mad"))
        .select(
            "recording_id",
            *alias_columns(
                minute=epoch_minute_to_timestamp("epoch_minute"), **FEATURES
            ),
        )
    )
    stat_exprs = {
        name: f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation)"
        for name in FEATURES
    }
    scaling = write_table(
        minutes.agg(*alias_columns(**stat_exprs)), folder, "state_scaling"
    ).first()
    standardised = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling.asDict().items()
    }

    assignments, centroids = k_means(
        minutes.withColumns(standardised), list(FEATURES), states
    )
    write_table(
        centroids.withColumnRenamed("cluster", "state"), folder, "state_centres"
    )
    return assignments.selectExpr(
        "recording_id", "minute", "cluster AS state", "distance"
    )
