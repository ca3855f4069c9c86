"""Checks on the units that documents declare."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.functions.columns import alias_columns
from pulsefold.operators.quantiles import aggregate_with_quantiles
from pulsefold.operators.readings import GRAVITY, get_acceleration_samples
from pulsefold.sources.tables import Tables, read_table


def acceleration_unit_check(spark: SparkSession, data: Tables) -> DataFrame:
    """Infer each flat recording's acceleration unit and its conversion factor to m/s2.

    Gravity dominates the median magnitude, so it is about 1 in g, 10 in m/s2 and 1000 in mg.
    """
    samples = get_acceleration_samples(read_table(spark, data, "flat_samples"))
    medians = aggregate_with_quantiles(
        samples.select("recording_id", "magnitude"),
        ["recording_id"],
        alias_columns(samples="count(*)"),
        {"median_magnitude": ("magnitude", 0.5)},
    )
    return medians.selectExpr(
        "*",
        """CASE WHEN median_magnitude < 3 THEN 'g' WHEN median_magnitude >= 100 THEN 'mg'
                ELSE 'm/s2' END AS likely_unit""",
        f"CASE likely_unit WHEN 'g' THEN {GRAVITY}D WHEN 'mg' THEN {GRAVITY}E-3 ELSE 1 END factor",
    )
