"""Calibrate accelerometers against gravity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import FLAT
from pulsefold.operators.groups import (
    GROUP_LIMIT,
    broadcast_if_few,
    by_group_size,
    join_back,
)
from pulsefold.operators.readings import AXES, GRAVITY
from pulsefold.operators.timeline import filter_known_devices
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize

ITERATIONS = 20

_OFFSET_COLUMNS = [f"offset_{axis}" for axis in AXES]
_FIT_COLUMNS = [*_OFFSET_COLUMNS, "error_before", "error_after"]


def accelerometer_offsets(
    spark: SparkSession,
    data: Tables,
    min_minutes: int = 20,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Estimate each flat-layout device's axis offsets from its stationary minutes.

    A stationary device measures only gravity, so its readings lie on a sphere of radius g centered
    on the offset. Each iteration shifts every reading by g toward the current offset and takes the
    mean as the new offset. The errors are the RMS distance from the sphere before and after
    calibration.
    """
    calm = materialize(
        filter_known_devices(FLAT.read_minutes(spark, data))
        .selectExpr("*", "sqrt(x * x + y * y + z * z) AS length")
        .filter(f"step_count = 0 AND length > {GRAVITY} - 1 AND length < {GRAVITY} + 1")
        .select("deviceid", *AXES)
    )
    fits = by_group_size(
        calm,
        ["deviceid"],
        _fit_offsets_per_group,
        _fit_offsets_distributed,
        group_limit,
    )
    return fits.filter(f"minutes >= {min_minutes}")


def _fit_offsets_per_group(calm: DataFrame) -> DataFrame:
    result_fields = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    schema = f"deviceid string, minutes bigint, {result_fields}"
    return calm.groupBy("deviceid").applyInArrow(_fit_offsets, schema)


def _fit_offsets(calm: pa.Table) -> pa.Table:
    points = np.column_stack([calm[axis].to_numpy() for axis in AXES])

    def compute_rmse(offset: np.ndarray) -> float:
        return np.sqrt(
            np.mean((np.linalg.norm(points - offset, axis=1) - GRAVITY) ** 2)
        )

    offset = initial_offset = np.zeros(len(AXES))
    for _ in range(ITERATIONS):
        centered = points - offset
        magnitude = np.linalg.norm(centered, axis=1, keepdims=True)
        direction = np.divide(
            centered, magnitude, out=np.zeros_like(centered), where=magnitude > 0
        )
        offset = np.mean(points - GRAVITY * direction, axis=0)
    fit = dict(
        zip(
            _FIT_COLUMNS,
            [*offset, compute_rmse(initial_offset), compute_rmse(offset)],
            strict=True,
        )
    )
    return pa.Table.from_pylist(
        [{"deviceid": calm["deviceid"][0], "minutes": len(points), **fit}]
    )


def _fit_offsets_distributed(calm: DataFrame) -> DataFrame:
    """Run the `_fit_offsets` algorithm as iterative Spark jobs."""
    calm = materialize(calm)
    squared_distance_sql = " + ".join(
        f"pow({axis} - offset_{axis}, 2)" for axis in AXES
    )
    rmse_sql = f"sqrt(avg(pow(length - {GRAVITY}D, 2)))"
    update_exprs = {
        f"offset_{axis}": (
            f"avg({axis} - {GRAVITY}D * coalesce(try_divide({axis} - offset_{axis}, length), 0))"
        )
        for axis in AXES
    }

    def compute_distances(offsets: DataFrame) -> DataFrame:
        joined = join_back(calm, broadcast_if_few(offsets), ["deviceid"])
        return joined.selectExpr("*", f"sqrt({squared_distance_sql}) AS length")

    zeros = alias_columns(**dict.fromkeys(_OFFSET_COLUMNS, "0D"))
    offsets = initial_offsets = materialize(calm.select("deviceid", *zeros).distinct())
    for _ in range(ITERATIONS):
        offsets = materialize(
            compute_distances(offsets)
            .groupBy("deviceid")
            .agg(*alias_columns(**update_exprs))
        )
    errors_before = (
        compute_distances(initial_offsets)
        .groupBy("deviceid")
        .agg(*alias_columns(minutes="count(*)", error_before=rmse_sql))
    )
    errors_after = (
        compute_distances(offsets)
        .groupBy("deviceid", *_OFFSET_COLUMNS)
        .agg(*alias_columns(error_after=rmse_sql))
    )
    return errors_before.join(errors_after, "deviceid").select(
        "deviceid", "minutes", *_FIT_COLUMNS
    )
