"""Validate and downsample flat recordings, in which all measurements share the same timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.clock import floor_minute, is_bad_time
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.identity import resolve_device_id
from pulsefold.functions.numbers import (
    nan_to_null,
    round_2dp,
    round_to_int,
    truncate_to_int,
)
from pulsefold.operators.groups import join_back
from pulsefold.operators.readings import AXES

# Validation checks aggregated over a recording's minutes. A published minute needs an integer
# heart rate and step count, whereas an axis may be null.
_FINDINGS = {
    "bad_time": "bool_or(bad_times > 0)",
    "nonfinite": """bool_or(epoch_minute IS NOT NULL AND (
        heart_rate IS NULL OR greatest(abs(heart_rate), abs(steps)) >= double('inf')
    ))""",
}

# A recording's first validation error, in the order errors would occur when reading its file.
_STATUS = """CASE
    WHEN decode_error IS NOT NULL THEN 'unreadable'
    WHEN missing_dataset IS NOT NULL THEN 'missing_dataset'
    WHEN NOT lengths_match THEN 'length_mismatch'
    WHEN bad_time THEN 'bad_timestamp'
    WHEN nonfinite THEN 'nonfinite_value'
    ELSE 'ok'
END"""


def minute_rollup(samples: DataFrame) -> DataFrame:
    """Compute unrounded heart rate and axis means, and total steps, per recording and minute.

    Samples without a valid timestamp are kept under a null epoch_minute for validation.
    """
    means = {name: F.avg(nan_to_null(name)) for name in ("heart_rate", *AXES)}
    with_minute = samples.withColumn("epoch_minute", floor_minute("t"))
    return with_minute.groupBy("recording_id", "epoch_minute").agg(
        *alias_columns(
            minute_samples="count(*)",
            bad_times=F.count_if(is_bad_time("t")),
            steps=F.coalesce(F.sum(nan_to_null("steps")), F.lit(0.0)),
            **means,
        )
    )


def verdicts(rollup: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add the validation status and sample count to each recording header."""
    checks = rollup.groupBy("recording_id").agg(
        *alias_columns(counted="sum(minute_samples)", **_FINDINGS)
    )
    return (
        recordings.join(checks, "recording_id", "left")
        .withColumns(
            {"status": F.expr(_STATUS), "samples": F.expr("coalesce(counted, 0)")}
        )
        .drop("counted", *_FINDINGS)
    )


def minutes(
    rollup: DataFrame, judged: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the observed minutes of recordings marked ok by `verdicts`, rounded for publishing.

    The output has recording_id, epoch_minute, deviceid, heart_rate, x, y, z, step_count and the
    columns in `keep`. A flat recording's duration is unbounded, so its minutes are never required
    to fit in a single task.
    """
    accepted = judged.filter("status = 'ok'")
    return join_back(
        rollup.filter("epoch_minute IS NOT NULL"), accepted, ["recording_id"]
    ).select(
        "recording_id",
        "epoch_minute",
        *alias_columns(
            deviceid=resolve_device_id("id_text"),
            heart_rate=round_to_int("heart_rate"),
            **{axis: round_2dp(axis) for axis in AXES},
            step_count=truncate_to_int("steps"),
        ),
        *keep,
    )
