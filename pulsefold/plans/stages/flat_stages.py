"""Intermediate stages from flat-layout samples to output documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import (
    epoch_to_timestamp,
    floor_minute,
    is_bad_time,
    iso_minute,
)
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.json_text import format_json_object
from pulsefold.layouts import FLAT
from pulsefold.operators.ordered import with_exclusive_prefix_sum
from pulsefold.operators.readings import AXES, with_minute_timestamp
from pulsefold.sources.tables import Tables


def resolve_device_id(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each flat recording's raw device attribute and its published device id."""
    recordings = FLAT.read(spark, data, "recordings")
    device_id = FLAT.identify().alias("deviceid")
    return recordings.select("recording_id", "id_kind", "id_text", device_id)


def sample_times(spark: SparkSession, data: Tables) -> DataFrame:
    """Convert each flat sample's epoch time to a timestamp and a minute bucket."""
    return FLAT.read(spark, data, "samples").select(
        "recording_id",
        "t",
        *alias_columns(
            instant=epoch_to_timestamp("t"),
            timestamp=iso_minute(floor_minute("t")),
            out_of_range=is_bad_time("t").eqNullSafe(True),
        ),
    )


def minute_rollup(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute per-minute means and step totals of flat samples, before validation and rounding."""
    rollup = FLAT.tally(FLAT.read(spark, data, "samples")).filter(
        "epoch_minute IS NOT NULL"
    )
    return with_minute_timestamp(
        rollup.select("recording_id", "epoch_minute", "heart_rate", *AXES, "steps")
    )


def order_records(spark: SparkSession, data: Tables) -> DataFrame:
    """List the JSON record of each accepted flat minute, with its position in the document."""
    minutes = FLAT.read_minutes(spark, data)
    indexed_minutes = with_exclusive_prefix_sum(
        minutes, ["recording_id"], ["epoch_minute"], F.lit(1), "earlier"
    )
    return indexed_minutes.select(
        "recording_id",
        *alias_columns(
            position="int(earlier)", record=format_json_object(FLAT.document.record())
        ),
    )
