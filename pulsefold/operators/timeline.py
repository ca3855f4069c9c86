"""Build per-wearer and per-device timelines from recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.clock import to_local_timestamp_ntz, zone_or_utc
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.identity import INVALID_PIN, UNKNOWN_DEVICE, resolve_pin
from pulsefold.operators.groups import first_per_group


def filter_known_wearers(df: DataFrame) -> DataFrame:
    """Keep rows with a valid pwid."""
    return df.filter(F.col("pwid") != INVALID_PIN)


def filter_known_devices(df: DataFrame) -> DataFrame:
    """Keep rows with a known deviceid."""
    return df.filter(F.col("deviceid") != UNKNOWN_DEVICE)


def get_recording_wearers(recordings: DataFrame) -> DataFrame:
    """Return recording_id and pwid for grouped headers with a known wearer, regardless of status."""
    pwid = resolve_pin("id_kind", "id_text").alias("pwid")
    return filter_known_wearers(recordings.select("recording_id", pwid))


def build_wearer_timeline(minutes: DataFrame) -> DataFrame:
    """Deduplicate grouped minutes to one row per wearer and minute. Requires uploaded_at.

    Where recordings overlap, all values for the minute come from one recording to avoid double
    counting steps. Prefer a non-null heart rate, then the latest upload, then the lowest
    recording_id.
    """
    preferred_record_sql = """min(struct(
        heart_rate IS NULL, -unix_micros(uploaded_at), recording_id, heart_rate, step_count
    ))"""
    return (
        filter_known_wearers(minutes)
        .groupBy("pwid", "epoch_minute")
        .agg(*alias_columns(winner=preferred_record_sql, sources="count(*)"))
        .select(
            "pwid",
            "epoch_minute",
            "winner.recording_id",
            "winner.heart_rate",
            "winner.step_count",
            "sources",
        )
    )


def build_device_timeline(minutes: DataFrame) -> DataFrame:
    """Deduplicate flat minutes by device and minute, keeping the lowest recording_id."""
    known_device_minutes = filter_known_devices(minutes)
    return first_per_group(
        known_device_minutes, ["deviceid", "epoch_minute"], ["recording_id"]
    )


def with_local_time(
    minutes: DataFrame, wearers: DataFrame, on: str = "pwid"
) -> DataFrame:
    """Inner join minutes to the wearer roster and add local_time and the local day."""
    roster = wearers.withColumn("time_zone", zone_or_utc("time_zone"))
    return (
        minutes.join(roster, on)
        .withColumn("local_time", to_local_timestamp_ntz("epoch_minute", "time_zone"))
        .selectExpr("*", "date(local_time) AS day")
    )
