"""Timestamp validation, conversion and formatting.

Sample times are stored as epoch seconds (double). Jobs group and join on the *epoch minute*, the
number of whole minutes since 1970, and convert it to a timestamp or string only in the final
projection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 1440

# Range of a 64-bit nanosecond timestamp (1677 to 2262). Times stored in milliseconds exceed it.
MAX_EPOCH_SECONDS = 9223372036


def is_usable_time(t: ColumnOrName) -> Column:
    """Check whether `t` is in range. Returns false for NaN and infinities, and null for null."""
    return as_column(t).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def is_bad_time(t: ColumnOrName) -> Column:
    """Check whether `t` is out of range. Missing values (null or NaN) are not flagged."""
    return F.abs(F.nanvl(t, F.lit(0.0))) > MAX_EPOCH_SECONDS


def floor_minute(t: ColumnOrName) -> Column:
    """Floor epoch seconds to an epoch minute; null if `t` is missing or out of range."""
    t = as_column(t)
    return F.when(F.abs(t) <= MAX_EPOCH_SECONDS, F.floor(t / 60))


def epoch_to_timestamp(t: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the microsecond; null if `t` is invalid."""
    return F.when(
        is_usable_time(t), F.timestamp_micros(F.rint(as_column(t) * 1e6).cast("bigint"))
    )


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.unix_micros(timestamp) / 1e6


def epoch_minute_to_timestamp(epoch_minute: ColumnOrName) -> Column:
    """Return the timestamp at the start of an epoch minute."""
    return F.timestamp_seconds(as_column(epoch_minute) * 60)


def to_utc_date(t: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(t) / 86400))


def to_utc_timestamp_ntz(epoch_minute: ColumnOrName) -> Column:
    """Convert an epoch minute to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MINUTE", epoch_minute, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def to_local_timestamp_ntz(
    epoch_minute: ColumnOrName, time_zone: ColumnOrName
) -> Column:
    """Convert an epoch minute to a TIMESTAMP_NTZ in `time_zone`, accounting for DST."""
    return F.convert_timezone(
        F.lit("UTC"), as_column(time_zone), to_utc_timestamp_ntz(epoch_minute)
    )


def zone_or_utc(time_zone: ColumnOrName) -> Column:
    """Return `time_zone` if it is an IANA name supported by Spark, otherwise UTC."""
    time_zone = as_column(time_zone)
    is_zone_id = F.try_reflect(
        F.lit("java.time.ZoneId"), F.lit("of"), time_zone
    ).isNotNull()
    is_offset = time_zone.rlike("^(UTC?|GMT)?[+-]")
    # IANA names that Java does not parse but Spark accepts.
    is_short_name = time_zone.isin("EST", "MST", "HST")
    return F.when(is_zone_id & ~is_offset | is_short_name, time_zone).otherwise("UTC")


def iso_minute(epoch_minute: ColumnOrName) -> Column:
    """An epoch minute as documents spell it: 2024-01-01T00:58:00Z."""
    timestamp_str = to_utc_timestamp_ntz(epoch_minute).cast("string")
    return F.concat(F.replace(timestamp_str, F.lit(" "), F.lit("T")), F.lit("Z"))


def format_hour_labels(epoch_minute: ColumnOrName) -> tuple[Column, Column]:
    """A minute's hour as reports and file names spell it: 2024-01-01T00:00:00Z, 20240101-000000."""
    iso = iso_minute(F.floor(as_column(epoch_minute) / 60) * 60)
    return iso, F.translate(iso, "T-:Z", "-")
