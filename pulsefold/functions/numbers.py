"""NaN and infinity handling, and the three rounding modes used for published values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Convert NaN to null. Watches use NaN for missing readings, but aggregates skip only nulls."""
    return F.nanvl(value, F.lit(None))


def round_to_int(value: ColumnOrName) -> Column:
    """Round half to even (70.5 to 70, 71.5 to 72); null if the result doesn't fit in a bigint."""
    return F.rint(value).try_cast("bigint")


def truncate_to_int(value: ColumnOrName) -> Column:
    """Truncate toward zero; null if the result doesn't fit in a bigint."""
    return as_column(value).try_cast("bigint")


def round_2dp(value: ColumnOrName) -> Column:
    """Round to two decimals using the exact binary value: 2.675 gives 2.67 and 0.125 gives 0.12.

    `bround` uses the shortest decimal representation and would give 2.68. `format_number` is exact
    but slow, so it is used only where scaling by 100 could change the rounding direction.
    The result is null if `value` is not finite, and is never negative zero.
    """
    value = as_column(value)
    scaled = value * 100
    rounded = F.rint(scaled)
    is_unambiguous = (F.abs(scaled - rounded) < 0.5) & (F.abs(value) < 1e12)
    exact = F.call_function("format_number", value, F.lit("0.00")).try_cast("double")
    return F.when(is_unambiguous, rounded / 100).when(is_finite(value), exact) + 0.0


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Zero out values with magnitude below `tolerance` to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))
