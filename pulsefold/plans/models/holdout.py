"""Time-based train/test split."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.clock import MINUTES_PER_DAY

# The first UTC day of the study's last week.
DEFAULT_TEST_FROM = date(2024, 3, 11)


def is_held_out(test_from: date) -> Column:
    """Return whether a row's epoch_minute falls on or after the UTC date `test_from`."""
    return (
        F.col("epoch_minute") >= (test_from - date(1970, 1, 1)).days * MINUTES_PER_DAY
    )
