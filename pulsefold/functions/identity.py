"""Resolve a recording's wearer or device id from the type and text of its identity attribute."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName, as_column

# Fallback values for a missing or invalid PIN or device id.
INVALID_PIN = "InvalidPIN"
UNKNOWN_DEVICE = "unknown"

# Stored attribute types whose string representation is accepted as a PIN.
PIN_KINDS = ("str", "bytes", "float64")


def resolve_pin(id_kind: ColumnOrName, id_text: ColumnOrName) -> Column:
    """Return a grouped recording's wearer id: the raw PIN string, e.g. 4711.0 or b'4711'."""
    pin = F.when(as_column(id_kind).isin(*PIN_KINDS), as_column(id_text))
    return F.coalesce(pin, F.lit(INVALID_PIN))


def resolve_device_id(id_text: ColumnOrName) -> Column:
    """Return a flat recording's device id, regardless of its stored type."""
    return F.coalesce(id_text, F.lit(UNKNOWN_DEVICE))


def plain_pin(id_text: ColumnOrName) -> Column:
    """Normalize a PIN by stripping padding and type artifacts: b'4711' and 4711.0 become 4711."""
    return F.regexp_replace(F.trim(id_text), r"(?s)^(?:b'(.*)'|(.*)\.0)\z", "$1$2")
