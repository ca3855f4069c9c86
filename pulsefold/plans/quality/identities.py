"""Wearer identity checks for recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.identity import plain_pin, resolve_pin
from pulsefold.functions.paths import (
    INVALID_FOLDER,
    extract_folder_id,
    strip_whitespace,
    extract_watch,
)
from pulsefold.operators.components import connected_components
from pulsefold.operators.groups import join_back
from pulsefold.operators.timeline import get_recording_wearers
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize

_PIN_STATUS_SQL = f"""CASE
    WHEN folder_id = '{INVALID_FOLDER}' THEN 'no_folder'
    WHEN plain_pin IS NULL OR plain_pin = '' THEN 'no_pin'
    WHEN pwid = folder_id THEN 'match'
    WHEN plain_pin = folder_id THEN 'recoverable'
    ELSE 'conflict'
END"""


def pin_folder_check(spark: SparkSession, data: Tables) -> DataFrame:
    """Compare each grouped recording's pin with the id in its upload folder.

    `recoverable` means that they differ only because of padding or the pin's stored type.
    """
    identities = read_table(spark, data, "grouped_recordings").select(
        "recording_id",
        *alias_columns(
            pwid=resolve_pin("id_kind", "id_text"),
            folder_id=extract_folder_id(strip_whitespace("recording_id")),
            plain_pin=plain_pin("id_text"),
        ),
    )
    return identities.select("*", *alias_columns(verdict=_PIN_STATUS_SQL))


def linked_identities(spark: SparkSession, data: Tables) -> DataFrame:
    """Group pins into connected components (`family`), linked transitively by shared watches.

    A component with multiple pins suggests a reassigned watch or a mistyped pin.
    """
    pin_watches = materialize(
        get_recording_wearers(read_table(spark, data, "grouped_recordings"))
        .groupBy("pwid", extract_watch("recording_id").alias("watch"))
        .count()
    )
    # Linking each pin to its watch's minimum pin gives the same components as linking all pairs.
    min_pins = (
        pin_watches.dropna(subset="watch")
        .groupBy("watch")
        .agg(F.min("pwid").alias("lead"))
    )
    pin_watches = materialize(join_back(pin_watches, min_pins, ["watch"], "left"))
    components = connected_components(pin_watches.selectExpr("pwid AS a", "lead AS b"))

    members = materialize(
        pin_watches.groupBy("pwid")
        .agg(*alias_columns(watches="count_if(pwid = lead)", recordings="sum(count)"))
        .join(components.withColumnRenamed("node", "pwid"), "pwid", "left")
        .withColumn("family", F.coalesce("root", "pwid"))
    )
    component_stats = members.groupBy("family").agg(
        *alias_columns(
            pins="count(*)", watches="sum(watches)", recordings="sum(recordings)"
        )
    )
    members_with_stats = join_back(
        members.select("pwid", "family"), component_stats, ["family"]
    )
    return members_with_stats.select("pwid", *component_stats.columns)
