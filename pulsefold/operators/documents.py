"""Build a recording's JSON document: its identifier, units and time-ordered minute records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.clock import iso_minute
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.json_text import (
    json_ascii_string,
    json_decimal,
    format_json_integer,
    format_json_object,
    build_json_fragments,
    json_string,
)
from pulsefold.operators.readings import AXES

INDENT = 2

# Metadata shared by all documents. Each layout adds its own acceleration unit.
DEVICE_NAME = "Pixel Watch"
FORMAT_VERSION = "1.0"
UNITS = {"heartRate": "bpm", "stepCount": "count"}


@dataclass(frozen=True)
class DocumentFormat:
    """Layout-specific settings for JSON documents."""

    identity: str
    acceleration_unit: str
    record: Callable[[], dict]

    def shape(self, data: list[Column]) -> dict:
        """Return the document structure for `data`, using `quoted_identity` as the identifier."""
        units = {**UNITS, "acceleration": self.acceleration_unit}
        return {
            self.identity: F.col("quoted_identity"),
            "device": DEVICE_NAME,
            "metadata": {"version": FORMAT_VERSION, "units": units},
            "data": data,
        }


def _record(**nested: dict) -> dict:
    return {
        "timestamp": F.concat(F.lit('"'), iso_minute("epoch_minute"), F.lit('"')),
        "heart_rate": format_json_integer("heart_rate"),
        **nested,
        "step_count": format_json_integer("step_count"),
    }


def nest_acceleration() -> dict:
    """Return a minute record with the three axes nested under `acceleration`."""
    return _record(acceleration={axis: json_decimal(axis) for axis in AXES})


GROUPED_DOCUMENT = DocumentFormat("pwid", "mg", _record)
FLAT_DOCUMENT = DocumentFormat("deviceid", "m/s2", nest_acceleration)


def order_records(minutes: DataFrame, record: Column) -> DataFrame:
    """Collect each minute's `record` into a time-ordered `data` array per recording."""
    entries = F.collect_list(F.struct("epoch_minute", record.alias("record")))
    return minutes.groupBy("recording_id").agg(
        F.sort_array(entries)["record"].alias("data")
    )


def compact_documents(
    minutes: DataFrame, report: DataFrame, fmt: DocumentFormat
) -> DataFrame:
    """Return the output_file and compact JSON document for each published recording."""
    records = order_records(minutes, format_json_object(fmt.record()))
    document = format_json_object(fmt.shape([F.concat_ws(",", "data")]))
    return (
        _published(report, json_string(fmt.identity))
        .join(records, "recording_id", "left")
        .select("recording_id", "output_file", document.alias("document"))
    )


def indented_parts(
    minutes: DataFrame, report: DataFrame, fmt: DocumentFormat
) -> DataFrame:
    """Render indented JSON documents as one fragment per minute, for `write_named_files`.

    The first fragment opens the document and the last closes it, so a file of any length can be
    written without assembling it in memory.
    """
    margin = " " * 2 * INDENT
    record = format_json_object(fmt.record(), INDENT, margin)
    *opening, _, closing = build_json_fragments(fmt.shape([record]), INDENT)
    fragment = F.concat(
        F.when(F.col("is_first"), F.concat(*opening)).otherwise(f",\n{margin}"),
        record,
        F.when(F.col("is_last"), closing).otherwise(""),
    )
    text = F.nvl2("epoch_minute", fragment, format_json_object(fmt.shape([]), INDENT))

    recording_window = Window.partitionBy("recording_id").orderBy("epoch_minute")
    boundary_flags = alias_columns(
        is_first=F.lag("epoch_minute").over(recording_window).isNull(),
        is_last=F.lead("epoch_minute").over(recording_window).isNull(),
    )
    return (
        _published(report, json_ascii_string(fmt.identity))
        .join(minutes, "recording_id", "left")
        .select("*", *boundary_flags)
        .select(
            "recording_id", "output_file", "epoch_minute", text.alias("text"), "is_last"
        )
        .withColumnRenamed("epoch_minute", "position")
    )


def _published(report: DataFrame, quoted_identity: Column) -> DataFrame:
    """Select the recordings to publish.

    The merge hint stops Spark from broadcasting the minutes, whose size it underestimates from
    their Parquet files.
    """
    return (
        report.filter("status = 'ok'")
        .select("recording_id", "output_file", quoted_identity.alias("quoted_identity"))
        .hint("merge")
    )
