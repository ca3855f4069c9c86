"""Schemas and readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Job input: a folder of `<name>.parquet` tables, or a mapping of table name to DataFrame.
Tables = str | Mapping[str, DataFrame]

_UPLOADED_FILE_SCHEMA = """
    file_id bigint, path string, uploaded_at timestamp, output_path string, open_error string,
    attrs array<struct<name: string, kind: string, text: string>>"""

_HEADER_SCHEMA = """
    recording_id string, id_kind string, id_text string, output_path string,
    lengths_match boolean, decode_error string"""

SCHEMAS = {
    # One row per upload, holding the file's attributes and datasets.
    "grouped_files": f"""{_UPLOADED_FILE_SCHEMA},
        channels array<struct<
            root: string, sensor: string, name: string, t: array<double>, readings: array<double>
        >>""",
    "flat_files": f"""{_UPLOADED_FILE_SCHEMA},
        timestamps array<double>, hr array<double>, steps array<double>,
        x array<double>, y array<double>, z array<double>""",
    # One header per decoded file.
    "grouped_recordings": f"""{_HEADER_SCHEMA},
        root_group string, has_acc_data boolean, has_hr boolean, has_hr_data boolean,
        has_steps boolean, has_step_data boolean, uploaded_at timestamp""",
    "flat_recordings": f"{_HEADER_SCHEMA}, missing_dataset string, uploaded_at timestamp",
    # One row per stored sample; t is in epoch seconds.
    "grouped_samples": "recording_id string, channel string, t double, value double",
    "flat_samples": """
        recording_id string, t double, heart_rate double, steps double,
        x double, y double, z double""",
    # Storage event notifications, one or more per upload.
    "uploads": "file_id bigint, path string, size_bytes bigint, uploaded_at timestamp",
    # Study participants.
    "wearers": """
        pwid string, site string, time_zone string, birth_year int,
        enrolled_on date, left_on date, deviceid string""",
    # Activity diary entries for flat recordings.
    "activity_labels": """
        label_id bigint, recording_id string, started_at timestamp, ended_at timestamp,
        activity string""",
}

# Raise maxFileAge: by default, Spark ignores files more than a week older than the newest one.
STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": 100_000,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, source: Tables, name: str) -> DataFrame:
    """Read the input table `name` with its declared schema."""
    if isinstance(source, Mapping):
        schema = StructType.fromDDL(SCHEMAS[name])
        return source[name].select(schema.names).to(schema)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_table_stream(
    spark: SparkSession, path: str, name: str, **options
) -> DataFrame:
    """Read the table `name` as a stream from Parquet files arriving under `path`."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS | options)
        .parquet(path)
    )
