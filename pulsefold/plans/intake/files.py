"""Decode uploaded files into header and sample tables."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.layouts import FLAT, GROUPED, Layout
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import resolve_output_folder


def grouped_file_manifest(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write each grouped upload's pin, root group and channels to `grouped_headers`."""
    return _write_manifest(GROUPED, spark, data, output_dir)


def flat_file_manifest(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write each flat upload's device id and dataset status to `flat_headers`."""
    return _write_manifest(FLAT, spark, data, output_dir)


def ingest_grouped_files(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Decode grouped uploads into the long table `grouped_file_samples`, one row per sample."""
    samples = GROUPED.scan(GROUPED.read(spark, data, "files"))
    return write_table(
        samples, resolve_output_folder(spark, output_dir), "grouped_file_samples"
    )


def ingest_flat_files(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Decode flat uploads into the wide table `flat_file_samples`, one row per array index.

    Uploads with decode errors, missing arrays or mismatched array lengths are quarantined in
    `flat_files_set_aside`.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    files = FLAT.read(spark, data, "files")
    is_invalid = (
        "coalesce(decode_error, missing_dataset) IS NOT NULL OR NOT lengths_match"
    )
    write_table(
        FLAT.manifest(files).filter(is_invalid), output_folder, "flat_files_set_aside"
    )
    return write_table(FLAT.scan(files), output_folder, "flat_file_samples")


def _write_manifest(
    layout: Layout, spark: SparkSession, data: Tables, output_dir: str | None
) -> DataFrame:
    headers = layout.manifest(layout.read(spark, data, "files"))
    headers = headers.drop("uploaded_at", "output_path")
    return write_table(
        headers, resolve_output_folder(spark, output_dir), f"{layout.name}_headers"
    )
