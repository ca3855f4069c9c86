"""Publish each accepted recording as a named JSON document and report every recording's status.

Documents are written to `documents/<layout>/<output_file>` in the output folder with two-space
indentation, and the report to the `<layout>_run_report` table. A rerun overwrites both. The report
also records whether each document was `written` and, if an accepted one was not, the reason in
`refusal`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import iso_minute
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import FLAT, GROUPED, Layout, union_layouts
from pulsefold.operators.documents import compact_documents
from pulsefold.operators.grouped import MINUTE_KEY
from pulsefold.operators.groups import BROADCAST_LIMIT, newest_per_path
from pulsefold.plans.intake.hdf5_folder import ingest_hdf5_folder
from pulsefold.sinks.document_folder import DocumentFolder
from pulsefold.sinks.tables import write_table
from pulsefold.sources.documents import (
    parse_documents,
    read_document_files,
    read_document_lines,
)
from pulsefold.sources.hdf5 import Opener, open_with_h5py
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder

_CONTROL_TOTAL_COLUMNS = ("records", "heart_rate_sum", "step_sum")


def grouped_files_to_json(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Convert the latest upload of each .h5 or .hdf5 path to a grouped document.

    Returns a report with control totals per document: record count, heart rate sum and step sum.
    """
    report = _convert_files_to_json(GROUPED, spark, data, output_dir, check_names=True)
    return report.select(
        "path",
        "status",
        "pwid",
        "first_hour",
        "output_file",
        *_CONTROL_TOTAL_COLUMNS,
        "message",
    )


def flat_files_to_json(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Convert the latest upload of each .hdf5 path to a flat document.

    Returns a report with control totals per document: record count, heart rate sum and step sum.
    """
    return _convert_files_to_json(
        FLAT, spark, data, output_dir, check_names=False
    ).select(
        "path",
        "status",
        "deviceid",
        "output_file",
        *_CONTROL_TOTAL_COLUMNS,
        "first_minute",
        "message",
    )


def hdf5_folder_to_json(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    opener: Opener = open_with_h5py,
    layout: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Convert a directory tree of HDF5 files to a mirrored tree of documents and return a report.

    See `ingest_hdf5_folder` for `layout` and `files`.
    """
    folder = resolve_output_folder(spark, output_dir)
    ingest_hdf5_folder(spark, root, folder, opener, layout=layout, files=files)
    return write_documents(spark, folder, folder)


def write_documents(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Publish the decoded recordings of both layouts, and return the combined run report."""
    folder = resolve_output_folder(spark, output_dir)
    return union_layouts(
        lambda layout: _export(layout, spark, data, folder)[1].drop("path")
    )


def export_grouped_documents(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Publish the decoded grouped recordings, and return each one's file name and compact JSON."""
    minutes, report = _export(
        GROUPED, spark, data, resolve_output_folder(spark, output_dir)
    )
    return compact_documents(minutes, report, GROUPED.document)


def export_flat_documents(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Publish the decoded flat recordings, and return each one's file name and compact JSON."""
    minutes, report = _export(
        FLAT, spark, data, resolve_output_folder(spark, output_dir)
    )
    return compact_documents(minutes, report, FLAT.document)


def grouped_run_report(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Report each grouped recording's wearer, first hour and file name, or its rejection reason."""
    return _build_and_write_report(GROUPED, spark, data, output_dir).drop(
        "path", "message"
    )


def flat_run_report(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Report each flat recording's device id and file name, or its rejection reason."""
    return _build_and_write_report(FLAT, spark, data, output_dir).drop("path")


def load_published_documents(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Archive the documents of both layouts as JSON Lines, and load that archive as minute rows.

    The archive holds many documents per file, so it is much cheaper to store and scan than one
    file per document.
    """
    folder = resolve_output_folder(spark, output_dir)

    def build_documents(layout: Layout) -> DataFrame:
        return compact_documents(
            *_build_from_decoded_tables(layout, spark, data), layout.document
        )

    archive_path = f"{folder}/document_archive"
    union_layouts(build_documents).select("document").write.mode("overwrite").text(
        archive_path
    )
    return _load(read_document_lines(spark, archive_path), folder)


def load_document_folder(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory tree of named JSON documents of both layouts as minute rows.

    If `root` is a publishing job's `documents` folder, stale documents are skipped.
    """
    stale_paths = DocumentFolder(spark, root).stale_documents().toDF("path")
    return _load(
        read_document_files(spark, root, stale_paths),
        resolve_output_folder(spark, output_dir),
    )


def convert_uploads(
    layout: Layout,
    files: DataFrame,
    selected: DataFrame,
    folder: str,
    check_names: bool,
) -> DataFrame:
    """Publish the `files` whose file_id is in `selected`, using the output_path from `selected`.

    Returns their report with control totals. With `check_names`, an invalid file name marks the
    upload as `unwritable`; otherwise the failure is only reported in the `refusal` column.
    """
    # Above the broadcast limit, a semi-join would shuffle the sample arrays, so rely on the header
    # join below to filter out unselected files.
    if selected.count() <= BROADCAST_LIMIT:
        selected = F.broadcast(selected)
        files = files.join(selected, "file_id", "left_semi")
    headers, samples = layout.unpack(files)
    headers = headers.drop("output_path").join(
        selected.select("file_id", "output_path"), "file_id"
    )
    minutes, report = _build_minutes_and_report(layout, headers, samples, "path")
    if check_names:
        report = layout.naming.reject_unwritable(report)

    totals = minutes.groupBy("recording_id").agg(
        *alias_columns(
            status="'ok'",
            records="count(*)",
            heart_rate_sum="try_sum(heart_rate)",
            step_sum="try_sum(step_count)",
            first_minute=iso_minute(F.min("epoch_minute")),
        )
    )
    return (
        _write_files(layout, minutes, report, folder)
        .join(totals, ["recording_id", "status"], "left")
        .withColumn("records", F.expr("if(status = 'ok', coalesce(records, 0), NULL)"))
        .withColumnRenamed("recording_id", "file_id")
    )


def _load(raw_documents: DataFrame, folder: str) -> DataFrame:
    minutes, invalid_documents = parse_documents(raw_documents)
    write_table(invalid_documents, folder, "document_quarantine")
    return minutes


def _build_minutes_and_report(
    layout: Layout,
    recordings: DataFrame,
    samples: DataFrame,
    path_column: str = "recording_id",
) -> tuple[DataFrame, DataFrame]:
    """Build the minute rows and the report of output file names in a single scan of the samples."""
    minute_aggs = materialize(layout.tally(samples))
    verdicts = materialize(layout.verdicts(minute_aggs, recordings))
    minutes = layout.minutes(minute_aggs, verdicts).select(
        *MINUTE_KEY, *layout.measures
    )
    return materialize(minutes), layout.naming.report(verdicts, path_column)


def _build_from_decoded_tables(
    layout: Layout, spark: SparkSession, data: Tables
) -> tuple[DataFrame, DataFrame]:
    recordings, samples = (
        layout.read(spark, data, name) for name in ("recordings", "samples")
    )
    return _build_minutes_and_report(layout, recordings, samples)


def _write_files(
    layout: Layout, minutes: DataFrame, report: DataFrame, folder: str
) -> DataFrame:
    documents = DocumentFolder(report.sparkSession, f"{folder}/documents")
    return documents.publish(layout, minutes, report)


def _write_report(layout: Layout, report: DataFrame, folder: str) -> DataFrame:
    return write_table(report, folder, f"{layout.name}_run_report")


def _build_and_write_report(
    layout: Layout, spark: SparkSession, data: Tables, output_dir: str | None
) -> DataFrame:
    report = layout.naming.report(materialize(layout.read_verdicts(spark, data)))
    return _write_report(layout, report, resolve_output_folder(spark, output_dir))


def _export(
    layout: Layout, spark: SparkSession, data: Tables, folder: str
) -> tuple[DataFrame, DataFrame]:
    minutes, report = _build_from_decoded_tables(layout, spark, data)
    return minutes, _write_report(
        layout, _write_files(layout, minutes, report, folder), folder
    )


def _convert_files_to_json(
    layout: Layout,
    spark: SparkSession,
    data: Tables,
    output_dir: str | None,
    check_names: bool,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    files = layout.read(spark, data, "files").filter(layout.accepts("path"))
    latest_uploads = materialize(
        newest_per_path(files).select("file_id", "output_path")
    )
    report = convert_uploads(layout, files, latest_uploads, folder, check_names)
    return _write_report(layout, report, folder)
