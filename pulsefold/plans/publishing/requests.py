"""Convert only the files that a caller requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.paths import parse_upload_path
from pulsefold.layouts import Layout, union_layouts
from pulsefold.operators.groups import first_per_group
from pulsefold.plans.intake.uploads import DEFAULT_RUN_TIME, discover_recordings
from pulsefold.plans.publishing.documents import convert_uploads
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder

# Failure reason for a request whose file is missing or does not match the requested layout.
_MISMATCH_REASON_SQL = """CASE
    WHEN file_id IS NULL THEN 'not_found'
    WHEN open_error IS NOT NULL THEN 'unreadable'
    WHEN layout = 'grouped' THEN 'missing_acc'
    WHEN layout = 'flat' THEN 'missing_dataset'
    ELSE 'unknown_layout'
END"""


def convert_listed_files(
    spark: SparkSession,
    data: Tables,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Convert only the files listed in `requests`, and return a result for each request.

    A request has a path, a layout and an output_path (a file name for the grouped layout, a
    directory for the flat layout). The layout is never inferred. Each path resolves to its latest
    upload. Requests are deduplicated by path and layout, keeping the minimum output_path. By
    default, every recording with an upload notification is requested under each layout that its
    extension allows.

    The results are also written to `request_report`.
    """
    folder = resolve_output_folder(spark, output_dir)
    requests = _read_notified_uploads(spark, data) if requests is None else requests
    uploads = union_layouts(
        lambda layout: layout.read(spark, data, "files")
    ).selectExpr("path", "file_id", "uploaded_at", "open_error", "layout AS stored_as")
    latest_first = [F.desc("uploaded_at"), F.desc("file_id"), "stored_as"]
    resolved_requests = materialize(
        requests.groupBy("path", "layout")
        .agg(F.min("output_path").alias("output_path"))
        .join(first_per_group(uploads, ["path"], latest_first), "path", "left")
    )

    def convert_layout(layout: Layout) -> DataFrame:
        selected = resolved_requests.filter(
            f"layout = '{layout.name}' AND stored_as = layout"
        )
        files = layout.read(spark, data, "files")
        report = convert_uploads(layout, files, selected, folder, check_names=True)
        return report.withColumnRenamed(layout.document.identity, "device_id")

    failed = resolved_requests.filter("(layout = stored_as) IS NOT TRUE").select(
        "path",
        "layout",
        "file_id",
        *alias_columns(status=_MISMATCH_REASON_SQL, result="'error'", written="false"),
    )
    results = union_layouts(convert_layout).unionByName(
        failed, allowMissingColumns=True
    )
    return write_table(results, folder, "request_report").select(
        "path", "layout", "file_id", "status", "device_id", "output_file", "records"
    )


def _read_notified_uploads(spark: SparkSession, data: Tables) -> DataFrame:
    return (
        discover_recordings(spark, data)
        .select("path", "layout", *parse_upload_path("path", DEFAULT_RUN_TIME))
        .selectExpr("*", "if(layout = 'flat', folder_id, file_name) AS name")
        .selectExpr("path", "layout", "layout || '/' || name AS output_path")
    )
