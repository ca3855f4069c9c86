"""Upload discovery and reconciliation from storage notifications, and upload latency reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import to_epoch_seconds, to_utc_date
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.paths import is_grouped_path, parse_upload_path
from pulsefold.layouts import LAYOUTS, Layout, union_layouts
from pulsefold.operators.quantiles import aggregate_with_quantiles
from pulsefold.operators.readings import timed
from pulsefold.sources.tables import Tables, read_table
from pulsefold.storage import materialize

# A fixed default keeps output names stable across reruns. Pass the actual time to distinguish runs.
DEFAULT_RUN_TIME = datetime(2024, 1, 2, 3, 4, 5)


def discover_recordings(spark: SparkSession, data: Tables) -> DataFrame:
    """List each uploaded path once per layout that accepts its extension.

    file_id and size_bytes come from the path's latest upload; versions counts its uploads.
    """
    matching_layouts = [
        F.when(layout.accepts("path"), name) for name, layout in LAYOUTS.items()
    ]
    return (
        read_table(spark, data, "uploads")
        .filter(is_grouped_path("path"))
        .distinct()
        .groupBy("path")
        .agg(
            *alias_columns(
                newest="max(struct(uploaded_at, file_id, size_bytes))",
                versions="count(*)",
            )
        )
        .select(
            "path",
            F.explode(F.array_compact(F.array(*matching_layouts))).alias("layout"),
            "newest.file_id",
            "newest.size_bytes",
            "versions",
        )
    )


def parse_upload_paths(
    spark: SparkSession, data: Tables, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Derive the device, the folder's wearer id and a flat JSON name from each uploaded path."""
    paths = read_table(spark, data, "uploads").select("path").distinct()
    return paths.select("path", *parse_upload_path("path", run_time))


def upload_reconciliation(spark: SparkSession, data: Tables) -> DataFrame:
    """Classify each recording path as landed, waiting to be decoded, or missing.

    `announced` counts uploads with a storage notification, so 0 means notifications were lost.
    """
    notified_paths = (
        read_table(spark, data, "uploads")
        .groupBy("path")
        .agg(
            *alias_columns(
                announced="count(DISTINCT file_id)", last_announced="max(uploaded_at)"
            )
        )
    )

    def read_received_paths(layout: Layout) -> DataFrame:
        ingested = layout.read(spark, data, "recordings").selectExpr(
            "recording_id", "true"
        )
        pending = layout.read(spark, data, "files").selectExpr(
            "path", "false AS landed"
        )
        return pending.union(ingested)

    received_paths = (
        union_layouts(read_received_paths)
        .groupBy("path")
        .agg(*alias_columns(landed="bool_or(landed)"))
    )
    return (
        notified_paths.join(received_paths, "path", "full")
        .filter(F.col("landed").isNotNull() | is_grouped_path("path"))
        .selectExpr(
            "path",
            "nvl2(landed, if(landed, 'landed', 'waiting'), 'missing') AS state",
            "coalesce(announced, 0) AS announced",
            "last_announced",
        )
    )


def upload_delays(
    spark: SparkSession, data: Tables, late_after: int = 86_400
) -> DataFrame:
    """Summarize the delay in seconds from a recording's last sample to upload, per layout and day.

    The day is the date of the last sample, so the report shows when a day's data is complete.
    """

    def compute_delays(layout: Layout) -> DataFrame:
        samples = timed(layout.read(spark, data, "samples"))
        end_times = samples.groupBy("recording_id").agg(F.max("t").alias("last_t"))
        return end_times.join(
            layout.read(spark, data, "recordings"), "recording_id"
        ).select(
            *alias_columns(
                day=to_utc_date("last_t"),
                delay=to_epoch_seconds("uploaded_at") - F.col("last_t"),
            )
        )

    summary = aggregate_with_quantiles(
        materialize(union_layouts(compute_delays)),
        ["layout", "day"],
        alias_columns(
            recordings="count(*)",
            late=f"count_if(delay > {late_after})",
            longest="max(delay)",
        ),
        {"median_delay": ("delay", 0.5), "p95_delay": ("delay", 0.95)},
    )
    return summary.selectExpr("* EXCEPT (longest)", "longest AS max_delay")
