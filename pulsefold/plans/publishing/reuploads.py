"""Merge re-uploaded files into a stored minute table."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.functions.clock import iso_minute
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import GROUPED
from pulsefold.operators.changes import diff_rows
from pulsefold.sinks.change_log import ChangeLog
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder


def merge_reuploaded_minutes(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Store each path's first accepted grouped upload, merge its latest, and return the changes."""
    folder = resolve_output_folder(spark, output_dir)
    headers, samples = GROUPED.unpack(GROUPED.read(spark, data, "files"))
    minute_aggs = materialize(GROUPED.tally(samples))
    verdicts = GROUPED.verdicts(minute_aggs, headers)
    minutes = GROUPED.minutes(minute_aggs, verdicts, ["file_id", "path", "uploaded_at"])
    minutes = materialize(
        minutes.select(
            "file_id",
            "uploaded_at",
            "path",
            iso_minute("epoch_minute").alias("timestamp"),
            *GROUPED.measures,
        )
    )
    versions = (
        minutes.select("path", "uploaded_at", "file_id")
        .distinct()
        .groupBy("path")
        .agg(
            *alias_columns(
                oldest="min(struct(uploaded_at, file_id)).file_id",
                newest="max(struct(uploaded_at, file_id)).file_id",
            )
        )
    )

    def get_minutes(uploads: DataFrame) -> DataFrame:
        return minutes.join(uploads, "file_id", "left_semi").drop(
            "file_id", "uploaded_at"
        )

    baseline = get_minutes(versions.selectExpr("oldest AS file_id"))
    updates = get_minutes(
        versions.filter("newest != oldest").selectExpr("newest AS file_id")
    )
    open_minutes_table(spark, folder).upsert(baseline, batch_id=0)
    return merge_minutes(updates, folder, merge_id=1)


def open_minutes_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Open the minute table used as the merge target."""
    schema = "path string, timestamp string, heart_rate bigint, step_count bigint"
    return ChangeLog(spark, f"{folder}/minutes", schema, ["path", "timestamp"])


def merge_minutes(minutes: DataFrame, folder: str, merge_id: int) -> DataFrame:
    """Replace all stored rows for the paths in `minutes`, and write the resulting changes.

    `merge_id` must increase with each merge. To complete an interrupted merge, rerun it with the
    same `merge_id`; until then, readers see the previous version of the table.
    """
    table = open_minutes_table(minutes.sparkSession, folder)
    existing = table.read(before=merge_id, within=minutes.select("path").distinct())
    changes = materialize(diff_rows(existing, minutes, table.key))
    table.apply(changes, merge_id)
    diff_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in GROUPED.measures
        for side in ("old", "new")
    ]
    return write_table(
        changes.selectExpr(*table.key, "change", *diff_exprs),
        folder,
        f"minute_changes_{merge_id}",
    )
