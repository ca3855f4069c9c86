"""Validate each recording independently so that one bad file never fails the batch."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.functions.clock import to_epoch_seconds, to_utc_date
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import FLAT, GROUPED, Layout, union_layouts
from pulsefold.sinks.tables import write_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder


def validate_grouped(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Report each grouped recording's first error; write rejected headers to `grouped_quarantine`."""
    return _validate(GROUPED, spark, data, output_dir)


def validate_flat(
    spark: SparkSession, data: Tables, output_dir: str | None = None
) -> DataFrame:
    """Report each flat recording's first error; write rejected headers to `flat_quarantine`."""
    return _validate(FLAT, spark, data, output_dir)


def intake_summary(spark: SparkSession, data: Tables) -> DataFrame:
    """Count recordings and samples per layout, UTC upload day and status, with subtotals.

    Rolled-up columns contain `all`. `share` is the row's fraction of all recordings with the same
    layout and day.
    """
    validation_results = union_layouts(
        lambda layout: layout.read_verdicts(spark, data).select(
            to_utc_date(to_epoch_seconds("uploaded_at")).cast("string").alias("day"),
            "status",
            "samples",
        )
    )
    keys = ["layout", "day", "status"]
    totals = (
        validation_results.groupingSets(
            [keys, ["layout", "status"], ["layout"], []], *keys
        )
        .agg(*alias_columns(recordings="count(*)", samples="sum(samples)"))
        .fillna("all", keys)
    )
    group_total_sql = "sum(recordings) OVER (PARTITION BY layout, day, status = 'all')"
    return totals.filter("recordings > 0").selectExpr(
        "*", f"recordings / {group_total_sql} AS share"
    )


def _validate(
    layout: Layout, spark: SparkSession, data: Tables, output_dir: str | None
) -> DataFrame:
    validation_results = materialize(layout.read_verdicts(spark, data))
    rejected = validation_results.filter("status != 'ok'")
    write_table(
        rejected, resolve_output_folder(spark, output_dir), f"{layout.name}_quarantine"
    )
    return validation_results.select("recording_id", "status", "samples")
