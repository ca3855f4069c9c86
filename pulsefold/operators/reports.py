"""Report each recording's output path, or the reason it was rejected."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.clock import format_hour_labels
from pulsefold.functions.identity import resolve_device_id, resolve_pin
from pulsefold.functions.paths import (
    flat_output_path,
    grouped_output_path,
    is_unsafe_output,
    is_unwritable_output,
)
from pulsefold.operators.groups import join_back

# Report consumers match on the exact text of these messages.
GROUPED_MESSAGES = {
    "missing_acc": "Incomplete file ---- Missing ACC data from %s",
    "missing_hr_data": "Incomplete file ---- Found HR group, but HR data is empty in %s",
    "missing_step_data": (
        "Incomplete file ---- Found step count group, but step count data is empty in %s"
    ),
}
FLAT_MESSAGES = {"ok": "Processed: %s"}


@dataclass(frozen=True)
class ReportFormat:
    """Layout-specific output naming rules and report messages."""

    details: Callable[
        [], dict[str, Column]
    ]  # validated header and path -> ID, output_file, etc.
    is_unsafe: Callable[
        [], Column
    ]  # detail columns -> whether the output name is unsafe
    messages: Mapping[str, str]

    def report(self, verdicts: DataFrame, path_col: str = "recording_id") -> DataFrame:
        """Return each recording's path, result, status, detail columns (if ok) and message.

        `path_col` names the source path column. If several recordings map to the same output file,
        the one whose path sorts first is kept and the rest are rejected as duplicates. `verdicts`
        is read twice.
        """
        candidates = self.claims(verdicts.withColumn("path", F.col(path_col)))
        accepted = candidates.filter("status = 'ok'")
        owners = accepted.groupBy("output_file").agg(F.min("path").alias("owner"))
        with_owner = join_back(candidates, owners, ["output_file"], "left")
        return self.reject(
            with_owner, F.expr("path != owner"), "duplicate_output"
        ).select("recording_id", "path", "result", "status", *self.details(), "message")

    def claims(self, verdicts: DataFrame) -> DataFrame:
        """Add report columns and reject unsafe names, without checking for duplicate outputs."""
        candidates = verdicts.withColumns(self.details())
        return self.reject(candidates, self.is_unsafe(), "unsafe_output_name")

    def reject_unwritable(self, report: DataFrame) -> DataFrame:
        return self.reject(report, is_unwritable_output("output_file"), "unwritable")

    def reject(self, report: DataFrame, condition: Column, reason: str) -> DataFrame:
        """Set the status to `reason` for recordings that are currently ok and match `condition`."""
        is_ok = F.expr("status = 'ok'")
        messages = (
            F.when(F.col("status") == status, F.format_string(template, "path"))
            for status, template in self.messages.items()
        )
        updated = report.withColumn(
            "status", F.coalesce(F.when(is_ok & condition, reason), "status")
        )
        return updated.withColumns(
            {name: F.when(is_ok, F.col(name)) for name in self.details()}
            | {"result": F.when(is_ok, "success").otherwise("error")}
            | {"message": F.coalesce(*messages)}
        )


def _grouped_details() -> dict[str, Column]:
    pwid = resolve_pin("id_kind", "id_text")
    first_hour, _ = format_hour_labels("first_minute")
    output_file = grouped_output_path("output_path", pwid, "first_minute")
    return {"pwid": pwid, "first_hour": first_hour, "output_file": output_file}


def _flat_details() -> dict[str, Column]:
    output_file = flat_output_path("path", "output_path")
    return {"deviceid": resolve_device_id("id_text"), "output_file": output_file}


GROUPED_REPORT_FORMAT = ReportFormat(
    _grouped_details,
    lambda: F.col("pwid").contains("/") | is_unsafe_output("output_file"),
    GROUPED_MESSAGES,
)
FLAT_REPORT_FORMAT = ReportFormat(
    _flat_details, lambda: is_unsafe_output("output_file"), FLAT_MESSAGES
)
