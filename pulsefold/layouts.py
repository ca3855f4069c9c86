"""The two file layouts and their layout-specific processing steps.

A *grouped* file has one HDF5 group per sensor, each with its own timestamps. A *flat* file has six
parallel arrays. Jobs that differ only in these steps are written once and parameterized by layout.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from pulsefold.functions.identity import resolve_device_id, resolve_pin
from pulsefold.functions.paths import is_flat_path, is_grouped_path
from pulsefold.operators import flat, grouped
from pulsefold.operators.documents import (
    FLAT_DOCUMENT,
    GROUPED_DOCUMENT,
    DocumentFormat,
)
from pulsefold.operators.reports import (
    FLAT_REPORT_FORMAT,
    GROUPED_REPORT_FORMAT,
    ReportFormat,
)
from pulsefold.sources.file_rows import (
    flat_manifest,
    grouped_manifest,
    scan_flat,
    scan_grouped,
)
from pulsefold.sources.tables import SCHEMAS, Tables, read_table
from pulsefold.storage import materialize


@dataclass(frozen=True)
class Layout:
    name: str
    accepts: Callable[
        [str], Column
    ]  # path -> whether its extension matches this layout
    manifest: Callable[[DataFrame], DataFrame]  # uploads -> headers
    identify: Callable[[], Column]  # header -> published wearer or device id
    scan: Callable[[DataFrame], DataFrame]  # uploads -> samples
    tally: Callable[
        [DataFrame], DataFrame
    ]  # samples -> aggregates per recording and minute
    screen: Callable[
        [DataFrame], DataFrame
    ]  # samples -> cheapest aggregates for validation
    verdicts: Callable[
        ..., DataFrame
    ]  # aggregates, headers -> headers with a validation status
    minutes: Callable[
        ..., DataFrame
    ]  # aggregates, validated headers -> valid recordings' minutes
    naming: ReportFormat
    document: DocumentFormat
    measures: dict[str, str]  # published per-minute columns and their types

    @property
    def verdict_schema(self) -> str:
        """DDL schema of the `verdicts` columns `minutes` and `naming` need, except recording_id."""
        _, header_schema = SCHEMAS[f"{self.name}_recordings"].split(",", 1)
        return (
            f"{header_schema}, status string, first_minute bigint, last_minute bigint"
        )

    def read(self, spark: SparkSession, data: Tables, table: str) -> DataFrame:
        """Read this layout's `files`, `recordings` or `samples` table."""
        return read_table(spark, data, f"{self.name}_{table}")

    def read_verdicts(self, spark: SparkSession, data: Tables) -> DataFrame:
        """Return the recording headers in `data` with their validation status and sample count."""
        aggregates = self.screen(self.read(spark, data, "samples"))
        return self.verdicts(aggregates, self.read(spark, data, "recordings"))

    def read_minutes(
        self, spark: SparkSession, data: Tables, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return per-minute rows for the valid recordings in `data`, with header columns `keep`.

        If `data` is a mapping with a precomputed `tally` result under `<layout>_tallies`, that
        result is reused and the samples are not read.
        """
        aggregates = (
            data.get(f"{self.name}_tallies") if isinstance(data, Mapping) else None
        )
        if aggregates is None:
            aggregates = materialize(self.tally(self.read(spark, data, "samples")))
        validated_headers = self.verdicts(
            aggregates, self.read(spark, data, "recordings")
        )
        return self.minutes(aggregates, validated_headers, keep)

    def unpack(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse uploads into headers and samples. Paths can repeat, so recording_id is file_id."""
        headers = self.manifest(files).selectExpr("file_id AS recording_id", "*")
        return headers, self.scan(files).withColumnRenamed("file_id", "recording_id")


GROUPED = Layout(
    name="grouped",
    accepts=is_grouped_path,
    manifest=grouped_manifest,
    identify=partial(resolve_pin, "id_kind", "id_text"),
    scan=scan_grouped,
    tally=grouped.minute_tallies,
    screen=grouped.sample_tallies,
    verdicts=grouped.verdicts,
    minutes=grouped.minutes,
    naming=GROUPED_REPORT_FORMAT,
    document=GROUPED_DOCUMENT,
    measures={"heart_rate": "bigint", "step_count": "bigint"},
)

FLAT = Layout(
    name="flat",
    accepts=is_flat_path,
    manifest=flat_manifest,
    identify=partial(resolve_device_id, "id_text"),
    scan=scan_flat,
    tally=flat.minute_rollup,
    screen=flat.minute_rollup,
    verdicts=flat.verdicts,
    minutes=flat.minutes,
    naming=FLAT_REPORT_FORMAT,
    document=FLAT_DOCUMENT,
    measures={
        "heart_rate": "bigint",
        "x": "double",
        "y": "double",
        "z": "double",
        "step_count": "bigint",
    },
)

LAYOUTS = {layout.name: layout for layout in (GROUPED, FLAT)}


def union_layouts(build_df: Callable[[Layout], DataFrame]) -> DataFrame:
    """Union both layouts' rows by name, adding a `layout` column. Missing columns are null."""
    first_df, second_df = (
        build_df(layout).selectExpr(f"'{name}' AS layout", "*")
        for name, layout in LAYOUTS.items()
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)
