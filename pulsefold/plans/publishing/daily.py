"""Publish both layouts to one day-partitioned minute table, with incremental daily refreshes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minute_to_timestamp,
    to_utc_date,
)
from pulsefold.functions.columns import alias_columns
from pulsefold.layouts import Layout, union_layouts
from pulsefold.operators.groups import broadcast_if_few
from pulsefold.sinks.change_log import ChangeLog
from pulsefold.sinks.tables import write_daily_table
from pulsefold.sources.tables import Tables
from pulsefold.storage import materialize, resolve_output_folder

_EPOCH = date(1970, 1, 1)


def publish_minute_table(
    spark: SparkSession,
    data: Tables,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the minutes of both layouts to the `minutes` table, partitioned by UTC day.

    If `day` is given, only that partition is overwritten, using that day's samples and the verdicts
    stored by earlier runs. A recording is revalidated against all its samples only if it is new, or
    if its header or its samples for that day have changed. Always returns the full stored table.
    """
    folder = resolve_output_folder(spark, output_dir)

    def build_minutes(layout: Layout) -> DataFrame:
        downsampler = _DailyDownsampler(layout, spark, data, folder)
        return (
            downsampler.all_minutes() if day is None else downsampler.minutes_on(day)
        ).select(
            "recording_id",
            *alias_columns(
                minute=epoch_minute_to_timestamp("epoch_minute"),
                day=_utc_day_column(),
                device_id=layout.document.identity,
            ),
            *layout.measures,
        )

    return write_daily_table(union_layouts(build_minutes), folder, "minutes", day)


def filter_samples_by_day(samples: DataFrame, day: date) -> DataFrame:
    """Filter samples to one UTC day, using a predicate that can be pushed down to the scan."""
    start = (day - _EPOCH).total_seconds()
    return samples.filter(
        (F.col("t") >= start) & (F.col("t") < start + 60 * MINUTES_PER_DAY)
    )


class _DailyDownsampler:
    """Downsamples one layout and stores each verdict with input digests for change detection."""

    def __init__(self, layout: Layout, spark: SparkSession, data: Tables, folder: str):
        self.layout = layout
        self.samples = layout.read(spark, data, "samples")
        self.headers = layout.read(spark, data, "recordings").selectExpr(
            "*", "xxhash64(*) AS header_digest"
        )
        schema = f"""recording_id string, {layout.verdict_schema},
                     header_digest bigint, day_digests map<date, bigint>"""
        path = f"{folder}/{layout.name}_verdicts"
        self.verdicts = ChangeLog(spark, path, schema, ["recording_id"])

    def all_minutes(self) -> DataFrame:
        minute_aggs = materialize(self.layout.tally(self.samples))
        return self.layout.minutes(minute_aggs, self._judge(minute_aggs, self.headers))

    def minutes_on(self, day: date) -> DataFrame:
        minute_aggs = materialize(
            self.layout.tally(filter_samples_by_day(self.samples, day))
        )
        changed_headers = materialize(self._changed_headers(minute_aggs, day))
        if not changed_headers.isEmpty():
            changed_ids = broadcast_if_few(changed_headers.select("recording_id"))
            affected_samples = self.samples.join(
                changed_ids, "recording_id", "left_semi"
            )
            self._judge(
                materialize(self.layout.tally(affected_samples)), changed_headers
            )

        day_start = (day - _EPOCH).days * MINUTES_PER_DAY
        clipped_bounds = {
            "first_minute": F.greatest("first_minute", F.lit(day_start)),
            "last_minute": F.least(
                "last_minute", F.lit(day_start + MINUTES_PER_DAY - 1)
            ),
        }
        verdicts = self.verdicts.read(within=self.headers.select("recording_id"))
        return self.layout.minutes(
            minute_aggs,
            verdicts.withColumns(clipped_bounds).filter("first_minute <= last_minute"),
        )

    def _changed_headers(self, minute_aggs: DataFrame, day: date) -> DataFrame:
        stored_digests = self.verdicts.read().select(
            "recording_id",
            *alias_columns(
                old_header="header_digest", old_day=F.col("day_digests")[day]
            ),
        )
        return (
            self.headers.join(stored_digests, "recording_id", "left")
            .join(_compute_daily_digests(minute_aggs), "recording_id", "left")
            .filter("NOT (header_digest <=> old_header AND digest <=> old_day)")
            .select(self.headers.columns)
        )

    def _judge(self, minute_aggs: DataFrame, headers: DataFrame) -> DataFrame:
        digests = (
            _compute_daily_digests(minute_aggs)
            .groupBy("recording_id")
            .agg(
                *alias_columns(
                    day_digests="map_from_entries(collect_list(struct(day, digest)))"
                )
            )
        )
        verdicts = self.layout.verdicts(minute_aggs, headers).join(
            digests, "recording_id", "left"
        )
        return self.verdicts.upsert(verdicts, self.verdicts.next_batch())


def _compute_daily_digests(minute_aggs: DataFrame) -> DataFrame:
    return (
        minute_aggs.filter("epoch_minute IS NOT NULL")
        .groupBy("recording_id", _utc_day_column().alias("day"))
        .agg(F.bit_xor(F.xxhash64(*minute_aggs.columns)).alias("digest"))
    )


def _utc_day_column() -> Column:
    return to_utc_date(F.col("epoch_minute") * 60)
