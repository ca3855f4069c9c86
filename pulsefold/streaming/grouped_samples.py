"""Streaming jobs for grouped samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import (
    MINUTES_PER_DAY,
    iso_minute,
    epoch_minute_to_timestamp,
)
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import is_finite
from pulsefold.operators import grouped
from pulsefold.operators.grouped import IN_SPAN, MAX_SPAN_MINUTES, MINUTE_KEY
from pulsefold.operators.intervals import cell_sessions, event_cells, merge_intervals
from pulsefold.operators.readings import filter_pulse_samples, timed
from pulsefold.operators.timeline import get_recording_wearers
from pulsefold.sources.tables import read_table
from pulsefold.storage import materialize
from pulsefold.streaming.job import StreamJob

_DAY_SQL = f"floor(epoch_minute / {MINUTES_PER_DAY}) AS day"


class GroupedMinutes(StreamJob):
    """Incrementally maintains `minutes` to match a batch downsampling of all samples received.

    Spans only grow and error flags are never cleared, so `spans` can track each recording's bounds
    and errors. A micro-batch recomputes only the minutes that have new samples or extend a span,
    and reads the partial aggregates in `tallies` only for the days containing those minutes.
    """

    source = "grouped_samples"
    delivery_run = 250

    def __init__(self, recordings: DataFrame, output_dir: str | None = None):
        super().__init__(recordings.sparkSession, output_dir)
        self.recordings = recordings
        self.tallies = self._table(
            "tallies", f"{grouped.TALLY_SCHEMA}, day bigint", key=[]
        )
        self.spans = self._table(
            "spans",
            """recording_id string, first_minute bigint, last_minute bigint,
               bad_time boolean, infinite_hr boolean, status string""",
            ["recording_id"],
        )
        self.minutes = self._table(
            "minutes",
            """recording_id string, epoch_minute bigint, pwid string,
               heart_rate bigint, step_count bigint""",
            MINUTE_KEY,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sorted_aggs = (
            grouped.minute_tallies(batch_df)
            .selectExpr("*", _DAY_SQL)
            .sortWithinPartitions("day")
        )
        batch_aggs = self.tallies.upsert(sorted_aggs, batch_id)
        merged_spans = materialize(self._widened(batch_aggs, batch_id))
        changed_minutes = materialize(_find_changed_minutes(batch_aggs, merged_spans))
        minute_aggs = materialize(self.tallies_of(changed_minutes, batch_id))

        infinite_hr_flags = minute_aggs.filter("infinite_hrs > 0").selectExpr(
            "recording_id", "true AS infinite"
        )
        spans = self.spans.upsert(
            merged_spans.join(infinite_hr_flags.distinct(), "recording_id", "left")
            .join(self.recordings, "recording_id")
            .withColumn("infinite_hr", F.expr("old.infinite_hr OR infinite"))
            .select(
                *merged_spans.drop("old").columns,
                "infinite_hr",
                *alias_columns(status=grouped.status()),
            ),
            batch_id,
        )
        valid_recordings = self.recordings.join(
            spans.filter("status = 'ok'"), "recording_id", "left_semi"
        )
        updates = grouped.measure(
            changed_minutes.join(valid_recordings, "recording_id"), minute_aggs
        )
        deletes = (
            merged_spans.filter("old.status = 'ok'")
            .join(spans.filter("status != 'ok'"), "recording_id", "left_semi")
            .select(
                "recording_id",
                _explode_minute_range("old.first_minute", "old.last_minute"),
            )
        )
        changes = updates.select(
            *MINUTE_KEY, "pwid", "heart_rate", "step_count"
        ).unionByName(deletes.withColumn("gone", F.lit(True)), allowMissingColumns=True)
        self.minutes.upsert(changes, batch_id, withdrawn="gone IS TRUE")

    def tallies_of(self, minutes: DataFrame, batch_id: int) -> DataFrame:
        """Merge the partial aggregates for `minutes` up to and including `batch_id`.

        Collecting the distinct days is safe because the supported time range has only 214,000.
        """
        days = [row.day for row in minutes.selectExpr(_DAY_SQL).distinct().collect()]
        partial_aggs = self.tallies.read(before=batch_id + 1, within=minutes)
        return grouped.add_tallies(partial_aggs.filter(F.col("day").isin(days)))

    def result(self) -> DataFrame:
        minutes = self.minutes.read().withColumn(
            "epoch_minute", iso_minute("epoch_minute")
        )
        return minutes.withColumnRenamed("epoch_minute", "timestamp")

    def _widened(self, batch_aggs: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated span and `bad_time` flag for each recording in the batch.

        The `old` column holds the recording's previous row in `spans`.
        """
        existing_spans = self.spans.read(
            before=batch_id, within=batch_aggs.select("recording_id").distinct()
        )
        return (
            batch_aggs.groupBy("recording_id")
            .agg(*grouped.span_findings())
            .join(
                existing_spans.selectExpr("recording_id", "struct(*) AS old"),
                "recording_id",
                "left",
            )
            .withColumns(
                {
                    "first_minute": F.least("first_minute", "old.first_minute"),
                    "last_minute": F.greatest("last_minute", "old.last_minute"),
                    "bad_time": F.expr("bad_time OR old.bad_time"),
                }
            )
        )


def _find_changed_minutes(batch_aggs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the minutes that have new samples or extend a span, excluding invalid spans."""
    spans = spans.filter(
        f"bad_time IS NOT TRUE AND last_minute - first_minute < {MAX_SPAN_MINUTES}"
    )
    leading_minutes = _explode_minute_range(
        "first_minute", "coalesce(old.first_minute - 1, last_minute)"
    )
    trailing_minutes = _explode_minute_range("old.last_minute + 1", "last_minute")
    updated_minutes = batch_aggs.join(spans.select("old.*"), "recording_id").filter(
        IN_SPAN
    )
    return (
        updated_minutes.select(MINUTE_KEY)
        .union(spans.select("recording_id", leading_minutes))
        .union(spans.select("recording_id", trailing_minutes))
    )


def _explode_minute_range(start_expr: str, end_expr: str) -> Column:
    range_expr = (
        f"if({start_expr} <= {end_expr}, sequence({start_expr}, {end_expr}), NULL)"
    )
    return F.expr(f"explode({range_expr}) AS epoch_minute")


class SlidingActivity(StreamJob):
    """Maintains `activity`: step and heart rate aggregates over windows that slide by one minute."""

    source = "grouped_samples"
    delivery_run = 250

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, minutes: int = 5
    ):
        super().__init__(spark, output_dir)
        self.width = f"{minutes} minutes"
        self.activity = self._table(
            "activity",
            """recording_id string, window_start timestamp, steps bigint, readings bigint,
               mean_heart_rate double, max_heart_rate double""",
            ["recording_id", "window_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_hr = F.when(
            F.expr("channel = 'hr' AND value > 0") & is_finite("value"), F.col("value")
        )
        agg_exprs = alias_columns(
            steps="count_if(channel = 'step')",
            readings="count(pulse)",
            mean_heart_rate="avg(pulse)",
            max_heart_rate="max(pulse)",
        )
        return (
            timed(stream_df)
            .select(
                "*",
                *alias_columns(
                    pulse=valid_hr, minute=epoch_minute_to_timestamp("epoch_minute")
                ),
            )
            .filter("channel = 'step' OR pulse IS NOT NULL")
            .withColumn(
                "window_start", F.window("minute", self.width, "1 minute")["start"]
            )
            .groupBy("recording_id", "window_start")
            .agg(*agg_exprs)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.activity.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.activity.read()


class WearSessions(StreamJob):
    """Maintains `sessions`: pulse readings sessionized per wearer, split at gaps over `max_gap`.

    The stored sessions are the only state. Each micro-batch's sessions are merged into them.
    """

    source = "grouped_samples"
    delivery_run = 250

    def __init__(
        self, recordings: DataFrame, output_dir: str | None = None, max_gap: int = 300
    ):
        super().__init__(recordings.sparkSession, output_dir)
        self.wearers = get_recording_wearers(recordings)
        self.max_gap = max_gap
        self.sessions = self._table(
            "sessions",
            "pwid string, start double, end double, events bigint",
            ["pwid", "start"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        time_buckets = event_cells(
            timed(filter_pulse_samples(batch_df)), ["recording_id"], self.max_gap
        )
        time_buckets = (
            self.wearers.join(time_buckets, "recording_id")
            .groupBy("pwid", "cell")
            .agg(
                *alias_columns(start="min(start)", end="max(end)", events="sum(events)")
            )
        )
        new_sessions = materialize(cell_sessions(time_buckets, ["pwid"], self.max_gap))
        existing_sessions = self.sessions.read(
            before=batch_id, within=new_sessions.select("pwid")
        )
        merged = merge_intervals(
            existing_sessions.union(new_sessions),
            ["pwid"],
            self.max_gap,
            {"events": F.sum},
        )
        self.sessions.replace(existing_sessions, merged, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().toDF("pwid", "start_t", "end_t", "readings")


def stream_grouped_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update the gap-filled minute table from grouped samples, including late data."""
    recordings = read_table(spark, data_dir, "grouped_recordings")
    return GroupedMinutes(recordings, output_dir).run(data_dir, inbox)


def stream_sliding_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Aggregate grouped heart rate and step samples over five-minute windows sliding every minute."""
    return SlidingActivity(spark, output_dir).run(data_dir, inbox)


def stream_wear_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize each wearer's readings across files. A late reading can merge two sessions."""
    recordings = read_table(spark, data_dir, "grouped_recordings")
    return WearSessions(recordings, output_dir).run(data_dir, inbox)
