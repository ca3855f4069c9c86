"""Streaming jobs for flat samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsefold.functions.clock import floor_minute, epoch_minute_to_timestamp
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.numbers import finite_or_null, truncate_to_int
from pulsefold.operators.intervals import minute_runs
from pulsefold.operators.readings import AXES, timed
from pulsefold.sources.tables import SCHEMAS
from pulsefold.storage import materialize
from pulsefold.streaming.job import StreamJob

_MINUTE_KEYS = ["recording_id", "epoch_minute"]


class FlatMinutes(StreamJob):
    """Maintains unrounded aggregates in `minutes` and quarantines samples with invalid timestamps.

    Each distinct invalid sample forms its own group with a null minute, so a single query produces
    both outputs.
    """

    source = "flat_samples"
    delivery_run = 100

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.minutes = self._table(
            "minutes",
            f"""recording_id string, minute timestamp, untimed struct<{SCHEMAS[self.source]}>,
                samples bigint, heart_rate double, x double, y double, z double,
                step_count bigint""",
            ["recording_id", "minute", "untimed"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        means = {name: F.avg(finite_or_null(name)) for name in ("heart_rate", *AXES)}
        steps = truncate_to_int(F.coalesce(F.sum(finite_or_null("steps")), F.lit(0.0)))
        minute = epoch_minute_to_timestamp(floor_minute("t"))
        invalid_sample = F.when(
            minute.isNull(), F.struct(*StructType.fromDDL(SCHEMAS[self.source]).names)
        )
        return stream_df.groupBy(
            "recording_id", *alias_columns(minute=minute, untimed=invalid_sample)
        ).agg(*alias_columns(samples="count(*)", **means, step_count=steps))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.minutes.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.minutes.read().filter("minute IS NOT NULL").drop("untimed")

    def quarantine(self) -> DataFrame:
        """Return the samples with missing or invalid timestamps, including duplicates."""
        invalid_df = self.minutes.read().filter("minute IS NULL")
        return invalid_df.selectExpr("inline(array_repeat(untimed, int(samples)))")


class HeartRateAlerts(StreamJob):
    """Maintains `alerts`: runs of at least `min_minutes` at or above `min_heart_rate` with no steps.

    The state store holds the running mean for every minute. Only the few high heart rate minutes
    are written out, and alerts are recomputed only for recordings where one of those changed.
    """

    source = "flat_samples"
    delivery_run = 100

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        min_heart_rate: float = 120,
        min_minutes: int = 3,
    ):
        super().__init__(spark, output_dir)
        self.min_heart_rate = min_heart_rate
        self.min_minutes = min_minutes
        self.high_minutes = self._table(
            "high_minutes",
            "recording_id string, epoch_minute bigint, heart_rate double",
            _MINUTE_KEYS,
        )
        self.alerts = self._table(
            "alerts",
            """recording_id string, first_minute timestamp, last_minute timestamp,
               minutes bigint, peak double""",
            ["recording_id", "first_minute"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_hr = F.when(F.col("heart_rate") > 0, finite_or_null("heart_rate"))
        has_steps = finite_or_null("steps") > 0
        by_minute = timed(stream_df).groupBy(*_MINUTE_KEYS)
        return by_minute.agg(
            *alias_columns(heart_rate=F.avg(valid_hr), stepping=F.count_if(has_steps))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_minutes = materialize(batch_df)
        self.high_minutes.replace(
            self.high_minutes.read(
                before=batch_id, within=changed_minutes.select(_MINUTE_KEYS)
            ),
            changed_minutes.filter(
                f"heart_rate >= {self.min_heart_rate} AND stepping = 0"
            ),
            batch_id,
        )
        affected_recordings = self.high_minutes.changed_keys(batch_id).select(
            "recording_id"
        )
        high_minutes = self.high_minutes.read(
            before=batch_id + 1, within=affected_recordings
        )
        alerts = minute_runs(
            high_minutes, ["recording_id"], {"heart_rate": F.max}
        ).select(
            "recording_id",
            *alias_columns(
                first_minute=epoch_minute_to_timestamp("start"),
                last_minute=epoch_minute_to_timestamp("end"),
                minutes="minutes",
                peak="heart_rate",
            ),
        )
        self.alerts.replace(
            self.alerts.read(before=batch_id, within=affected_recordings),
            alerts.filter(f"minutes >= {self.min_minutes}"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_flat_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Aggregate flat samples by minute, updating existing minutes as late samples arrive."""
    return FlatMinutes(spark, output_dir).run(data_dir, inbox)


def stream_heart_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit one alert per episode of high heart rate with no steps. Late samples can retract it."""
    return HeartRateAlerts(spark, output_dir).run(data_dir, inbox)
