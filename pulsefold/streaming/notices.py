"""Streaming jobs for storage notifications, which may be duplicated or arrive late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.clock import to_epoch_seconds
from pulsefold.functions.columns import alias_columns
from pulsefold.functions.paths import extract_folder_id, is_grouped_path, extract_watch
from pulsefold.streaming.job import StreamJob


class UploadCounts(StreamJob):
    """Maintains `upload_counts`: file and byte counts by UTC hour and kind (recording or other)."""

    source = "uploads"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.counts = self._table(
            "upload_counts",
            "hour timestamp, kind string, files bigint, empty_files bigint, bytes bigint",
            ["hour", "kind"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        group_keys = alias_columns(
            hour=F.timestamp_seconds(
                F.floor(to_epoch_seconds("uploaded_at") / 3600) * 3600
            ),
            kind=F.when(is_grouped_path("path"), "recording").otherwise("other"),
        )
        agg_exprs = alias_columns(
            files="count(*)",
            empty_files="count_if(size_bytes = 0)",
            bytes="coalesce(sum(size_bytes), 0)",
        )
        return (
            stream_df.dropDuplicates(["file_id"]).groupBy(*group_keys).agg(*agg_exprs)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class InactiveWatches(StreamJob):
    """Maintains `watches`: the latest recording upload for each watch.

    Inactivity is computed at read time, relative to the latest upload across all watches. Storing
    the flag would require rewriting every row whenever any watch uploads.
    """

    source = "uploads"

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, silent_hours: int = 48
    ):
        super().__init__(spark, output_dir)
        self.silent_hours = silent_hours
        self.watches = self._table(
            "watches",
            "watch string, last_upload timestamp, file_id bigint, folder_id string",
            ["watch"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        upload_cols = alias_columns(
            last_upload="uploaded_at",
            file_id="file_id",
            folder_id=extract_folder_id("path"),
        )
        return (
            stream_df.withColumn("watch", extract_watch("path"))
            .filter(is_grouped_path("path") & F.col("watch").isNotNull())
            .groupBy("watch")
            .agg(F.max(F.struct(*upload_cols)).alias("newest"))
            .select("watch", "newest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.watches.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        watches = self.watches.read()
        upload_micros = F.unix_micros("last_upload")
        latest_micros = watches.agg(F.max(upload_micros)).scalar()
        return watches.withColumn(
            "silent", latest_micros - upload_micros > self.silent_hours * 3600 * 10**6
        )


def stream_upload_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count uploaded files and bytes per hour, deduplicating notifications by file_id."""
    return UploadCounts(spark, output_dir).run(data_dir, inbox)


def stream_silent_watches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track each watch's latest upload and flag those over 48 hours behind the latest overall."""
    return InactiveWatches(spark, output_dir).run(data_dir, inbox)
