"""Base class for streaming jobs: query startup, incremental processing and backfill."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsefold.session import default_settings, get_fixed_partition_count
from pulsefold.sinks.change_log import ChangeLog
from pulsefold.sources.tables import read_table_stream, read_table
from pulsefold.storage import list_committed_subfolders, resolve_output_folder

# Unbounded state would outgrow the heap. RocksDB keeps it on disk and checkpoints only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under one output directory."""

    # Name of the input table.
    source: str
    # Number of consecutive input rows assigned to the same backfill batch.
    delivery_run = 1

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful, ahead of `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Replaying the latest batch must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint.

        `every` sets the trigger interval. If omitted, the query processes available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoints/main")
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark))
        }
        # A query copies the session config on startup, so the settings can be restored right after.
        with _QUERY_START_LOCK, default_settings(
            spark, _STATE_SETTINGS | shuffle_settings
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all new data in `stream_df`, then stop the query."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def backfill(self, data_dir: str, num_batches: int = 3) -> None:
        """Replay the source table in `num_batches` batches, resuming if previously interrupted.

        The query is stopped and restarted after each batch. Splitting the table writes one full
        copy of it. To stream a Parquet directory in place, pass it to `run` as `inbox`.
        """
        source_df = read_table(self.spark, data_dir, self.source)
        staging_dir = f"{self.folder}/backfill"
        staged_batches = list_committed_subfolders(self.spark, staging_dir)
        chunk_id_expr = (
            f"hash(_metadata.file_name) + _metadata.row_index DIV {self.delivery_run}"
        )
        batch_index_expr = f"pmod({chunk_id_expr}, {num_batches})"
        for batch_index in range(num_batches):
            if f"delivery-{batch_index}" not in staged_batches:
                batch_df = source_df.filter(f"{batch_index_expr} = {batch_index}")
                batch_df.write.parquet(
                    f"{staging_dir}/delivery-{batch_index}", mode="overwrite"
                )
            self.catch_up(read_table_stream(self.spark, staging_dir, self.source))

    def run(self, data_dir: str, inbox: str | None = None) -> DataFrame:
        """Process new files in `inbox` if given, or backfill from `data_dir`. Return the output."""
        if inbox is None:
            self.backfill(data_dir)
        else:
            self.catch_up(read_table_stream(self.spark, inbox, self.source))
        return self.result()

    def _table(self, name: str, schema: str, key: list[str]) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, key)
