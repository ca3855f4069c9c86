"""Incrementally ingest whole files and update their minute aggregates and documents."""

from pyspark.sql import DataFrame, SparkSession

from pulsefold.functions.clock import iso_minute
from pulsefold.functions.paths import stable_document_name
from pulsefold.layouts import FLAT, GROUPED, LAYOUTS, Layout
from pulsefold.operators.documents import indented_parts
from pulsefold.operators.groups import newest_per_path
from pulsefold.sinks.document_folder import DocumentFolder
from pulsefold.sinks.named_files import write_named_files
from pulsefold.sources.folders import list_files
from pulsefold.sources.hdf5 import Opener, decode, open_with_h5py, read_file_metadata
from pulsefold.storage import materialize, qualify_path
from pulsefold.streaming.job import StreamJob


class FileIngestJob(StreamJob):
    """Maintains the `minutes` rows and the document for the latest valid upload of each path.

    The `uploads` table records the status of every upload, including rejected ones, which never
    replace existing output. A document's name (`uploads.output_file`, under `documents`) depends
    only on its source path, so a re-upload overwrites it even if the wearer or first hour changed.
    """

    def __init__(
        self, spark: SparkSession, layout: Layout, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.layout = layout
        self.source = f"{layout.name}_files"
        id_col = layout.document.identity
        measures_ddl = ", ".join(
            f"{name} {type_}" for name, type_ in layout.measures.items()
        )
        self.uploads = self._table(
            "uploads",
            f"""path string, file_id bigint, arrival bigint, {layout.verdict_schema},
                {id_col} string, first_hour string, output_file string, message string""",
            key=[],
        )
        self.minutes = self._table(
            "minutes",
            f"path string, epoch_minute bigint, file_id bigint, {id_col} string, {measures_ddl}",
            ["path"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self.layout.accepts("path"))

    def unpack(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a batch's headers and samples, using each upload's file_id as its recording_id."""
        return self.layout.unpack(batch_df)

    def name(self, validated_uploads: DataFrame) -> DataFrame:
        """Add the identity and output_file columns used to publish each upload."""
        id_columns = {self.layout.document.identity: self.layout.identify()}
        return validated_uploads.withColumns(
            {**id_columns, "output_file": stable_document_name("path")}
        )

    def rivals(self, new_uploads: DataFrame, batch_id: int) -> DataFrame:
        """Return the deduplication candidates: current and earlier uploads of the batch's paths."""
        return self.uploads.read(before=batch_id + 1, within=new_uploads.select("path"))

    def publish(self, minutes: DataFrame, selected_uploads: DataFrame) -> None:
        parts = indented_parts(minutes, selected_uploads, self.layout.document)
        write_named_files(
            parts,
            "recording_id",
            f"{self.folder}/documents",
            drafts=f"{self.folder}/drafts",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        layout = self.layout
        id_col = self.layout.document.identity
        headers, samples = self.unpack(batch_df)
        # Force sort-merge joins. Spark estimates the size of `minute_aggs` and `minutes` from the
        # file list and would otherwise broadcast them.
        minute_aggs = materialize(layout.tally(samples)).hint("merge")
        validated_uploads = self.name(layout.verdicts(minute_aggs, headers))
        new_uploads = self.uploads.upsert(
            validated_uploads.selectExpr("*", f"{batch_id}L AS arrival"), batch_id
        )
        latest_uploads = newest_per_path(
            self.rivals(new_uploads, batch_id).filter("status = 'ok'")
        )
        selected_uploads = materialize(
            latest_uploads.filter(f"arrival = {batch_id}").selectExpr(
                "*", "file_id AS recording_id"
            )
        )

        minutes = (
            layout.minutes(minute_aggs, selected_uploads).drop(id_col).hint("merge")
        )
        minutes = selected_uploads.join(minutes, "recording_id", "left").select(
            "path", "epoch_minute", "file_id", id_col, *layout.measures
        )
        minutes = self.minutes.upsert(
            minutes, batch_id, withdrawn="epoch_minute IS NULL"
        )
        self.publish(
            minutes.withColumnRenamed("file_id", "recording_id"), selected_uploads
        )

    def result(self) -> DataFrame:
        minutes = self.minutes.read().withColumn(
            "epoch_minute", iso_minute("epoch_minute")
        )
        return minutes.withColumnRenamed("epoch_minute", "timestamp")


class Hdf5IngestJob(FileIngestJob):
    """A `FileIngestJob` for a directory tree of HDF5 files, using the batch jobs' output names.

    `sweep` ingests every file that is new or whose size or modification time has changed, including
    empty files and files with unusual names. `uploads` records its status, first hour and message.
    If listing the tree is too expensive, start the job on upload notifications instead. Any stream
    with a unique file_id, an uploaded_at and a path relative to `root` will work.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        root: str,
        output_dir: str | None = None,
        opener: Opener = open_with_h5py,
    ):
        super().__init__(spark, layout, output_dir)
        self.root = qualify_path(spark, root)
        self.opener = opener
        self.documents = DocumentFolder(spark, f"{self.folder}/documents")
        self.seen = self._table(
            "seen", "path string, size_bytes bigint, uploaded_at timestamp", ["path"]
        )

    def sweep(self) -> None:
        """Ingest new and modified files.

        Files are marked as seen only at the end, so an interrupted scan is retried on the next run.
        """
        source_files = list_files(self.spark, self.root).filter(
            self.layout.accepts("path")
        )
        changed_files = materialize(source_files.subtract(self.seen.read()))
        if not changed_files.isEmpty():
            batch_id = self.seen.next_batch()
            self.store(
                changed_files.selectExpr("*", f"xxhash64(path, {batch_id}) AS file_id"),
                batch_id,
            )
            self.seen.upsert(changed_files, batch_id)

    def unpack(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        files = batch_df.selectExpr(
            "file_id AS recording_id", "file_id", "path", "uploaded_at"
        )
        file_metadata = read_file_metadata(files, self.root, self.opener)
        return decode(file_metadata, self.root, self.layout.name, self.opener)

    def name(self, validated_uploads: DataFrame) -> DataFrame:
        return self.layout.naming.reject_unwritable(
            self.layout.naming.claims(validated_uploads)
        )

    def rivals(self, new_uploads: DataFrame, batch_id: int) -> DataFrame:
        """Return only this batch's uploads: a file's latest read is current, whatever its mtime."""
        return new_uploads

    def publish(self, minutes: DataFrame, selected_uploads: DataFrame) -> None:
        self.documents.publish(
            self.layout, minutes, self.layout.naming.report(selected_uploads, "path")
        )


def process_new_grouped_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update the minutes and documents for grouped uploads, handling re-uploads and restarts."""
    return FileIngestJob(spark, GROUPED, output_dir).run(data_dir, inbox)


def process_new_flat_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update the minutes and documents for flat uploads, handling re-uploads and restarts."""
    return FileIngestJob(spark, FLAT, output_dir).run(data_dir, inbox)


def process_new_recordings(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    layout: str = "grouped",
    opener: Opener = open_with_h5py,
) -> DataFrame:
    """Downsample and publish the HDF5 files under `root` added or modified since the last run."""
    job = Hdf5IngestJob(spark, LAYOUTS[layout], root, output_dir, opener)
    job.sweep()
    return job.result()
