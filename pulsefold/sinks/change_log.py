"""Idempotent upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsefold.operators.changes import diff_rows
from pulsefold.storage import list_committed_subfolders

MERGE_EVERY = 8


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table stored as one Parquet folder per batch of changes.

    A key may have multiple rows, all taken from the latest batch that contains it. A table without
    a key is append-only.

    Write cost is proportional to the number of changes, and replaying a batch overwrites only that
    batch. This gives exactly-once semantics with `foreachBatch`, which may replay a batch. Readers
    ignore uncommitted batches.

    Compaction is tiered: every `MERGE_EVERY` batches are merged into one folder, every
    `MERGE_EVERY` of those into a larger one, and so on. For the first two million batches, a read
    scans at most 49 folders and a row is rewritten at most seven times.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def read(
        self,
        before: int | None = None,
        within: DataFrame | None = None,
        batches: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just prior to batch `before`.

        `within` filters rows with a semi join on its columns, which must be part of the key, if
        there is one. Pass the `batches` that changed those rows, if known, to avoid a full scan.
        """
        folders = (
            self._folders(before)
            if batches is None
            else [f"batch-{n}" for n in batches]
        )
        return (
            self._latest(folders, within)
            .filter("NOT withdrawn")
            .drop("batch_id", "withdrawn")
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max((last for _, last in self._ranges()), default=-1) + 1

    def changed_keys(self, batch_id: int) -> DataFrame:
        """Return the keys that a batch inserted, updated or deleted."""
        return self._load([f"batch-{batch_id}"]).select(*self.key)

    def upsert(
        self, df: DataFrame, batch_id: int, withdrawn: str = "false"
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows for its keys, and return the rows as stored.

        Rows matching the `withdrawn` condition are tombstones that delete their key.
        """
        self._write(df.selectExpr("*", f"{withdrawn} AS withdrawn"), batch_id)
        return self.read(batches=[batch_id])

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write the inserts, updates and deletes produced by `diff_rows`."""
        is_deleted = F.expr("change = 'delete' AS withdrawn")
        self._write(changes.select(*self.key, "new.*", is_deleted), batch_id)

    def replace(self, existing_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the rows in `existing_df` with `new_df`, writing only the differences."""
        self.apply(diff_rows(existing_df, new_df, self.key), batch_id)

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        self._save(
            changes.selectExpr("*", f"bigint({batch_id}) AS batch_id"),
            f"batch-{batch_id}",
        )
        merge_size = 1
        while (batch_id + 1) % (merge_size * MERGE_EVERY) == 0:
            merge_size *= MERGE_EVERY
        first_id = batch_id + 1 - merge_size
        if merge_size > 1:
            merged = self._latest(
                [*self._folders(batch_id, since=first_id), f"batch-{batch_id}"]
            )
            # Tombstones are only needed while older folders may still contain the deleted keys.
            compacted = merged if first_id else merged.filter("NOT withdrawn")
            self._save(compacted, f"merged-{first_id}-{batch_id}")

    def _save(self, changes: DataFrame, folder: str) -> None:
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{folder}", mode="overwrite")

    def _load(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, withdrawn boolean, batch_id bigint"
        )
        changes = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return changes if folders else changes.limit(0)

    def _latest(
        self, folders: Sequence[str], within: DataFrame | None = None
    ) -> DataFrame:
        changes = self._load(folders)
        if within is not None:
            changes = changes.join(within, within.columns, "left_semi")
        if self.key and len(folders) > 1:
            batch_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("batch_id"))
            )
            changes = (
                changes.select("*", batch_rank.alias("age"))
                .filter("age = 1")
                .drop("age")
            )
        return changes

    def _folders(self, before: int | None, since: int = 0) -> list[str]:
        """Return the fewest folders that cover the batch range [`since`, `before`)."""
        ranges, folders = self._ranges(), []
        for first, last in sorted(ranges, key=lambda bounds: (bounds[0], -bounds[1])):
            if first >= since and (before is None or last < before):
                folders.append(ranges[first, last])
                since = last + 1
        return folders

    def _ranges(self) -> dict[tuple[int, int], str]:
        """Return the committed folders, keyed by their first and last batch ID."""
        batch_ids = {
            name: name.split("-")[1:]
            for name in list_committed_subfolders(self.spark, self.path)
        }
        return {
            (int(bounds[0]), int(bounds[-1])): name
            for name, bounds in batch_ids.items()
        }
