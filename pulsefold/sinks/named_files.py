"""Write text files with custom file names, which Spark's writers do not support."""

import errno
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pulsefold.storage import make_folder, materialize, open_filesystem

# Errors caused by an invalid output path. Any other error, such as a full disk, fails the task.
_INVALID_PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EINVAL,
}


class _Chunk(NamedTuple):
    output_file: str
    text: pa.Buffer
    is_last: bool


def write_named_files(
    parts: DataFrame, key: str, folder: str, drafts: str
) -> DataFrame:
    """Write each `key`'s `text` parts, ordered by `position`, to its `output_file` in `folder`.

    Executors stream the parts to a staging file in `drafts`, which must be on the same file system,
    and move it into place after writing the part marked `is_last`. Files are never fully buffered
    in memory, `folder` never contains a partial file even if an executor is lost, and task retries
    are idempotent.

    Returns the output_file and error for each path that the file system rejected.
    """
    spark = parts.sparkSession
    folder, drafts = make_folder(spark, folder), make_folder(spark, drafts)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), (_, staging_root) = open_filesystem(
            folder
        ), open_filesystem(drafts)
        # Use one staging directory per partition to avoid directory lock contention between tasks.
        staging_dir = f"{staging_root}/{TaskContext.get().partitionId()}"
        filesystem.create_dir(staging_dir)
        for name, chunks in groupby(
            _iter_file_chunks(batches), key=attrgetter("output_file")
        ):
            staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
            try:
                _write_file_atomically(
                    filesystem, staging_path, f"{root}/{name}", chunks
                )
            except (OSError, pa.ArrowInvalid) as error:
                if (
                    isinstance(error, OSError)
                    and error.errno not in _INVALID_PATH_ERRNOS
                ):
                    raise
                yield pa.record_batch({"output_file": [name], "error": [str(error)]})

    sorted_parts = parts.repartition(key).sortWithinPartitions(key, "position")
    return materialize(
        sorted_parts.select(*_Chunk._fields).mapInArrow(
            write_partition, "output_file string, error string"
        )
    )


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Concatenate a file's consecutive parts within each batch to avoid per-row Python overhead."""
    for batch in batches:
        names = pc.run_end_encode(batch["output_file"])
        run_ends = names.run_ends.to_pylist()
        parts = pa.ListArray.from_arrays([0, *run_ends], batch["text"])
        texts = pc.binary_join(parts, pa.scalar("", batch["text"].type))
        for name, text, end in zip(
            names.values.to_pylist(), texts, run_ends, strict=True
        ):
            yield _Chunk(name, text.as_buffer(), batch["is_last"][end - 1].as_py())


def _write_file_atomically(
    filesystem: fs.FileSystem, staging_path: str, path: str, chunks: Iterable[_Chunk]
) -> None:
    try:
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk.text)
        # A JVM crash between batches looks like a normal end of input to the Python worker.
        if not chunk.is_last:
            raise EOFError(f"The parts of {path} broke off before the last one.")
        filesystem.create_dir(posixpath.dirname(path))
        filesystem.move(staging_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(staging_path)
        raise
