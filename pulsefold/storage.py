"""Storage helpers for the cluster's shared directory and for filesystem access from tasks."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pulsefold.session import default_settings

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_MATERIALIZE_SETTINGS = {
    # Delete shuffle files right after the write instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches for Python small, since several copies of each are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pulsefold-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a large result as compressed Parquet, which supports pruning on later reads."""
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with default_settings(spark, _MATERIALIZE_SETTINGS):
        rows.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `store` function bound to a new scratch directory that is deleted on exit."""
    scratch_dir = make_folder(
        spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
    try:
        yield partial(store, folder=scratch_dir)
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so Spark and Python tasks resolve it identically."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subdirectories of `folder` with a `_SUCCESS` marker."""
    filesystem, marker_glob = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(marker_glob) or []
    ]


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", uri
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
