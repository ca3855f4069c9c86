"""List files recursively on the executors.

Spark's file sources skip empty files and names that start with a dot or an underscore, and fail on
a colon in a file name. All of these cases occur in uploads and published documents.
"""

from collections import deque
from collections.abc import Iterator
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pulsefold.operators.groups import spread
from pulsefold.sources.records import map_records
from pulsefold.storage import materialize, open_filesystem, qualify_path

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, uploaded_at timestamp"
)

# Maximum folders a task lists per subtree before returning the rest for redistribution.
_MAX_FOLDERS_PER_LISTING = 32


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` with their relative path, size_bytes and mtime as uploaded_at.

    Subtrees are distributed across the cluster. Small ones are listed in a single pass to avoid
    one Spark job per level. The unlisted folders of large ones are repartitioned for the next pass.
    """
    uri = qualify_path(spark, root)

    def list_folders(folders: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = open_filesystem(uri)
        for folder in folders:
            yield from _list_subtree(filesystem, base_path, folder["path"])

    file_dfs = []
    folders = spark.sql("SELECT '' AS path")
    while True:
        entries = materialize(map_records(folders, list_folders, _ENTRY_SCHEMA))
        file_dfs.append(entries.filter("NOT is_folder").drop("is_folder"))
        folders = entries.filter("is_folder").select("path")
        if folders.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        folders = spread(folders, "path")


def _list_subtree(
    filesystem: fs.FileSystem, base_path: str, subtree: str
) -> Iterator[dict]:
    """Yield files breadth-first up to the folder limit, then any folders not yet listed."""
    queue, listed_count = deque([subtree]), 0
    while queue and listed_count < _MAX_FOLDERS_PER_LISTING:
        folder = queue.popleft()
        listed_count += 1
        for entry in filesystem.get_file_info(fs.FileSelector(f"{base_path}/{folder}")):
            path = f"{folder}/{entry.base_name}".removeprefix("/")
            if entry.type == fs.FileType.Directory:
                queue.append(path)
            else:
                metadata = {"size_bytes": entry.size, "uploaded_at": entry.mtime}
                yield {"path": path, "is_folder": False, **metadata}
    for path in queue:
        yield {"path": path, "is_folder": True}
