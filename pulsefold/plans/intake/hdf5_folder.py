"""Ingest a directory tree of HDF5 files into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.paths import is_grouped_path
from pulsefold.layouts import LAYOUTS, Layout, union_layouts
from pulsefold.sinks.tables import write_table
from pulsefold.sources.folders import list_files
from pulsefold.sources.hdf5 import (
    SLICE_LENGTH,
    Opener,
    decode,
    open_with_h5py,
    read_file_metadata,
)
from pulsefold.storage import resolve_output_folder


def ingest_hdf5_folder(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    opener: Opener = open_with_h5py,
    slice_length: int = SLICE_LENGTH,
    layout: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Decode the HDF5 files under `root` into recordings and samples tables for both layouts.

    The output folder can be used as the data folder for downstream jobs. A file's recording_id is
    its path relative to `root`. Files that cannot be read are listed in `unreadable_files`.

    Each file's layout is inferred from its contents, unless `layout` sets it for all files. To
    ingest a subset, pass `files` with a `path` column and optional `layout` and `output_path` columns.

    Returns one row per file: layout, recording_id, id_kind, id_text, decode_error, and the number
    of samples ingested.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    path_filter = LAYOUTS[layout].accepts if layout else is_grouped_path
    if files is None:
        files = list_files(spark, root).filter(path_filter("path"))
    if layout:
        files = files.withColumn("layout", F.lit(layout))
    elif (
        "layout" in files.columns
        and not files.filter(~F.col("layout").isin(*LAYOUTS)).isEmpty()
    ):
        raise ValueError(f"A file's layout must be one of {', '.join(LAYOUTS)}.")
    file_metadata = read_file_metadata(
        files.selectExpr("path AS recording_id", "*"), root, opener
    )

    def ingest_layout(layout: Layout) -> DataFrame:
        headers, samples = decode(
            file_metadata.filter(F.col("layout") == layout.name),
            root,
            layout.name,
            opener,
            partial(write_table, folder=output_folder, name=f"{layout.name}_samples"),
            slice_length,
        )
        headers = write_table(
            headers.drop("path"), output_folder, f"{layout.name}_recordings"
        )
        sample_counts = (
            samples.filter("read_error IS NULL").groupBy("recording_id").count()
        )
        return headers.join(sample_counts, "recording_id", "left").selectExpr(
            "recording_id",
            "id_kind",
            "id_text",
            "decode_error",
            "coalesce(count, 0) AS samples",
        )

    file_summary = union_layouts(ingest_layout)
    unreadable = file_summary.filter("decode_error IS NOT NULL").select(
        "recording_id", "decode_error"
    )
    write_table(unreadable, output_folder, "unreadable_files")
    return file_summary
