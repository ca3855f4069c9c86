"""Decode HDF5 files on the executors, in two passes.

The first pass reads only each file's metadata: attributes, groups and dataset lengths. The second
reads the datasets in slices distributed across tasks, so large files are processed in parallel
and never loaded whole by a single task.
"""

import errno
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.paths import extract_folder, is_flat_path, stem
from pulsefold.operators.groups import spread
from pulsefold.sources.file_rows import (
    DEVICE_ATTRIBUTE,
    FIRST_CHANNEL,
    FLAT_DATASETS,
    PIN_ATTRIBUTE,
    SENSORS,
    zip_samples,
)
from pulsefold.sources.records import map_records
from pulsefold.storage import materialize, open_filesystem, qualify_path

# Opens a seekable binary stream as an `h5py.File`-like object: nested mappings of groups, with
# `attrs` at the root, and datasets that have a `shape` and support slicing.
Opener = Callable[[pa.NativeFile], AbstractContextManager]

SLICE_LENGTH = 1_000_000

# Flush a batch to Spark at this many samples. Every slice, even if empty, adds a fixed overhead.
_BATCH_SAMPLES = 100_000
_SLICE_OVERHEAD = 100

# Datasets read from a grouped file, relative to its first top-level group.
GROUPED_DATASETS = {
    "acc": f"{SENSORS['acc']}/{FIRST_CHANNEL}/Data/t",
    "hr": f"{SENSORS['hr']}/{FIRST_CHANNEL}/Data/t",
    "hr_value": f"{SENSORS['hr']}/{FIRST_CHANNEL}/Data/heart_rate",
    "step": f"{SENSORS['step']}/{FIRST_CHANNEL}/Data/t",
}

# Decoder errors that indicate a corrupt file. OSError is handled separately because storage can
# also raise it. A missing decoder raises none of these and fails the job.
_CORRUPT_FILE_ERRORS = (KeyError, RuntimeError, TypeError, ValueError)

# Backoff before each attempt to read a file.
_RETRY_DELAYS_SECONDS = (0, 0.1, 1)

_METADATA_SCHEMA = """
    decode_error string, root_group string, sensors array<string>, lengths map<string, bigint>,
    pin struct<kind: string, text: string>, deviceid struct<kind: string, text: string>"""


def open_with_h5py(stream: pa.NativeFile) -> AbstractContextManager:
    """Open `stream` with h5py, which is only required on executors. The default `Opener`."""
    import h5py

    return h5py.File(stream, "r")


def read_file_metadata(
    files: DataFrame, root: str, opener: Opener = open_with_h5py
) -> DataFrame:
    """Add HDF5 metadata columns to `files`, whose `path` is relative to `root`.

    The `layout` and `output_path` columns are optional. The layout defaults to flat if the file
    ends in .hdf5 and has any of the flat datasets, and to grouped otherwise. A file without an
    output path keeps its source folder and name.
    """
    files = files.withColumns(
        {
            name: F.expr("string(NULL)")
            for name in {"layout", "output_path"} - {*files.columns}
        }
    )
    uri = qualify_path(files.sparkSession, root)

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = open_filesystem(uri)
        for entry in entries:
            metadata, error = _read_with_retries(
                filesystem, f"{base_path}/{entry['path']}", opener, _extract_metadata
            )
            yield {**entry, **metadata, "decode_error": error}

    metadata_df = map_records(
        spread(files, "path"),
        read_partition,
        f"{files.schema.toDDL()}, {_METADATA_SCHEMA}",
    )
    has_flat_dataset = F.expr(
        f"coalesce({_dataset_lengths_sql(*FLAT_DATASETS)}) IS NOT NULL"
    )
    layout = F.when(is_flat_path("path") & has_flat_dataset, "flat").otherwise(
        "grouped"
    )
    return materialize(metadata_df.withColumn("layout", F.coalesce("layout", layout)))


def decode(
    outlines: DataFrame,
    root: str,
    layout: str,
    opener: Opener = open_with_h5py,
    persist_samples: Callable[[DataFrame], DataFrame] | None = None,
    slice_length: int = SLICE_LENGTH,
) -> tuple[DataFrame, DataFrame]:
    """Decode files using the given `layout` and return their headers and samples.

    `outlines` is the output of `read_file_metadata` with a recording_id column.

    Files are decoded only once: `persist_samples` stores the samples if provided. Otherwise whole
    slices are materialized, which is much cheaper than one row per sample. An unreadable slice
    produces one null sample with a read_error, which becomes the file's decode_error.
    """
    build_headers, build_series, label_cols, value_cols = _READERS[layout]
    slices = (
        build_series(outlines)
        .withColumn("longest", F.array_max("series.length"))
        .filter("longest > 0")
        .withColumn(
            "start", F.expr(f"explode(sequence(0, longest - 1, {slice_length}))")
        )
        .withColumn("series", F.expr("filter(series, s -> s.length > start)"))
    )
    arrays = _read_slices(slices, label_cols, value_cols, root, opener, slice_length)
    if persist_samples is None:
        persisted = arrays = materialize(arrays)
    keep_cols = ["recording_id", *label_cols, "read_error"]
    samples = zip_samples(arrays, keep_cols, {name: name for name in value_cols}).drop(
        "position"
    )
    if persist_samples is not None:
        persisted = samples = persist_samples(samples)

    failures = persisted.filter("read_error IS NOT NULL").groupBy("recording_id")
    headers = (
        build_headers(outlines)
        .join(
            failures.agg(F.min("read_error").alias("read_error")),
            "recording_id",
            "left",
        )
        .withColumn("decode_error", F.coalesce("decode_error", "read_error"))
        .drop("read_error", "sensors", "lengths", "pin", "deviceid", "layout")
    )
    return headers, samples


def _read_with_retries(
    filesystem: fs.FileSystem,
    path: str,
    opener: Opener,
    read: Callable[[Mapping], dict],
) -> tuple[dict, str | None]:
    """Apply `read` to a file and return `(result, None)`, or `({}, error)` if it is unreadable.

    Storage errors do not indicate a bad file. They are retried, and fail the task if they persist.
    """
    for delay in _RETRY_DELAYS_SECONDS:
        if delay:
            time.sleep(delay)
        try:
            return _read_or_detect_corruption(filesystem, path, opener, read)
        except OSError as error:
            last_error = error
    raise last_error


def _read_or_detect_corruption(
    filesystem: fs.FileSystem,
    path: str,
    opener: Opener,
    read: Callable[[Mapping], dict],
) -> tuple[dict, str | None]:
    """Read a file, returning file-level errors and raising storage errors.

    A plain OSError counts as corruption only if its errno is unset or EINVAL and it recurs after
    the raw bytes have been read successfully.
    """
    for is_last_attempt in (False, True):
        try:
            with filesystem.open_input_file(path) as stream, opener(stream) as file:
                return read(file), None
        except (FileNotFoundError, PermissionError, *_CORRUPT_FILE_ERRORS) as error:
            return {}, str(error)
        except OSError as error:
            if type(error) is not OSError or error.errno not in (None, errno.EINVAL):
                raise
            with filesystem.open_input_file(path) as stream:
                while stream.read(1 << 20):
                    pass
            if is_last_attempt:
                return {}, str(error)


def _find_node(node, path: str):
    """Return the group or dataset at `path`, or None.

    Resolves one path segment at a time because an intermediate node may be a dataset.
    """
    for name in path.split("/"):
        node = node.get(name) if isinstance(node, Mapping) else None
        if node is None:
            break
    return node


def _extract_metadata(file) -> dict:
    root = next(iter(file.keys()), None)
    paths = FLAT_DATASETS | {
        key: f"{root}/{name}" for key, name in GROUPED_DATASETS.items()
    }
    shapes = {
        key: getattr(_find_node(file, path), "shape", None)
        for key, path in paths.items()
    }
    sensors = {
        channel: _find_node(file, f"{root}/{name}") for channel, name in SENSORS.items()
    }
    return {
        "root_group": root,
        "sensors": [channel for channel, group in sensors.items() if group is not None],
        "lengths": {key: shape[0] for key, shape in shapes.items() if shape},
        "pin": _read_attribute(file, PIN_ATTRIBUTE),
        "deviceid": _read_attribute(file, DEVICE_ATTRIBUTE),
    }


def _read_attribute(file, name: str) -> dict | None:
    if name not in file.attrs:
        return None
    value = file.attrs[name]
    kinds = {"str": str, "bytes": bytes, "float64": float}
    kind = next(
        (kind for kind, type_ in kinds.items() if isinstance(value, type_)), "other"
    )
    # Invalid UTF-8 is decoded to lone surrogates. Escape them, as Spark strings cannot hold them.
    return {"kind": kind, "text": str(value).encode(errors="backslashreplace").decode()}


def _read_slices(
    slices: DataFrame,
    label_cols: tuple[str, ...],
    value_cols: tuple[str, ...],
    root: str,
    opener: Opener,
    slice_length: int,
) -> DataFrame:
    """Return one row per slice and series, with an array for each of `value_cols`.

    Columns without a source dataset are filled with NaN. The file is opened once per slice to read
    all series. If that fails, each series is retried separately to isolate the corrupt ones.
    """
    uri = qualify_path(slices.sparkSession, root)

    def read_arrays(file, start: int, spec: dict) -> dict:
        stop = min(start + slice_length, spec["length"])
        nan_array = np.full(stop - start, np.nan)
        return {
            column: (
                _read_numeric_slice(_find_node(file, name), start, stop)
                if name
                else nan_array
            )
            for column, name in zip(value_cols, spec["datasets"], strict=True)
        }

    def read_series(
        read_file: Callable, start: int, series: list[dict]
    ) -> Iterator[dict]:
        arrays, error = read_file(
            lambda file: {
                i: read_arrays(file, start, spec) for i, spec in enumerate(series)
            }
        )
        for i, spec in enumerate(series):
            if error is None:
                yield spec | arrays[i]
            elif len(series) > 1:
                yield from read_series(read_file, start, [spec])
            else:
                yield {**spec, **dict.fromkeys(value_cols, [None]), "read_error": error}

    def read_partition(requests: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = open_filesystem(uri)
        for request in requests:
            read_file = partial(
                _read_with_retries, filesystem, f"{base_path}/{request['path']}", opener
            )
            for result in read_series(read_file, request["start"], request["series"]):
                yield {"recording_id": request["recording_id"], **result}

    fields = [
        slices.select("recording_id").schema.toDDL(),
        *(f"{name} string" for name in (*label_cols, "read_error")),
        *(f"{column} array<double>" for column in value_cols),
    ]
    return map_records(
        spread(slices, "path", "start"),
        read_partition,
        ", ".join(fields),
        batch_size=_BATCH_SAMPLES,
        size_of=lambda result: len(result["t"]) + _SLICE_OVERHEAD,
    )


def _read_numeric_slice(dataset, start: int, stop: int) -> np.ndarray:
    """Read a slice as a 1-D float array. Raises ValueError unless each element is one number."""
    return np.asarray(dataset[start:stop], float).reshape(stop - start)


def _dataset_lengths_sql(*datasets: str) -> str:
    return ", ".join(f"lengths['{name}']" for name in datasets)


def _build_grouped_headers(outlines: DataFrame) -> DataFrame:
    default_path = F.concat(extract_folder("path"), stem("path"), F.lit(".json"))
    return outlines.withColumn(
        "output_path", F.coalesce("output_path", default_path)
    ).select(
        "*",
        *alias_columns(
            id_kind="coalesce(pin.kind, 'missing')",
            id_text="pin.text",
            has_acc_data="lengths.acc IS NOT NULL",
            has_hr="array_contains(sensors, 'hr') IS TRUE",
            has_hr_data="lengths.hr IS NOT NULL AND lengths.hr_value IS NOT NULL",
            has_steps="array_contains(sensors, 'step') IS TRUE",
            has_step_data="lengths.step IS NOT NULL",
            lengths_match="(lengths.hr = lengths.hr_value) IS NOT FALSE",
        ),
    )


def _build_grouped_series(outlines: DataFrame) -> DataFrame:
    path_exprs = {
        key: f"root_group || '/{name}'" for key, name in GROUPED_DATASETS.items()
    }
    return outlines.selectExpr(
        "recording_id",
        "path",
        """array(
            struct('acc' AS channel, array({acc}, NULL) AS datasets, lengths.acc AS length),
            struct(
                'hr' AS channel,
                array({hr}, {hr_value}) AS datasets,
                if(lengths.hr = lengths.hr_value, lengths.hr, NULL) AS length
            ),
            struct('step' AS channel, array({step}, NULL) AS datasets, lengths.step AS length)
        ) AS series""".format(**path_exprs),
    )


def _build_flat_headers(outlines: DataFrame) -> DataFrame:
    lengths = _dataset_lengths_sql(*FLAT_DATASETS)
    missing = (
        f"if({_dataset_lengths_sql(key)} IS NULL, '{name}', NULL)"
        for key, name in FLAT_DATASETS.items()
    )
    with_output_path = outlines.withColumn(
        "output_path", F.coalesce("output_path", extract_folder("path"))
    )
    return with_output_path.drop("root_group").select(
        "*",
        *alias_columns(
            id_kind="coalesce(deviceid.kind, 'missing')",
            id_text="deviceid.text",
            missing_dataset=f"if(decode_error IS NULL, coalesce({', '.join(missing)}), NULL)",
            lengths_match=f"least({lengths}) <=> greatest({lengths})",
        ),
    )


def _build_flat_series(outlines: DataFrame) -> DataFrame:
    complete_files = _build_flat_headers(outlines).filter(
        "missing_dataset IS NULL AND lengths_match"
    )
    series = F.struct(
        *alias_columns(datasets=F.lit(list(FLAT_DATASETS.values())), length="lengths.t")
    )
    return complete_files.select(
        "recording_id", "path", F.array(series).alias("series")
    )


_READERS = {
    "grouped": (
        _build_grouped_headers,
        _build_grouped_series,
        ("channel",),
        ("t", "value"),
    ),
    "flat": (_build_flat_headers, _build_flat_series, (), tuple(FLAT_DATASETS)),
}
