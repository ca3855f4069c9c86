"""Parse upload paths and build output paths for published documents."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.clock import format_hour_labels
from pulsefold.functions.columns import ColumnOrName, as_column, alias_columns

# Fallback folder id for paths too short to end in <short>/<watch>/<dataset>/<compound>/<file>.
INVALID_FOLDER = "InvalidPINfolder"

# Maximum length of a file or folder name on common file systems.
MAX_NAME_BYTES = 255

# The separators U+001C to U+001F plus Unicode whitespace, up to the last one (ideographic space).
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def is_grouped_path(path: ColumnOrName) -> Column:
    """Check for a .h5 or .hdf5 extension (case-insensitive). Also matches every flat path."""
    return as_column(path).rlike(r"(?i)\.(h5|hdf5)\z")


def is_flat_path(path: ColumnOrName) -> Column:
    """Check for a .hdf5 extension (case-sensitive)."""
    return as_column(path).endswith(".hdf5")


def base_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def extract_folder(path: ColumnOrName) -> Column:
    """Return the directory part of a path, including the trailing slash."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def stem(path: ColumnOrName) -> Column:
    """Return the base name without its last extension. Leading dots don't start an extension."""
    return F.regexp_replace(base_name(path), r"(?s)^(\.*[^.].*)\.[^.]*\z", "$1")


def extract_watch(path: ColumnOrName) -> Column:
    """Extract the watch folder name from an upload path; null if the path is too short."""
    has_five_parts = F.substring_index(path, "/", -4) != as_column(path)
    return F.when(has_five_parts, _path_part_from_end(path, 4))


def extract_folder_id(path: ColumnOrName) -> Column:
    """Extract the wearer id from an upload's <site>:<slot>:<id> folder."""
    folder_id = F.substring_index(_path_part_from_end(path, 2), ":", -1)
    return F.nvl2(extract_watch(path), folder_id, F.lit(INVALID_FOLDER))


def strip_whitespace(path: ColumnOrName) -> Column:
    return F.btrim(path, F.lit(_WHITESPACE_CHARS))


def parse_upload_path(path: ColumnOrName, run_time: datetime) -> list[Column]:
    """Parse a path into watch, folder_id and file_name columns, ignoring surrounding whitespace.

    file_name flattens the folders into one JSON file name so that uploads can share a directory.
    Paths without those folders are disambiguated by `run_time`, which is treated as UTC if naive.
    """
    path = strip_whitespace(path)
    watch = extract_watch(path)
    compound_id = F.translate(_path_part_from_end(path, 2), ":", "-")
    utc_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    prefix = F.nvl2(
        watch,
        F.concat_ws("-", _path_part_from_end(path, 5), watch, compound_id),
        F.lit(f"{utc_time:%Y%m%d_%H%M%S}"),
    )
    return alias_columns(
        watch=watch,
        folder_id=extract_folder_id(path),
        file_name=F.concat(prefix, F.lit("_"), stem(path), F.lit(".json")),
    )


def grouped_output_path(
    output_path: ColumnOrName, pwid: ColumnOrName, first_minute: ColumnOrName
) -> Column:
    """The requested path, its name led by wearer and hour: out/4711_20240101-000000_day.json."""
    _, hour = format_hour_labels(first_minute)
    return F.concat(
        extract_folder(output_path),
        F.concat_ws("_", pwid, hour, base_name(output_path)),
    )


def flat_output_path(input_path: ColumnOrName, output_dir: ColumnOrName) -> Column:
    """Build a path in `output_dir` from the input file name, replacing every .hdf5 with .json."""
    folder = F.regexp_replace(output_dir, r"([^/])\z", "$1/")
    return F.concat(
        folder, F.replace(base_name(input_path), F.lit(".hdf5"), F.lit(".json"))
    )


def is_unsafe_output(output_file: ColumnOrName) -> Column:
    """Check whether a path could escape the output folder (path traversal) or has no file name."""
    return F.coalesce(output_file, F.lit("")).rlike(r"^/|(^|/)\.\.(/|\z)|(^|/)\z")


def is_unwritable_output(output_file: ColumnOrName) -> Column:
    """Check whether a path contains a NUL character or a segment longer than `MAX_NAME_BYTES`."""
    parts = F.split(output_file, "/")
    too_long = F.exists(parts, lambda part: F.octet_length(part) > MAX_NAME_BYTES)
    return too_long | as_column(output_file).contains("\0")


def normalize_relative_path(output_file: ColumnOrName) -> Column:
    """Remove empty and '.' segments so that each file has one canonical relative path."""
    return F.array_join(
        F.filter(F.split(output_file, "/"), lambda part: ~part.isin("", ".")), "/"
    )


def stable_document_name(path: ColumnOrName) -> Column:
    """Hash the upload path into a safe file name, so that a re-upload overwrites the same file."""
    digest = F.sha2(path, 256)
    return F.concat(F.substring(digest, 1, 2), F.lit("/"), digest, F.lit(".json"))


def _path_part_from_end(path: ColumnOrName, position: int) -> Column:
    return F.substring_index(F.substring_index(path, "/", -position), "/", 1)
