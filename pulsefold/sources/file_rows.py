"""Extract headers and samples from uploads, each stored as one row of attributes and arrays.

All transformations here are narrow, so an upload's arrays are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions.columns import alias_columns
from pulsefold.functions.identity import PIN_KINDS
from pulsefold.functions.numbers import nan_to_null

# Grouped layout: the identity attribute, each channel's sensor group, and the only subgroup that
# is read from each sensor.
PIN_ATTRIBUTE = "pin"
SENSORS = {"acc": "Accelerometer", "hr": "Heart_rate", "step": "Step_count"}
FIRST_CHANNEL = "Ch_0"

# Flat layout: the identity attribute, and the source dataset for each sample column.
# Dataset names are lowercased in the table of uploaded files.
DEVICE_ATTRIBUTE = "deviceid"
FLAT_DATASETS = {
    "t": "timestamps",
    "heart_rate": "HR",
    "steps": "Steps",
    "x": "X",
    "y": "Y",
    "z": "Z",
}
_FLAT_ARRAYS = {column: dataset.lower() for column, dataset in FLAT_DATASETS.items()}

UPLOAD_COLUMNS = ("file_id", "path", "uploaded_at", "output_path")


def zip_samples(
    df: DataFrame, keep_cols: Sequence[str], arrays: Mapping[str, str]
) -> DataFrame:
    """Zip and explode parallel arrays; `arrays` maps each output column to its source array.

    Returns `keep_cols`, position and the output columns, with NaN replaced by null. Rows with null
    arrays or mismatched lengths are dropped, because padding them would create spurious samples.
    """
    zipped = F.arrays_zip(*alias_columns(**arrays))
    return (
        df.filter(_equal_lengths_sql(*arrays.values()))
        .select(*keep_cols, F.posexplode(zipped).alias("position", "sample"))
        .select(
            *keep_cols,
            "position",
            *(nan_to_null(f"sample.{name}").alias(name) for name in arrays),
        )
    )


def with_sensor_columns(files: DataFrame) -> DataFrame:
    """Add root_group, its entries, and one column per channel to grouped files.

    The columns acc, hr and step hold the sensor's first channel under the first root group, or
    null if it is missing. All three are null for files that failed to open.
    """
    channel_exprs = {
        channel: f"get(filter(entries, e -> e.sensor = '{name}' AND e.name = '{FIRST_CHANNEL}'), 0)"
        for channel, name in SENSORS.items()
    }
    return (
        files.select(
            "*",
            *alias_columns(
                root_group="nvl2(open_error, NULL, array_min(channels.root))"
            ),
        )
        .selectExpr("*", "filter(channels, e -> e.root = root_group) AS entries")
        .select("*", *alias_columns(**channel_exprs))
    )


def grouped_manifest(files: DataFrame) -> DataFrame:
    """Return one header per grouped upload with its identity, root group and available channels."""
    return with_sensor_columns(files).select(
        *UPLOAD_COLUMNS,
        *_identity_columns(PIN_ATTRIBUTE),
        *alias_columns(
            decode_error="open_error",
            root_group="root_group",
            has_acc_data="acc.t IS NOT NULL",
            has_hr=f"array_contains(entries.sensor, '{SENSORS['hr']}') IS TRUE",
            has_hr_data="hr.t IS NOT NULL AND hr.readings IS NOT NULL",
            has_steps=f"array_contains(entries.sensor, '{SENSORS['step']}') IS TRUE",
            has_step_data="step.t IS NOT NULL",
            lengths_match="(array_size(hr.t) = array_size(hr.readings)) IS NOT FALSE",
        ),
    )


def scan_grouped(files: DataFrame) -> DataFrame:
    """Explode grouped uploads into file_id, channel, position, t and value (heart rate only)."""
    channels = with_sensor_columns(files).selectExpr(
        "file_id",
        """stack(3,
            'acc', acc.t, array_repeat(double(NULL), array_size(acc.t)),
            'hr', hr.t, hr.readings,
            'step', step.t, array_repeat(double(NULL), array_size(step.t))
        ) AS (channel, times, readings)""",
    )
    return zip_samples(
        channels, ["file_id", "channel"], {"t": "times", "value": "readings"}
    )


def flat_manifest(files: DataFrame) -> DataFrame:
    """Return one header per flat upload with its identity, dataset presence and length checks."""
    datasets = FLAT_DATASETS.values()
    sizes = ", ".join(f"array_size({name.lower()})" for name in datasets)
    missing = ", ".join(
        f"if({name.lower()} IS NULL, '{name}', NULL)" for name in datasets
    )
    return files.select(
        *UPLOAD_COLUMNS,
        *_identity_columns(DEVICE_ATTRIBUTE),
        *alias_columns(
            decode_error="open_error",
            missing_dataset=f"if(open_error IS NULL, coalesce({missing}), NULL)",
            lengths_match=f"open_error IS NOT NULL OR least({sizes}) <=> greatest({sizes})",
            samples="if(open_error IS NULL, bigint(array_size(timestamps)), NULL)",
        ),
    )


def filter_complete_flat_files(files: DataFrame) -> DataFrame:
    """Keep flat uploads that opened successfully and have all six arrays with equal lengths."""
    return files.filter("open_error IS NULL").filter(
        _equal_lengths_sql(*_FLAT_ARRAYS.values())
    )


def scan_flat(files: DataFrame) -> DataFrame:
    """Explode flat uploads into file_id, position, t, heart_rate, steps, x, y and z."""
    return zip_samples(filter_complete_flat_files(files), ["file_id"], _FLAT_ARRAYS)


def _equal_lengths_sql(first: str, *others: str) -> str:
    return " AND ".join(
        f"array_size({first}) = array_size({other})" for other in others
    )


def _identity_columns(attribute: str) -> list[Column]:
    attr_sql = f"if(open_error IS NULL, get(filter(attrs, a -> a.name = '{attribute}'), 0), NULL)"
    return alias_columns(
        id_kind=f"""CASE
            WHEN {attr_sql} IS NULL THEN 'missing'
            WHEN {attr_sql}.kind IN {PIN_KINDS} THEN {attr_sql}.kind
            ELSE 'other'
        END""",
        id_text=f"{attr_sql}.text",
    )
