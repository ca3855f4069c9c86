"""Row builders for the input tables. Rows are valid unless a test overrides the defaults."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsefold.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

# 2024-01-01T00:58:00Z. Builders take times as offsets in seconds from this timestamp.
T0 = 1704070680


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(T0, UTC) + timedelta(seconds=seconds)


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path, write_statistics=False
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def grouped_header(recording_id: str, **changes) -> dict:
    flags = (
        "lengths_match",
        "has_acc_data",
        "has_hr",
        "has_hr_data",
        "has_steps",
        "has_step_data",
    )
    return {
        "recording_id": recording_id,
        "id_kind": "str",
        "id_text": "4711",
        "output_path": f"out/{recording_id}.json",
        "root_group": "Watch",
        "uploaded_at": at(3600),
        **dict.fromkeys(flags, True),
        **changes,
    }


def flat_header(recording_id: str, **changes) -> dict:
    return {
        "recording_id": recording_id,
        "id_kind": "str",
        "id_text": "W1",
        "output_path": "out",
        "lengths_match": True,
        "uploaded_at": at(3600),
        **changes,
    }


def grouped_samples(recording_id: str, acc=(), hr=(), step=()) -> list[dict]:
    """Build sample rows from `acc` and `step` time offsets and `hr` (offset, bpm) pairs."""
    samples = [
        *(("acc", t, None) for t in acc),
        *(("hr", t, bpm) for t, bpm in hr),
        *(("step", t, None) for t in step),
    ]
    return [
        {
            "recording_id": recording_id,
            "channel": channel,
            "t": _to_epoch_seconds(t),
            "value": value,
        }
        for channel, t, value in samples
    ]


def flat_sample(recording_id: str, t, heart_rate=70, steps=0, x=0, y=0, z=9.75) -> dict:
    measurements = {"heart_rate": heart_rate, "steps": steps, "x": x, "y": y, "z": z}
    return {"recording_id": recording_id, "t": _to_epoch_seconds(t), **measurements}


def channel(sensor: str, offsets, readings=None, root="Watch", name="Ch_0") -> dict:
    times = (
        None if offsets is None else [_to_epoch_seconds(seconds) for seconds in offsets]
    )
    return {
        "root": root,
        "sensor": sensor,
        "name": name,
        "t": times,
        "readings": readings,
    }


def grouped_file(
    file_id: int, path: str, upload_offset: float, acc=(0,), hr=(), pin="4711"
) -> dict:
    heart_rate = channel("Heart_rate", [t for t, _ in hr], [bpm for _, bpm in hr])
    return {
        **upload_notification(file_id, path, upload_offset),
        "output_path": f"out/{file_id}.json",
        "attrs": [{"name": "pin", "kind": "str", "text": pin}],
        "channels": [channel("Accelerometer", acc), heart_rate],
    }


def flat_file(
    file_id: int, path: str, upload_offset: float, times=(0,), heart_rate=70
) -> dict:
    return {
        **upload_notification(file_id, path, upload_offset),
        "output_path": "out",
        "attrs": [{"name": "deviceid", "kind": "str", "text": "W1"}],
        "timestamps": [_to_epoch_seconds(t) for t in times],
        "hr": [heart_rate] * len(times),
        **{name: [1.0] * len(times) for name in ("steps", "x", "y", "z")},
    }


def upload_notification(
    file_id: int, path: str, upload_offset: float, size_bytes: int | None = 100
) -> dict:
    return {
        "file_id": file_id,
        "path": path,
        "uploaded_at": at(upload_offset),
        "size_bytes": size_bytes,
    }


def _to_epoch_seconds(seconds: float | None) -> float | None:
    return None if seconds is None else float(T0 + seconds)
