"""JSON-backed fake HDF5 files for environments without h5py."""

import json
from contextlib import AbstractContextManager
from functools import reduce
from pathlib import Path

import numpy as np

from tests.support.rows import T0

# The Python types that h5py returns for attributes.
ATTRIBUTE_TYPES = {
    "str": str,
    "bytes": np.bytes_,
    "float64": np.float64,
    "int64": np.int64,
}


class FakeHdf5File(dict, AbstractContextManager):
    """A fake implementing the subset of the `h5py.File` API that the decoder uses."""

    def __init__(self, stream):
        payload = json.loads(stream.read())
        self.attrs = {
            name: ATTRIBUTE_TYPES[kind](value)
            for name, (kind, value) in payload["attrs"].items()
        }
        for path, values in sorted(payload["datasets"].items()):
            *groups, name = path.split("/")
            group = reduce(
                lambda parent, child: parent.setdefault(child, {}), groups, self
            )
            group[name] = np.array(values)

    def __exit__(self, *_):
        return None


def write_fake_hdf5(file: Path, datasets: dict, **attrs: tuple) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(json.dumps({"datasets": datasets, "attrs": attrs}))


def grouped_datasets(acc=None, hr=None, step=None, root: str = "Watch") -> dict:
    """Build datasets from `acc` and `step` time offsets and `hr` (offset, bpm) pairs.

    Pass None to omit a sensor.
    """
    offsets_by_sensor = {
        "Accelerometer": acc,
        "Heart_rate": hr and [t for t, _ in hr],
        "Step_count": step,
    }
    datasets = {
        f"{root}/{sensor}/Ch_0/Data/t": [T0 + t for t in offsets]
        for sensor, offsets in offsets_by_sensor.items()
        if offsets is not None
    }
    if hr is not None:
        datasets[f"{root}/Heart_rate/Ch_0/Data/heart_rate"] = [bpm for _, bpm in hr]
    return datasets


def flat_datasets(offsets) -> dict:
    constants = {"HR": 70, "Steps": 1, "X": 0.125, "Y": -1, "Z": 9.75}
    return {"timestamps": [T0 + t for t in offsets]} | {
        name: [value] * len(offsets) for name, value in constants.items()
    }
