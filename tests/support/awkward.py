"""Generate small synthetic tables with a high rate of edge cases and malformed values."""

import random
from datetime import date, timedelta
from itertools import accumulate

from pulsefold.sources.file_rows import FLAT_DATASETS
from tests.support.rows import (
    INF,
    NAN,
    T0,
    at,
    channel,
    flat_header,
    flat_sample,
    grouped_header,
    grouped_samples,
    upload_notification,
)

# Start just before an hour boundary, the Unix epoch, and both DST transitions in New York.
START_OFFSETS = [
    0,
    0,
    86_400 * 3,
    -T0 - 400,
    1710053700 - T0,
    1730613300 - T0,
    1710046500 - T0,
]
GAP_SECONDS = [0, 0.125, 4.875, 5, 5.125, 12, 20, 29.875, 30, 30.125]
LONG_GAP_SECONDS = [60, 60.125, 240, 300, 300.125, 420, 3600, 3600.5]
HEART_RATES = [0, 61, 70, 70.5, 71, 72, 80, 101, 101.015625, 125, 160]
DIARY_SECONDS = [-60, 0, 90, 300, 2e11]
MISSING = [None, NAN]
BAD_TIMES = [INF, -INF, 1.7e12, -T0]

PINS = [
    *[("str", pin) for pin in ("1", "1", "1", "2", "2", "3", "4", "5")],
    ("str", None),
    ("str", ""),
    ("str", " 1 "),
    ("str", "../1"),
    ("str", "InvalidPIN"),
    ("str", '"prüf"\\\t[😀]'),
    ("str", "\uff5e"),
    ("bytes", "b'1'"),
    ("bytes", "b'1.0'"),
    ("float64", "1.0"),
    ("other", "1"),
    ("missing", None),
]
DEVICES = ["W1", "W1", "W1", "W2", "W3", "unknown", "", None]
TIME_ZONES = ["America/New_York", "Australia/Adelaide", "local time", None, "+05:00"]
OUTPUT_FILES = [
    "day.json",
    "out/day.json",
    "out/",
    "",
    "/abs.json",
    "a/../b.json",
    "..",
    "a..b/..",
]
OUTPUT_FOLDERS = ["out", "out", "out/", "", "/abs", "a/..", "a..b"]
FOLDERS = [
    "/up/s/w{}/raw/site:1:1/",
    "up/s/w{}/raw/2/",
    "/w{}/b/c/",
    "w{}/b/c/",
    " /s//r/x:/",
    "",
]
FILE_SUFFIXES = ".h5|.hdf5|.hdf5|.hdf5.b.hdf5|.HDF5|.h5\n|.h5\u00a0|.txt||/|.".split(
    "|"
)


class EdgeCaseGenerator(random.Random):
    def sometimes(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def path(self, name) -> str:
        folder = self.choice(FOLDERS).format(self.randrange(30))
        return f"{folder}{self.choice(['', '', '.', '_', '..'])}{name}{self.choice(FILE_SUFFIXES)}"

    def times(self, start: float, count: int, gaps: list) -> list:
        long_gap_prob = 3 / (count + 30)
        deltas = (
            self.sometimes(long_gap_prob, LONG_GAP_SECONDS, self.choice(gaps))
            for _ in range(count)
        )
        times = list(accumulate(deltas, initial=start))[:count]
        if times and self.random() < 0.08:
            times[self.randrange(count)] = self.choice([*BAD_TIMES, start - 100])
        return [self.sometimes(0.02, MISSING, t) for t in times]

    def rates(self, count: int, missing: float = 0.05) -> list:
        base_rates = accumulate(
            [125, *range(count)], lambda bpm, _: self.sometimes(0.15, HEART_RATES, bpm)
        )
        rates = [self.sometimes(missing, MISSING, bpm) for bpm in base_rates][:count]
        return [self.sometimes(0.1 / (count + 1), [INF, -INF], bpm) for bpm in rates]

    def sensors(self) -> dict:
        start = self.choice(START_OFFSETS) + self.choice([0, 0, 17.5, 600])
        hr_times = self.times(
            start - 70, self.choice([0, 1, 3, 130, 130, 260]), GAP_SECONDS
        )
        step_times = self.times(
            start - 10, self.choice([0, 0, 29, 30, 700]), [0, 0.5, 0.5, 0.75]
        )
        step_times += self.times(start + 900, self.choice([0, 0, 40]), [4.875, 5])
        return {
            "acc": self.times(start, self.choice([0, 1, *[120] * 8, 240]), GAP_SECONDS),
            "hr": list(zip(hr_times, self.rates(len(hr_times)), strict=True)),
            "step": step_times,
        }

    def flat_rows(self, recording_id: str) -> list[dict]:
        count, gaps = self.choice(
            [(0, [1]), (1, [1]), (900, [0.125]), *[(170, GAP_SECONDS[:6])] * 7]
        )
        times = self.times(self.choice(START_OFFSETS), count, gaps)
        amplitude = self.choice([4, 4, 40, 400])
        scale = self.sometimes(0.2, [128, 0.125], 1)
        step_prob = self.choice([0, 0.01, 0.5])
        rows = []
        for t, bpm in zip(times, self.rates(count, missing=0.02), strict=True):
            axes = (
                scale * (baseline + self.randint(-amplitude, amplitude) / 64)
                for baseline in (0, -1, 9.75)
            )
            axes = (self.sometimes(0.01, [*MISSING, INF], axis) for axis in axes)
            steps = self.sometimes(step_prob, [0.25, 1, 2.5, -7.75, *MISSING], 0)
            steps = self.sometimes(2e-4, [INF], steps)
            rows.append(flat_sample(recording_id, t, bpm, steps, *axes))
        return rows

    def faults(self, **edge_cases) -> dict:
        return {
            name: self.choice(values)
            for name, values in edge_cases.items()
            if self.random() < 0.04
        }

    def upload(self, file_id: int, id_attribute: str, output_paths: list) -> dict:
        attrs = [
            {
                "name": self.choice([id_attribute, id_attribute, "Pin", None]),
                "kind": kind,
                "text": text,
            }
            for kind, text in self.sample([*PINS, ("int64", "7"), (None, "8")], 2)
        ]
        return {
            **upload_notification(
                file_id,
                EdgeCaseGenerator(file_id % 23).path(file_id % 17),
                self.choice([0, 0.5, 9e4]),
            ),
            "output_path": self.sometimes(0.3, output_paths, output_paths[1]),
            "attrs": self.sometimes(0.1, [None, [], [None]], attrs),
            **self.faults(open_error=["", "truncated"]),
        }

    def grouped_upload(self, file_id: int) -> dict:
        sensors = self.sensors()
        increments = (self.sometimes(0.02, [-40, 0, 3], 1) for _ in sensors["step"])
        step_counts = [
            self.sometimes(0.03, [*MISSING, INF], n) for n in accumulate(increments)
        ]
        entries = [
            channel("Accelerometer", sensors["acc"]),
            channel(
                "Heart_rate",
                [t for t, _ in sensors["hr"]],
                [bpm for _, bpm in sensors["hr"]],
            ),
            channel("Step_count", sensors["step"], step_counts),
        ]
        entries += self.sometimes(0.2, [[channel("Heart_rate", [5], [99])]], [])
        edge_cases = {
            "root": [None, "Z", "A"],
            "name": ["Ch_1"],
            "t": [None],
            "readings": [None, [1]],
        }
        entries = [
            entry | self.faults(sensor=["Light", None], **edge_cases)
            for entry in entries
        ]
        entries += self.sometimes(0.1, [[None]], [])
        self.shuffle(entries)
        channels = self.sometimes(0.05, [None, []], entries)
        return {**self.upload(file_id, "pin", OUTPUT_FILES), "channels": channels}

    def flat_upload(self, file_id: int) -> dict:
        rows = self.flat_rows("")
        columns = {dataset.lower(): column for column, dataset in FLAT_DATASETS.items()}
        arrays = {
            name: [row[column] for row in rows] for name, column in columns.items()
        }
        faults = self.faults(**dict.fromkeys(columns, [None, [1.0]]))
        return self.upload(file_id, "deviceid", OUTPUT_FOLDERS) | arrays | faults

    def grouped_recording(self, recording_id: str) -> dict:
        kind, text = self.choice(PINS)
        flags = ("lengths_match", "has_acc_data", "has_hr_data", "has_step_data")
        return grouped_header(
            recording_id,
            id_kind=kind,
            id_text=text,
            output_path=self.choice(OUTPUT_FILES),
            uploaded_at=at(self.choice([0, 0.001, 83_000, 200_000])),
            has_hr=self.random() > 0.1,
            has_steps=self.random() > 0.1,
            **self.faults(decode_error=["", "x"], root_group=[None]),
            **self.faults(**dict.fromkeys(flags, [False])),
        )

    def flat_recording(self, recording_id: str) -> dict:
        return flat_header(
            recording_id,
            id_text=self.choice(DEVICES),
            output_path=self.choice(OUTPUT_FOLDERS),
            **self.faults(
                decode_error=[""], missing_dataset=["", "X"], lengths_match=[False]
            ),
        )

    def wearer(self, pwid: str, time_zone: str | None, deviceid: str | None) -> dict:
        enrolled_on = date(2024, 2, 20) + timedelta(
            days=self.choice([0, 0, 10, 18, 19, 40])
        )
        return {
            "pwid": pwid,
            "site": self.choice(["alder", "unknown", None]),
            "time_zone": time_zone,
            "birth_year": self.choice([None, 1944, 2004, 2006]),
            "enrolled_on": enrolled_on,
            "left_on": self.choice(
                [None, None, date(2024, 3, 10), date(2024, 3, 1), date.max]
            ),
            "deviceid": deviceid,
        }

    def diary_entry(self, label_id: int, sample: dict) -> dict:
        start = sample["t"] // 30 * 30 - T0
        return {
            "label_id": label_id,
            "recording_id": sample["recording_id"],
            "started_at": at(start + self.choice([0, 0, 0.001])),
            "ended_at": self.sometimes(
                0.1, [None], at(start + self.choice(DIARY_SECONDS))
            ),
            "activity": self.choice(["rest", "rest", " Rest ", "WALK", None]),
        }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = EdgeCaseGenerator(seed)
    grouped_ids = [rng.path(i) for i in range(80)]
    flat_ids = [
        grouped_ids[0],
        *dict.fromkeys(rng.path(f"f{i % 20}") for i in range(50)),
    ]

    grouped = [
        row
        for name in grouped_ids[:-3]
        for row in grouped_samples(name, **rng.sensors())
    ]
    grouped += [row | {"channel": "HR"} for row in rng.sample(grouped, 10)]
    grouped += rng.sample(grouped, 200) + rng.sample(grouped, 20) * 4
    original_id = rng.choice(grouped)["recording_id"]
    original_rows = [row for row in grouped if row["recording_id"] == original_id]
    grouped += [row | {"recording_id": grouped_ids[-1]} for row in original_rows]
    grouped += [row | {"recording_id": grouped_ids[-2]} for row in original_rows[1:]]
    rng.shuffle(grouped)
    flat = [row for name in flat_ids for row in rng.flat_rows(name)]

    grouped_files = [rng.grouped_upload(i) for i in range(60)]
    flat_files = [rng.flat_upload(i) for i in range(100, 150)]
    for files in (grouped_files, flat_files):
        for upload in rng.sample(files, 25):
            upload["path"] = rng.choice(files)["path"]
    upload_paths = [*grouped_ids[5:], *flat_ids[5:], *map(rng.path, range(30)), ".h5"]
    uploads = [
        upload_notification(
            i, path, rng.choice([0, 120, 172_800, 172_920]), rng.choice([0, None, 512])
        )
        for i, path in enumerate(rng.choices(upload_paths, k=220), start=1000)
    ]
    valid_time_rows = [
        row for row in flat if row["t"] is not None and abs(row["t"]) < 2e9
    ]
    wearer_details = zip(
        "12345", TIME_ZONES, ["W1", "W1", "W2", "unknown", None], strict=True
    )
    return {
        "grouped_files": grouped_files,
        "flat_files": flat_files,
        "grouped_recordings": [rng.grouped_recording(name) for name in grouped_ids[2:]],
        "grouped_samples": grouped,
        "flat_recordings": [rng.flat_recording(name) for name in flat_ids[:-2]],
        "flat_samples": flat + rng.sample(flat, 100),
        "uploads": uploads + rng.sample(uploads, 40),
        "wearers": [rng.wearer(*details) for details in wearer_details],
        "activity_labels": [
            rng.diary_entry(*pair)
            for pair in enumerate(rng.sample(valid_time_rows, 90))
        ],
    }
