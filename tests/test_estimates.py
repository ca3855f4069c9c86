"""Test that estimation jobs stay within their documented error bounds."""

from datetime import date

import numpy as np
import pytest

from pulsefold.plans.study.estimates import (
    approx_active_wearers,
    approx_heart_rate_percentiles,
)
from pulsefold.plans.study.sleep import sleep_periods
from pulsefold.sql_definitions import load_sql_definition
from tests.support.results import run_sql, collect_tuples
from tests.support.rows import at, flat_header, flat_sample


@pytest.fixture(params=["study", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinguishes_sleep_from_rest_and_non_wear(spark, tables):
    asleep = (52, 0, 0.03)
    resting = (70, 0, 0.5)
    walking = (90, 9, 2)
    non_wear = (0, 0, 0)
    night_phases = [(resting, 60), (asleep, 120), (walking, 10), (asleep, 200)]
    night_phases += [(resting, 60), (asleep, 30)]
    cases = {
        "sleeper": (night_phases, 1),
        "in mg": (night_phases, 102),
        "table": ([(non_wear, 400)], 1),
    }
    # 2023-12-31 22:00 in America/New_York.
    start_offset = 2 * 3600 + 120

    samples = []
    for name, (phases, unit_scale) in cases.items():
        minute_states = (state for state, duration in phases for _ in range(duration))
        for minute, (bpm, steps, amplitude) in enumerate(minute_states):
            samples += [
                flat_sample(
                    name,
                    start_offset + 60 * minute,
                    bpm,
                    steps,
                    z=unit_scale * (9.8 + sign * amplitude),
                )
                for sign in (-1, 1)
            ]
    wearer = {"time_zone": "America/New_York", "enrolled_on": date(2023, 1, 1)}
    input_dir = tables(
        flat_recordings=[flat_header(name, id_text=name) for name in cases],
        flat_samples=samples,
        wearers=[wearer | {"pwid": name, "deviceid": name} for name in cases],
    )
    expected = (
        date(2023, 12, 31),
        at(start_offset + 60 * 60),
        at(start_offset + 390 * 60),
        320,
        1,
        10,
        52,
    )
    assert collect_tuples(sleep_periods(spark, input_dir)) == [
        ("in mg", *expected),
        ("sleeper", *expected),
    ]


def test_sleep_period_precision_and_recall_against_diary(spark, study):
    periods = collect_tuples(sleep_periods(spark, study), "pwid", "onset", "waking")
    query = f"""
        SELECT pwid, timezone('UTC', minute) AS minute, label = 'sleep' AS asleep
        FROM ({load_sql_definition("labelled_minutes")}) JOIN wearers USING (deviceid)
        WHERE label IS NOT NULL"""
    diary = run_sql(query, study).to_pandas()
    predicted_asleep = np.any(
        [
            (diary.pwid == pwid) & diary.minute.between(*span, "left")
            for pwid, *span in periods
        ],
        0,
    )
    assert diary.asleep[predicted_asleep].mean() >= 0.9
    assert predicted_asleep[diary.asleep].mean() >= 0.6
