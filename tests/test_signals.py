import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest

from pulsefold.plans.quality.repeats import (
    collapse_repeated_samples,
    duplicate_recordings,
    overlapping_recordings,
)
from pulsefold.plans.signals.heart_rate import despiked_heart_rate, smoothed_heart_rate
from pulsefold.plans.signals.movement import movement_rhythm
from pulsefold.plans.signals.thinning import compress_heart_rate
from tests.support.results import records, run_sql, collect_tuples
from tests.support.rows import NAN, at, flat_sample, grouped_samples


@pytest.mark.parametrize(("data", "block_seconds"), [("awkward", 45), ("study", 3600)])
def test_segments_meet_error_bound_and_cannot_be_merged(
    spark, request, tmp_path, data, block_seconds
):
    data_dir = request.getfixturevalue(data)
    rows = collect_tuples(
        compress_heart_rate(spark, data_dir, str(tmp_path), block_seconds=block_seconds)
    )
    readings = run_sql(
        """SELECT recording_id, t, sum(value) / count(*) FROM grouped_samples
           WHERE channel = 'hr' AND isfinite(value) AND isfinite(t) AND abs(t) <= 9223372036
           GROUP BY ALL""",
        data_dir,
    )
    assert [row[:3] for row in rows] == sorted(
        tuple(row.values()) for row in readings.to_pylist()
    )
    assert all(
        prev[3] <= curr[3] for prev, curr in pairwise(rows) if prev[0] == curr[0]
    )

    segments = defaultdict(dict)
    for recording_id, t, value, start, level in rows:
        assert abs(value - level) <= 5
        segments[recording_id, start, level][t] = value
    assert all(min(values) == start for (_, start, _), values in segments.items())
    for (left_key, left_readings), (right_key, right_readings) in pairwise(
        segments.items()
    ):
        merged_values = [*left_readings.values(), *right_readings.values()]
        assert (
            left_key[0] != right_key[0] or max(merged_values) - min(merged_values) > 10
        )

    stored_segments = collect_tuples(
        spark.read.parquet(f"{tmp_path}/heart_rate_segments.parquet")
    )
    assert stored_segments == [
        (*key, max(values), len(values)) for key, values in segments.items()
    ]


def test_smoothing_matches_recurrence_over_multiple_days(spark, tables):
    rng = random.Random(4)
    readings, expected = [], {}
    t, level = 0, None
    for _ in range(4000):
        gap_seconds = (
            rng.choice([0.125, 7, 20, 45, 200]) if rng.random() < 0.998 else 20_000
        )
        t, bpm = t + gap_seconds, rng.randint(40, 200)
        level = (
            bpm if level is None else bpm + (level - bpm) * math.exp(-gap_seconds / 60)
        )
        readings.append((t, bpm))
        expected[at(t // 60 * 60)] = level

    result_df = smoothed_heart_rate(
        spark, tables(grouped_samples=grouped_samples("a", hr=readings))
    )
    assert dict(collect_tuples(result_df, "minute", "level")) == pytest.approx(
        expected, rel=1e-13
    )


@pytest.mark.parametrize(("huge", "pause"), [(1e200, 60), (1e308, 6000)])
def test_smoothing_does_not_truncate_decay_of_extreme_reading(
    spark, tables, huge, pause
):
    readings = [(pause * n, 70 if n else huge) for n in range(800)]
    expected = accumulate(
        (bpm for _, bpm in readings),
        lambda level, bpm: bpm + (level - bpm) * math.exp(-pause / 60),
    )
    result_df = smoothed_heart_rate(
        spark, tables(grouped_samples=grouped_samples("a", hr=readings))
    )
    actual = [level for _, level in collect_tuples(result_df, "minute", "level")]
    assert actual == pytest.approx(list(expected), rel=1e-11)


def test_despiking_retains_all_repeated_readings_from_stuck_sensor(spark, tables):
    readings = [
        (0, 70),
        (1, 70),
        *[(2, 180)] * 500,
        (3, 70),
        (4, 70),
        (5, 180),
        (6, 70),
        (7, 70),
    ]
    result_df = despiked_heart_rate(
        spark, tables(grouped_samples=grouped_samples("a", hr=readings))
    )
    # The spikes are the readings just before and after the repeated 180s, and the isolated 180.
    assert collect_tuples(result_df, "readings", "spikes", "heart_rate") == [
        (507, 3, 179)
    ]


def test_movement_rhythm_handles_minute_spanning_multiple_batches(spark, tables):
    times = [n / 500 for n in range(30_000)]
    samples = [
        flat_sample("a", t, z=10 + 2 * math.sin(math.tau * 112 * t / 60)) for t in times
    ]
    samples += [flat_sample("still", t) for t in times[:300]]
    assert collect_tuples(
        movement_rhythm(spark, tables(flat_samples=samples)),
        "cycles_per_minute",
        "amplitude",
    ) == [(30, 0), (112, pytest.approx(2))]


def test_sample_deduplication_is_idempotent(spark, awkward, tables, tmp_path):
    duplicates = records(collapse_repeated_samples(spark, awkward, str(tmp_path)))
    deduplicated = records(
        spark.read.parquet(f"{tmp_path}/cleaned_grouped_samples.parquet")
    )
    input_count = run_sql("FROM grouped_samples", awkward).num_rows
    assert len(deduplicated) == input_count - sum(
        row["copies"] - 1 for row in duplicates
    )
    assert collapse_repeated_samples(
        spark, tables(grouped_samples=deduplicated)
    ).isEmpty()


def test_duplicate_recordings_require_same_multiset_of_rows(spark, tables):
    rows_by_recording = {
        "a": [(0.0, None), (5.0, 1.0), (5.0, 1.0)],
        "copy": [(5.0, 1.0), (-0.0, NAN), (5.0, 1.0)],
        "other repeat": [(0.0, None), (0.0, None), (5.0, 1.0)],
        "other pair": [(0.0, None), (6.0, 1.0), (6.0, 1.0)],
        "swapped": [(None, 0.0), (5.0, 1.0), (5.0, 1.0)],
    }
    samples = [
        {"recording_id": recording_id, "channel": "hr", "t": t, "value": value}
        for recording_id, rows in rows_by_recording.items()
        for t, value in rows
    ]
    duplicates_df = duplicate_recordings(spark, tables(grouped_samples=samples))
    assert collect_tuples(duplicates_df) == [("a", "a", 2, 3), ("copy", "a", 2, 3)]
