"""Tests for study reports against hand-computed results, and sleep against held-out diaries.

New York moved its clocks from 02:00 to 03:00 on Sunday 2024-03-10, at 07:00 UTC.
"""

from datetime import UTC, date, datetime
from statistics import median

import pytest

from pulsefold.layouts import FLAT
from pulsefold.plans.study.heart import (
    heart_rate_zones,
    hourly_profile,
    resting_heart_rate,
)
from pulsefold.plans.study.sleep import sleep_periods
from pulsefold.plans.study.wear import watch_agreement, wear_compliance
from pulsefold.sources.tables import read_table
from tests.support.results import records, collect_tuples
from tests.support.rows import (
    T0,
    flat_header,
    flat_sample,
    grouped_header,
    grouped_samples,
)


def utc(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def wearer(pwid: str, **overrides) -> dict:
    defaults = {
        "site": "east",
        "time_zone": "America/New_York",
        "enrolled_on": date(2024, 3, 8),
    }
    return {"pwid": pwid, "birth_year": 2004, **defaults, **overrides}


def make_wear_tables(*recordings: tuple[str, datetime, list[tuple[int, int]]]) -> dict:
    """Build grouped tables from each recording's pwid, start time, and per-minute (bpm, steps)."""
    headers, samples = [], []
    for index, (pwid, start, minutes) in enumerate(recordings):
        readings = [
            (start.timestamp() - T0 + 60 * n, *minute)
            for n, minute in enumerate(minutes)
        ]
        headers.append(grouped_header(f"r{index}", id_text=pwid))
        samples += grouped_samples(
            f"r{index}",
            acc=[t for t, _, _ in readings],
            hr=[(t, bpm) for t, bpm, _ in readings],
            step=[t for t, _, steps in readings for _ in range(steps)],
        )
    return {"grouped_recordings": headers, "grouped_samples": samples}


def test_heart_rate_zones_split_weeks_at_local_midnight_during_dst(spark, tables):
    # At age 20, the maximum heart rate is 200. With DST, Monday starts at 04:00 UTC, not 05:00.
    minutes = [(99, 1), (100, 2), (139, 3), (0, 9), (140, 4)]
    recordings = ("1", utc(11, 3, 56), minutes), ("2", utc(11, 3, 56), minutes[:1])
    data = tables(
        wearers=[wearer("1"), wearer("2", birth_year=None)],
        **make_wear_tables(*recordings),
    )
    assert collect_tuples(heart_rate_zones(spark, data)) == [
        ("1", date(2024, 3, 4), "light", 1, 1),
        ("1", date(2024, 3, 4), "moderate", 2, 5),
        ("1", date(2024, 3, 11), "vigorous", 1, 4),
        ("2", date(2024, 3, 4), "unknown", 1, 1),
    ]


def test_hourly_profile_skips_dst_gap_and_weights_wearers_equally(spark, tables):
    recordings = (
        ("1", utc(10, 6, 57), [(60, 0), (62, 3), (0, 6), (90, 10)]),
        ("2", utc(10, 6, 59), [(81, 1)]),
    )
    data = tables(wearers=[wearer("1"), wearer("2")], **make_wear_tables(*recordings))
    assert collect_tuples(hourly_profile(spark, data)) == [
        ("east", True, 1, 2, 4, (61 + 81) / 2, (3 + 1) / 2),
        ("east", True, 3, 1, 1, 90, 10),
    ]


def test_wear_compliance_uses_local_day_boundaries_across_dst(spark, tables):
    # Local day 2024-03-10 runs from 05:00 UTC to 04:00 UTC the next day and has 29 wear minutes.
    recordings = ("1", utc(10, 4, 30), [(70, 0)] * 45), (
        "1",
        utc(11, 3, 46),
        [(70, 0)] * 44,
    )
    wearers = [
        wearer("1", left_on=date(2024, 3, 13)),
        wearer("2", left_on=date(2024, 3, 1)),
    ]
    assert collect_tuples(
        wear_compliance(spark, tables(wearers=wearers, **make_wear_tables(*recordings)))
    ) == [
        ("1", "east", 6, 2, 2 / 6, 2),
        ("2", "east", 0, 0, None, 0),
    ]


def test_resting_heart_rate_uses_lowest_inactive_window_per_local_day(spark, tables):
    recordings = (
        ("1", utc(10, 4, 55), [(60, 0)] * 10),
        ("1", utc(10, 6, 55), [(80, 0), *[(56, 0)] * 10, (40, 1), *[(40, 0)] * 9]),
        ("1", utc(11, 4, 0), [(70, 0)] * 11),
    )
    assert collect_tuples(
        resting_heart_rate(
            spark, tables(wearers=[wearer("1")], **make_wear_tables(*recordings))
        )
    ) == [
        ("1", date(2024, 3, 9), 60, utc(10, 4, 55), None, 0),
        ("1", date(2024, 3, 10), 56, utc(10, 6, 56), 60, 1),
        ("1", date(2024, 3, 11), 70, utc(11, 4, 0), 58, 2),
    ]


def test_watch_agreement_compares_minutes_where_both_have_heart_rate(spark, tables):
    start = utc(10, 6, 58)
    data = tables(
        wearers=[wearer("1", deviceid="W1")],
        flat_recordings=[flat_header("f")],
        flat_samples=[
            flat_sample("f", start.timestamp() - T0 + 60 * minute, bpm, steps=2)
            for minute, bpm in enumerate([72, 70, 66, 0, 70])
        ],
        **make_wear_tables(("1", start, [(70, 1), (71, 2), (70, 4), (90, 8)])),
    )
    # The heart rate differences are -2, 1 and 4.
    assert collect_tuples(watch_agreement(spark, data)) == [
        ("1", 3, 1, pytest.approx(7 / 3), 3, 7, 6)
    ]


def test_sleep_periods_match_diaries_for_complete_nights(spark, study):
    headers_df, samples_df = FLAT.unpack(
        spark.read.parquet(f"{study}/night_files.parquet")
    )
    wearers_df = read_table(spark, study, "wearers")
    sleep_df = sleep_periods(
        spark,
        {
            "flat_recordings": headers_df,
            "flat_samples": samples_df,
            "wearers": wearers_df,
        },
    )
    diary_df = spark.read.parquet(f"{study}/sleep_diary.parquet").dropna()
    nights = records(diary_df.join(sleep_df, ["pwid", "night"]))
    assert len(nights) >= 0.75 * diary_df.count()
    for estimated_col, diary_col in (("onset", "asleep_at"), ("waking", "awake_at")):
        errors = (
            abs(night[estimated_col] - night[diary_col]).total_seconds()
            for night in nights
        )
        assert median(errors) <= 15 * 60
