"""Tests for late-arriving data, retractions, and crash recovery in streaming jobs."""

import json
import os
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from pulsefold.layouts import FLAT, GROUPED
from pulsefold.sources.tables import read_table_stream
from pulsefold.streaming.flat_samples import FlatMinutes, HeartRateAlerts
from pulsefold.streaming.grouped_samples import (
    GroupedMinutes,
    SlidingActivity,
    WearSessions,
)
from pulsefold.streaming.new_files import FileIngestJob
from pulsefold.streaming.notices import InactiveWatches, UploadCounts
from tests.support.results import collect_tuples
from tests.support.rows import (
    INF,
    NAN,
    T0,
    at,
    flat_file,
    flat_sample,
    grouped_file,
    grouped_header,
    grouped_samples,
    upload_notification,
    write_rows,
)


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    """Compact the change log on the second batch, which is also where the tests inject a crash."""
    monkeypatch.setattr("pulsefold.sinks.change_log.MERGE_EVERY", 2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Provide a function that runs a job on a new micro-batch and returns the job's result.

    With `crash`, the job first fails after writing the batch but before Spark commits it to the
    checkpoint, so the batch is replayed on restart.
    """
    input_dir = tmp_path / "inbox"
    file_counter = count()

    def run_batch(job, rows, crash=False):
        write_rows(input_dir / f"{next(file_counter)}.parquet", job.source, rows)
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("lost power")

        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(job, "store", store_then_fail)
                with pytest.raises(StreamingQueryException, match="lost power"):
                    job.run("unused", str(input_dir))
        return job.run("unused", str(input_dir))

    return run_batch


@pytest.fixture
def recordings(spark, tables):
    data = tables(grouped_recordings=[grouped_header("a"), grouped_header("b")])
    return GROUPED.read(spark, data, "recordings")


def test_late_samples_insert_update_and_retract_minutes(recordings, output, deliver):
    job = GroupedMinutes(recordings, output)
    columns = ("recording_id", "timestamp", "heart_rate", "step_count")
    initial_rows = grouped_samples(
        "a", [0], [(0, 70), (120, 90)], [1]
    ) + grouped_samples("b", [0])
    assert collect_tuples(deliver(job, initial_rows), *columns) == [
        ("a", "2024-01-01T00:58:00Z", 70, 1),
        ("b", "2024-01-01T00:58:00Z", None, 0),
    ]
    late_rows = grouped_samples("a", [125], [(1, 80)], [1]) + grouped_samples(
        "b", step=[INF]
    )
    assert collect_tuples(deliver(job, late_rows, crash=True), *columns) == [
        ("a", "2024-01-01T00:58:00Z", 75, 2),
        ("a", "2024-01-01T00:59:00Z", None, 0),
        ("a", "2024-01-01T01:00:00Z", 90, 0),
    ]


def test_extending_span_over_nonfinite_value_permanently_rejects_recording(
    recordings, output, deliver
):
    job = GroupedMinutes(recordings, output)
    assert deliver(job, grouped_samples("a", [0], [(-120, INF)])).count() == 1
    assert deliver(job, grouped_samples("a", [-180])).isEmpty()
    assert deliver(job, grouped_samples("a", [60])).isEmpty()
    assert collect_tuples(job.spans.read(), "status") == [("nonfinite_value",)]


def test_late_sample_recomputes_one_minute_and_pushes_down_day_filter(
    recordings, output, deliver, capsys
):
    job = GroupedMinutes(recordings, output)
    deliver(job, grouped_samples("a", range(0, 3 * 86_400, 600)))
    deliver(job, grouped_samples("a", hr=[(86_400, 70)]))
    changed_keys_df = job.minutes.changed_keys(1)
    assert collect_tuples(changed_keys_df) == [("a", (T0 + 86_400) // 60)]
    job.tallies_of(changed_keys_df, 1).explain("formatted")
    assert f"EqualTo(day,{T0 // 86_400 + 1})" in capsys.readouterr().out


def test_late_reading_merges_sessions_across_files(recordings, output, deliver):
    job = WearSessions(recordings, output)
    initial_rows = grouped_samples("a", hr=[(0, 70), (600, 70), (900.5, 70)])
    assert deliver(job, initial_rows).count() == 3
    assert collect_tuples(
        deliver(job, grouped_samples("b", hr=[(300, 70), (700, 0)]), crash=True)
    ) == [
        ("4711", T0, T0 + 600, 3),
        ("4711", T0 + 900.5, T0 + 900.5, 1),
    ]


def test_sliding_windows_count_replayed_batch_once(spark, output, deliver):
    job = SlidingActivity(spark, output)
    deliver(job, grouped_samples("a", step=[0]))
    windows_df = deliver(job, grouped_samples("a", step=[-1]), crash=True)
    assert collect_tuples(windows_df, "window_start", "steps") == [
        (at(60 * minute), 2 if -5 < minute < 0 else 1) for minute in range(-5, 1)
    ]


def test_flat_minutes_are_updated_and_invalid_timestamps_quarantined(
    spark, output, deliver
):
    job = FlatMinutes(spark, output)
    deliver(job, [flat_sample("a", 0, 70, 0.5), flat_sample("a", NAN, 1)])
    late_rows = [
        flat_sample("a", 1, 71, 0.5),
        flat_sample("a", None, 2),
        flat_sample("a", INF, 3),
    ]
    minutes_df = deliver(job, late_rows, crash=True)
    assert collect_tuples(minutes_df, "samples", "heart_rate", "step_count") == [
        (2, 70.5, 1)
    ]
    assert collect_tuples(job.quarantine(), "heart_rate") == [(1,), (2,), (3,)]


def test_late_samples_trigger_shorten_and_retract_alerts(spark, output, deliver):
    job = HeartRateAlerts(spark, output)
    high_hr_minutes = {
        "joined": [0, 2],
        "shortened": range(4),
        "undone": range(3),
        "untouched": range(3),
    }
    initial_rows = [
        flat_sample(name, 60 * minute, 130)
        for name in high_hr_minutes
        for minute in high_hr_minutes[name]
    ]
    assert deliver(job, initial_rows).count() == 3
    late_rows = [
        flat_sample("joined", 60, 140),
        flat_sample("shortened", 1, 60),
        flat_sample("undone", 61, 130, steps=1),
    ]
    assert collect_tuples(deliver(job, late_rows, crash=True)) == [
        ("joined", at(0), at(120), 3, 140),
        ("shortened", at(60), at(180), 3, 130),
        ("untouched", at(0), at(120), 3, 130),
    ]


def test_keeps_latest_valid_upload_per_path(spark, output, deliver, tmp_path):
    job = FileIngestJob(spark, GROUPED, output)
    deliver(
        job, [grouped_file(1, "a.h5", 10, acc=[0, 120]), grouped_file(2, "b.h5", 10)]
    )
    second_batch = [
        grouped_file(3, "a.h5", 20, acc=[7200], pin="8"),
        grouped_file(4, "a.h5", 30, acc=[]),
        grouped_file(5, "b.h5", 0, pin="9"),
    ]
    minutes_df = deliver(job, second_batch, crash=True)
    assert collect_tuples(minutes_df, "path", "file_id", "pwid") == [
        ("a.h5", 3, "8"),
        ("b.h5", 2, "4711"),
    ]
    assert collect_tuples(
        job.uploads.read().filter("status != 'ok'"), "file_id", "status"
    ) == [(4, "empty_acc")]
    documents = [
        json.loads(path.read_text()) for path in tmp_path.glob("output/documents/*/*")
    ]
    assert sorted((doc["pwid"], len(doc["data"])) for doc in documents) == [
        ("4711", 1),
        ("8", 1),
    ]


def test_empty_flat_upload_replaces_all_minutes(spark, output, deliver, tmp_path):
    job = FileIngestJob(spark, FLAT, output)
    assert deliver(job, [flat_file(1, "a.hdf5", 0, [0, 60])]).count() == 2
    assert deliver(job, [flat_file(2, "a.hdf5", 0, [])]).isEmpty()
    [document_path] = tmp_path.glob("output/documents/*/*")
    assert json.loads(document_path.read_text())["data"] == []


def test_deduplicates_notifications_regardless_of_lateness(spark, output, deliver):
    job = UploadCounts(spark, output)
    deliver(
        job, [upload_notification(1, "a.h5", 0), upload_notification(2, "b.txt", 9e6)]
    )
    counts_df = deliver(
        job,
        [upload_notification(1, "a.h5", 0), upload_notification(3, "a.h5", 1, 0)],
        crash=True,
    )
    assert collect_tuples(counts_df.filter("kind = 'recording'")) == [
        (at(-58 * 60), "recording", 2, 1, 100)
    ]


def test_watch_becomes_inactive_when_other_watches_advance_event_time(
    spark, output, deliver
):
    job = InactiveWatches(spark, output)
    deliver(
        job,
        [
            upload_notification(1, "/w1/raw/s:1/a.h5", 0),
            upload_notification(2, "/w2/raw/s:2/a.h5", 1),
        ],
    )
    second_batch = [
        upload_notification(3, "/w3/raw/3/a.h5", 48 * 3600 + 1),
        upload_notification(4, "/w2/raw/s:9/a.h5", -5),
    ]
    assert collect_tuples(
        deliver(job, second_batch), "watch", "folder_id", "silent"
    ) == [
        ("w1", "1", True),
        ("w2", "2", False),
        ("w3", "3", False),
    ]


def test_ingests_file_with_old_modification_time(spark, output, deliver, tmp_path):
    job = UploadCounts(spark, output)
    deliver(job, [upload_notification(1, "a.h5", 0)])
    restored_path = tmp_path / "inbox" / "restored.parquet"
    write_rows(restored_path, "uploads", [upload_notification(2, "b.h5", 0)])
    os.utime(restored_path, (T0, T0))
    assert collect_tuples(deliver(job, []), "files") == [(2,)]


def test_backfill_is_idempotent(spark, tables, output):
    data = tables(flat_samples=[flat_sample("a", t / 10) for t in range(400)])
    for _ in range(2):
        minutes_df = FlatMinutes(spark, output).run(data)
    assert collect_tuples(minutes_df, "samples") == [(400,)]


@pytest.mark.parametrize("files", [1, 30])
def test_backfill_restarts_query_regardless_of_file_count(
    spark, output, tmp_path, monkeypatch, files
):
    for index in range(files):
        path = tmp_path / "flat_samples.parquet" / f"{index}.parquet"
        write_rows(path, "flat_samples", [flat_sample("a", index)] * (300 // files))
    job = FlatMinutes(spark, output)
    monkeypatch.setattr(job, "start", Mock(wraps=job.start))
    assert collect_tuples(job.run(str(tmp_path)), "samples") == [(300,)]
    assert job.start.call_count == job.minutes.next_batch() == 3


def test_query_stays_active_with_processing_time_trigger(spark, output, tmp_path):
    input_dir = tmp_path / "inbox"
    write_rows(input_dir / "0.parquet", "uploads", [upload_notification(1, "a.h5", 0)])
    job = UploadCounts(spark, output)
    query = job.start(
        read_table_stream(spark, str(input_dir), "uploads"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_tuples(job.result(), "files") == [(1,)]
    finally:
        query.stop()
