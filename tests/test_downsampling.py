from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pulsefold.layouts import GROUPED
from pulsefold.plans.intake.validation import validate_flat, validate_grouped
from pulsefold.plans.publishing.daily import publish_minute_table
from pulsefold.plans.publishing.minutes import (
    downsample_flat,
    downsample_grouped,
    grouped_coarser_buckets,
)
from pulsefold.plans.quality.coverage import sample_accounting
from pulsefold.plans.stages.grouped_stages import align_to_spine, minute_spine
from pulsefold.sinks.tables import write_daily_table
from pulsefold.sources.tables import SCHEMAS, read_table
from pulsefold.storage import store
from tests.support.results import collect_tuples
from tests.support.rows import (
    INF,
    NAN,
    T0,
    flat_header,
    flat_sample,
    grouped_header,
    grouped_samples,
)

SECONDS_PER_DAY = 86_400
ACC_TIMES = [250, 10, 70]
HR = {-5: 200, 2: 70, 59.875: 71, 60: 71, 90: 72, 185: NAN, 190: 80, 299: 90, 300: 200}
STEP_TIMES = [-1, 61, 61, 119, 200, 305]


def test_grouped_minutes_cover_the_accelerometer_span(spark, tables):
    input_dir = tables(
        grouped_recordings=[grouped_header("a")],
        grouped_samples=grouped_samples("a", ACC_TIMES, HR.items(), STEP_TIMES),
    )
    assert collect_tuples(
        downsample_grouped(spark, input_dir), "timestamp", "heart_rate", "step_count"
    ) == [
        ("2024-01-01T00:58:00Z", 70, 0),
        ("2024-01-01T00:59:00Z", 72, 3),
        ("2024-01-01T01:00:00Z", None, 0),
        ("2024-01-01T01:01:00Z", 80, 1),
        ("2024-01-01T01:02:00Z", 90, 0),
    ]


def test_distinguishes_missing_sensor_from_empty_sensor(spark, tables):
    input_dir = tables(
        grouped_recordings=[
            grouped_header("empty"),
            grouped_header("no hr", has_hr=False, has_hr_data=False),
            grouped_header("no steps", has_steps=False, has_step_data=False),
        ],
        grouped_samples=[
            *grouped_samples("empty", [0]),
            *grouped_samples("no hr", [0], [(0, 70)], [0]),
            *grouped_samples("no steps", [0], [(0, 70)], [0]),
        ],
    )
    assert collect_tuples(
        downsample_grouped(spark, input_dir), "recording_id", "heart_rate", "step_count"
    ) == [
        ("empty", None, 0),
        ("no hr", None, 1),
        ("no steps", 70, None),
    ]


def test_flat_minutes_are_sparse_and_rounded(spark, tables):
    samples = [
        (185, 71, NAN, 2.675, 0.025, 9.81),
        (0, 70, 1.5, 0, -1, 9.5),
        (59.875, 71, 2.25, 0.25, -0.5, 10),
        (190, 72, NAN, NAN, NAN, NAN),
        (200, NAN, NAN, NAN, NAN, NAN),
        (NAN, 200, 99, 5, 5, 5),
        (240, 0, -1.75, None, INF, 1),
    ]
    input_dir = tables(
        flat_recordings=[flat_header("a")],
        flat_samples=[flat_sample("a", *row) for row in samples],
    )
    assert collect_tuples(downsample_flat(spark, input_dir)) == [
        ("a", "2024-01-01T00:58:00Z", "W1", 70, 0.12, -0.75, 9.75, 3),
        ("a", "2024-01-01T01:01:00Z", "W1", 72, 2.67, 0.03, 9.81, 0),
        ("a", "2024-01-01T01:02:00Z", "W1", 0, None, None, 1.0, -1),
    ]


def test_grouped_validation_errors_are_reported_and_quarantined(
    spark, tables, tmp_path
):
    valid_sensors = {"acc": [0, 120]}
    cases = [
        ("unreadable", {"decode_error": "", "root_group": None}, valid_sensors),
        ("no_root_group", {"root_group": None, "has_acc_data": False}, valid_sensors),
        ("missing_acc", {"has_acc_data": False, "has_hr_data": False}, valid_sensors),
        (
            "missing_hr_data",
            {"has_hr_data": False, "has_step_data": False},
            valid_sensors,
        ),
        (
            "missing_step_data",
            {"has_step_data": False, "lengths_match": False},
            valid_sensors,
        ),
        ("length_mismatch", {"lengths_match": False}, {"acc": [INF]}),
        ("bad_timestamp", {}, {"step": [1.7e12]}),
        ("empty_acc", {}, {"acc": [NAN, None], "hr": [(0, INF)]}),
        ("empty_acc", {}, {}),
        (
            "nonfinite_value",
            {},
            valid_sensors | {"hr": [(-60, INF), (60, INF), (61, -INF), (180, INF)]},
        ),
        ("ok", {}, valid_sensors | {"hr": [(-1, INF), (180, -INF), (NAN, INF)]}),
        ("span_too_long", {}, {"acc": [0, 366 * SECONDS_PER_DAY]}),
        ("ok", {}, {"acc": [0, 366 * SECONDS_PER_DAY - 1]}),
    ]
    headers, samples, expected = [], [], []
    for index, (status, overrides, sensors) in enumerate(cases):
        recording_id = f"r{index:02}"
        headers.append(grouped_header(recording_id, **overrides))
        samples += (recording_samples := grouped_samples(recording_id, **sensors))
        expected.append((recording_id, status, len(recording_samples)))

    input_dir = tables(grouped_recordings=headers, grouped_samples=samples)
    assert collect_tuples(validate_grouped(spark, input_dir, str(tmp_path))) == expected
    quarantine_df = spark.read.parquet(f"{tmp_path}/grouped_quarantine.parquet")
    rejected = [row for row in expected if row[1] != "ok"]
    assert (
        collect_tuples(quarantine_df, "recording_id", "status", "samples") == rejected
    )


def test_flat_validation_errors_are_reported(spark, tables):
    cases = [
        ("unreadable", {"decode_error": "", "missing_dataset": "X"}, []),
        ("missing_dataset", {"missing_dataset": "X", "lengths_match": False}, []),
        ("length_mismatch", {"lengths_match": False}, [(INF,)]),
        ("bad_timestamp", {}, [(-INF,), (0, NAN)]),
        ("nonfinite_value", {}, [(0, 70), (60, NAN), (61, None)]),
        ("nonfinite_value", {}, [(0, 70, INF), (1, 70, -INF)]),
        ("ok", {}, [(0, 70, NAN, INF), (1, NAN), (NAN, INF, INF)]),
        ("ok", {}, []),
    ]
    input_dir = tables(
        flat_recordings=[
            flat_header(f"r{n}", **case[1]) for n, case in enumerate(cases)
        ],
        flat_samples=[
            flat_sample(f"r{n}", *row)
            for n, (*_, rows) in enumerate(cases)
            for row in rows
        ],
    )
    expected = [
        (f"r{n}", status, len(rows)) for n, (status, _, rows) in enumerate(cases)
    ]
    assert collect_tuples(validate_flat(spark, input_dir)) == expected


def test_accepts_dataframes_with_any_column_order_and_partitioning(spark, awkward):
    samples_df = GROUPED.read(spark, awkward, "samples").repartition(5, "t")
    input_dfs = {
        "grouped_recordings": GROUPED.read(spark, awkward, "recordings"),
        "grouped_samples": samples_df.selectExpr(
            "'extra'", *reversed(samples_df.columns)
        ),
    }
    assert collect_tuples(downsample_grouped(spark, input_dfs)) == collect_tuples(
        downsample_grouped(spark, awkward)
    )


def test_materialized_aggregates_can_replace_raw_samples(spark, awkward):
    input_dfs = {
        "grouped_recordings": GROUPED.read(spark, awkward, "recordings"),
        "grouped_tallies": store(
            GROUPED.tally(GROUPED.read(spark, awkward, "samples"))
        ),
    }
    assert collect_tuples(downsample_grouped(spark, input_dfs)) == collect_tuples(
        downsample_grouped(spark, awkward)
    )


def test_rerun_overwrites_minute_table(spark, tables, tmp_path):
    headers = [grouped_header("a")]
    for acc in ([0, 600], [0, 60]):
        input_dir = tables(
            grouped_recordings=headers, grouped_samples=grouped_samples("a", acc)
        )
        downsample_grouped(spark, input_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/grouped_minutes.parquet").count() == 2


def test_partition_overwrite_preserves_other_days(spark, tables, tmp_path):
    def write_input(heart_rate, days):
        samples = [flat_sample("a", day * SECONDS_PER_DAY, heart_rate) for day in days]
        return tables(flat_recordings=[flat_header("a")], flat_samples=samples)

    publish_minute_table(spark, write_input(70, [0, 1, 2]), str(tmp_path))
    first_partition = Path(tmp_path, "minutes.parquet", "day=2024-01-01")
    original_files = sorted(first_partition.iterdir())

    publish_minute_table(
        spark, write_input(80, [0, 1]), str(tmp_path), date(2024, 1, 2)
    )
    minutes_df = publish_minute_table(
        spark, write_input(80, [0, 1]), str(tmp_path), date(2024, 1, 3)
    )
    assert collect_tuples(minutes_df, "day", "heart_rate") == [
        (date(2024, 1, 1), 70),
        (date(2024, 1, 2), 80),
    ]
    assert sorted(first_partition.iterdir()) == original_files


def test_partition_overwrite_reads_only_target_day_samples(spark, tables, tmp_path):
    input_dir = tables(
        grouped_recordings=[grouped_header("across"), grouped_header("rejected")],
        grouped_samples=[
            *grouped_samples(
                "across", [0, 2 * SECONDS_PER_DAY], [(SECONDS_PER_DAY, 70)]
            ),
            *grouped_samples("rejected", [0, SECONDS_PER_DAY], [(0, INF)]),
        ],
    )
    expected = collect_tuples(publish_minute_table(spark, input_dir, str(tmp_path)))
    input_dfs = {name: read_table(spark, input_dir, name) for name in SCHEMAS}
    guarded_value = F.expr(
        f"if(t = {T0 + SECONDS_PER_DAY}, value, raise_error('another day was read'))"
    )
    input_dfs["grouped_samples"] = input_dfs["grouped_samples"].withColumn(
        "value", guarded_value
    )
    assert (
        collect_tuples(
            publish_minute_table(spark, input_dfs, str(tmp_path), date(2024, 1, 2))
        )
        == expected
    )


def test_partition_overwrite_fully_validates_new_and_changed_recordings(
    spark, tables, tmp_path
):
    headers = [grouped_header("spoilt")]
    samples = grouped_samples("spoilt", [SECONDS_PER_DAY])
    output_dir, day = str(tmp_path), date(2024, 1, 2)
    publish_minute_table(
        spark, tables(grouped_recordings=headers, grouped_samples=samples), output_dir
    )
    headers += [grouped_header("new"), grouped_header("new and bad")]
    samples += grouped_samples("spoilt", hr=[(SECONDS_PER_DAY, INF)]) + grouped_samples(
        "new", [0, 2 * SECONDS_PER_DAY]
    )
    samples += grouped_samples("new and bad", [SECONDS_PER_DAY, INF])
    input_dir = tables(grouped_recordings=headers, grouped_samples=samples)
    minutes_df = publish_minute_table(spark, input_dir, output_dir, day)
    assert collect_tuples(minutes_df.groupBy("recording_id", "day").count()) == [
        ("new", day, 1440)
    ]


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    original_df = spark.range(1000, numPartitions=4).selectExpr(
        "id", "DATE '2024-01-01' AS day"
    )
    write_daily_table(original_df, str(tmp_path), "minutes")
    failing_df = original_df.withColumn(
        "id", F.expr("if(id < 999, -id, raise_error('lost power'))")
    )
    with pytest.raises(PySparkException, match="lost power"):
        write_daily_table(failing_df, str(tmp_path), "minutes", date(2024, 1, 1))
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/minutes.parquet")
    ) == collect_tuples(original_df)


def test_readings_whose_sum_overflows_are_accepted_and_published(spark, tables):
    samples = grouped_samples("a", [0], [(0, 1e308), (1, 1e308)])
    input_dir = tables(
        grouped_recordings=[grouped_header("a")], grouped_samples=samples
    )
    assert collect_tuples(validate_grouped(spark, input_dir), "status") == [("ok",)]
    assert collect_tuples(
        downsample_grouped(spark, input_dir), "heart_rate", "step_count"
    ) == [(None, 0)]


def test_minute_spine_reports_span_too_long(spark, tables):
    samples = grouped_samples("stray", [-T0, 0]) + grouped_samples("sound", [0, 60])
    assert collect_tuples(
        minute_spine(spark, tables(grouped_samples=samples)), "status", "minutes"
    ) == [
        ("ok", 1),
        ("ok", 1),
        ("span_too_long", T0 // 60 + 1),
    ]


def test_individual_stages_match_end_to_end_job(spark, awkward):
    minutes_df = GROUPED.read_minutes(spark, awkward).selectExpr(
        "recording_id",
        "timestamp_seconds(epoch_minute * 60)",
        "heart_rate",
        "step_count",
    )
    aligned_df = align_to_spine(spark, awkward).join(
        minutes_df, "recording_id", "left_semi"
    )
    assert set(collect_tuples(aligned_df, "minutes", "status")) == {(1, "ok")}
    assert collect_tuples(aligned_df.drop("minutes", "status")) == collect_tuples(
        minutes_df
    )


def test_sample_counts_reconcile_with_input_and_output(spark, awkward):
    outcome_counts = collect_tuples(
        sample_accounting(spark, awkward), "channel", "fate", "samples"
    )
    assert (
        sum(count for *_, count in outcome_counts)
        == GROUPED.read(spark, awkward, "samples").count()
    )
    published_steps = (
        GROUPED.read_minutes(spark, awkward).selectExpr("sum(step_count)").first()[0]
    )
    assert (
        sum(count for *key, count in outcome_counts if key == ["step", "used"])
        == published_steps
    )


def test_buckets_must_be_whole_minutes(spark, awkward):
    with pytest.raises(ValueError, match="whole minutes"):
        grouped_coarser_buckets(spark, awkward, widths=[90])
