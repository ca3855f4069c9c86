"""Check the physical plan properties that the jobs rely on to scale on a cluster."""

import re
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame

from pulsefold.jobs import JOBS
from pulsefold.layouts import FLAT, GROUPED
from pulsefold.plans.publishing.daily import filter_samples_by_day
from tests.support.rows import flat_header, flat_sample, grouped_header


def get_final_plan(df: DataFrame, capsys) -> str:
    df.toArrow()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large inputs by disabling auto-broadcast joins and lowering AQE skew thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("layout", [GROUPED, FLAT], ids=lambda layout: layout.name)
def test_samples_are_partially_aggregated_by_minute_before_shuffle(
    spark, study, capsys, layout
):
    plan = get_final_plan(layout.tally(layout.read(spark, study, "samples")), capsys)
    assert plan.count("Exchange") == 1
    assert re.search(
        r"hashpartitioning\(recording_id#\d+, epoch_minute.*\n.*partial_", plan
    )


def test_grouped_downsampling_scans_samples_once_and_stays_in_the_jvm(
    spark, study, capsys, as_if_large
):
    plan = get_final_plan(GROUPED.read_minutes(spark, study), capsys)
    assert plan.count("FileScan") == 1
    assert "grouped_samples" not in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def max_window_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest window partition in the optimized plan."""
    spark, max_rows = df.sparkSession, 0
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            input_df = DataFrame(
                dataset_class.ofRows(spark._jsparkSession, node.child()), spark
            )
            partition_spec = node.partitionSpec()
            partition_keys = [
                partition_spec.apply(i).name() for i in range(partition_spec.size())
            ]
            counts_df = input_df.groupBy(
                *(f"`{key}`" for key in partition_keys)
            ).count()
            max_rows = max(max_rows, counts_df.selectExpr("max(count)").first()[0])
    return max_rows


def test_sparse_minutes_of_rejected_recording_are_filtered_before_windowing(
    spark, tables
):
    headers_df = GROUPED.read(
        spark, tables(grouped_recordings=[grouped_header("a")]), "recordings"
    )
    samples_df = spark.range(1_000_000).selectExpr(
        "'a' AS recording_id",
        "'acc' AS channel",
        "id * 600D AS t",
        "double(NULL) AS value",
    )
    data = {"grouped_recordings": headers_df, "grouped_samples": samples_df}
    minutes_df = GROUPED.read_minutes(spark, data)
    assert minutes_df.isEmpty()
    assert max_window_partition_rows(minutes_df) == 1


def test_despiking_splits_identical_timestamps_across_partitions(spark, as_if_large):
    samples_df = spark.range(40_000).selectExpr(
        "'a' AS recording_id", "'hr' AS channel", "0D AS t", "60 + id / 4e3 AS value"
    )
    minutes_df = JOBS["despiked_heart_rate"](spark, {"grouped_samples": samples_df})
    assert [row[2:] for row in minutes_df.collect()] == [(40_000, 0, 65)]
    assert max_window_partition_rows(minutes_df) < 10_000


def test_record_numbering_splits_long_recording_across_partitions(
    spark, tables, as_if_large
):
    samples = [flat_sample("a", 60 * minute) for minute in range(8000)]
    data = tables(flat_recordings=[flat_header("a")], flat_samples=samples)
    records_df = JOBS["order_records"](spark, data)
    assert [row.position for row in records_df.orderBy("record").collect()] == list(
        range(8000)
    )
    assert max_window_partition_rows(records_df) < 2000


def test_day_filter_is_pushed_down(spark, study, capsys):
    day_df = filter_samples_by_day(FLAT.read(spark, study, "samples"), date(1970, 1, 2))
    FLAT.tally(day_df).explain("formatted")
    assert (
        "GreaterThanOrEqual(t,86400.0), LessThan(t,172800.0)" in capsys.readouterr().out
    )


def test_long_flat_recording_uses_skew_join(spark, tables, capsys, as_if_large):
    lengths = {"long": 20_000} | {f"short {i}": 3 for i in range(40)}
    samples = [
        flat_sample(name, 60 * n) for name in lengths for n in range(lengths[name])
    ]
    data = tables(flat_recordings=map(flat_header, lengths), flat_samples=samples)
    plan = get_final_plan(FLAT.read_minutes(spark, data), capsys)
    assert "skew=true" in plan
    assert plan.count("FileScan") == 1
    assert not re.search("Window|Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sensor_gaps",
        "despiked_heart_rate",
        "smoothed_heart_rate",
        "time_weighted_heart_rate",
        "heart_rate_at_steps",
        "non_wear_periods",
    ],
)
def test_block_partitioned_jobs_scan_input_once(spark, study, capsys, name):
    assert get_final_plan(JOBS[name](spark, study), capsys).count("FileScan") == 1


def test_filters_and_projections_are_pushed_down(spark, study, capsys):
    plan = get_final_plan(JOBS["minute_event_count"](spark, study), capsys)
    assert "EqualTo(channel,step)" in plan
    assert "ReadSchema: struct<recording_id:string,channel:string,t:double>" in plan


def test_clock_jump_detection_avoids_shuffle(spark, study, capsys):
    assert "Exchange" not in get_final_plan(JOBS["clock_jumps"](spark, study), capsys)


@pytest.mark.parametrize("name", ["movement_intensity", "movement_rhythm"])
def test_oversized_minute_uses_skew_join(
    spark, tables, tmp_path, capsys, as_if_large, name
):
    samples = [flat_sample("stuck", 0, x=n / 7) for n in range(20_000)]
    samples += [flat_sample("sound", 30 * n) for n in range(200)]
    samples_df = spark.read.parquet(
        f"{tables(flat_samples=samples)}/flat_samples.parquet"
    )
    samples_df.repartition(8).write.parquet(f"{tmp_path}/flat_samples.parquet")
    assert "skew=true" in get_final_plan(JOBS[name](spark, str(tmp_path)), capsys)
