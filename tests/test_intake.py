import errno
import json
import os
import sys
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from pulsefold.layouts import FLAT, GROUPED
from pulsefold.plans.intake.files import ingest_flat_files
from pulsefold.plans.intake.hdf5_folder import ingest_hdf5_folder
from pulsefold.plans.publishing.documents import hdf5_folder_to_json
from pulsefold.sinks.change_log import ChangeLog
from pulsefold.sources.folders import list_files
from pulsefold.sources.hdf5 import read_file_metadata
from pulsefold.sources.records import map_records
from pulsefold.streaming.new_files import Hdf5IngestJob, process_new_recordings
from tests.support.results import collect_tuples
from tests.support.rows import NAN, T0, flat_file
from tests.support.stand_in import (
    ATTRIBUTE_TYPES,
    FakeHdf5File,
    flat_datasets,
    grouped_datasets,
    write_fake_hdf5,
)

HEART_RATE_DATASET = "Watch/Heart_rate/Ch_0/Data/heart_rate"


def drop_dataset(datasets: dict, name: str) -> dict:
    return {key: values for key, values in datasets.items() if key != name}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Ingest valid and invalid files in small slices and return the output folder and summary."""
    input_dir = tmp_path_factory.mktemp("tree")
    output_dir = str(tmp_path_factory.mktemp("landed"))
    valid = grouped_datasets(
        acc=range(7), hr=[(0, 70), (1, NAN), (2, 72), (3, 73)], step=[]
    )
    files = {
        "up/site:1:7/_a:1.h5": (
            valid | grouped_datasets(acc=[9], root="Z"),
            {"pin": ("str", "7")},
        ),
        "B.HDF5": (grouped_datasets(acc=[0]), {"pin": ("bytes", "7")}),
        "c.hdf5": (drop_dataset(valid, HEART_RATE_DATASET), {"pin": ("float64", 7)}),
        "d.h5": (valid | {HEART_RATE_DATASET: [70]}, {"pin": ("int64", 7)}),
        "e.h5": ({}, {}),
        "f.h5": (valid | {HEART_RATE_DATASET: [70, 71, 72, "damaged"]}, {}),
        "up/g.hdf5": (flat_datasets(range(4)), {"deviceid": ("int64", 42)}),
        "up/h.hdf5": (drop_dataset(flat_datasets([0]), "Y"), {}),
        "up/i.hdf5": (flat_datasets([0]) | {"Z": []}, {}),
        "notes.txt": (valid, {}),
    }
    for name, (datasets, attrs) in files.items():
        write_fake_hdf5(input_dir / name, datasets, **attrs)
    Path(input_dir, "empty.h5").touch()
    return output_dir, ingest_hdf5_folder(
        spark, str(input_dir), output_dir, FakeHdf5File, slice_length=3
    )


def test_detects_file_layout_and_id(landed):
    _, summary_df = landed
    assert collect_tuples(
        summary_df, "layout", "recording_id", "id_kind", "id_text", "samples"
    ) == [
        ("flat", "up/g.hdf5", "other", "42", 4),
        ("flat", "up/h.hdf5", "missing", None, 0),
        ("flat", "up/i.hdf5", "missing", None, 0),
        ("grouped", "B.HDF5", "bytes", "b'7'", 1),
        ("grouped", "c.hdf5", "float64", "7.0", 7),
        ("grouped", "d.h5", "other", "7", 7),
        ("grouped", "e.h5", "missing", None, 0),
        ("grouped", "empty.h5", "missing", None, 0),
        ("grouped", "f.h5", "missing", None, 10),
        ("grouped", "up/site:1:7/_a:1.h5", "str", "7", 11),
    ]


def test_validates_ingested_tables(spark, landed):
    output_dir, _ = landed
    assert collect_tuples(
        GROUPED.read_verdicts(spark, output_dir), "recording_id", "status"
    ) == [
        ("B.HDF5", "ok"),
        ("c.hdf5", "missing_hr_data"),
        ("d.h5", "length_mismatch"),
        ("e.h5", "no_root_group"),
        ("empty.h5", "unreadable"),
        ("f.h5", "unreadable"),
        ("up/site:1:7/_a:1.h5", "ok"),
    ]
    flat_status_df = FLAT.read_verdicts(spark, output_dir)
    assert collect_tuples(
        flat_status_df, "recording_id", "status", "missing_dataset"
    ) == [
        ("up/g.hdf5", "ok", None),
        ("up/h.hdf5", "missing_dataset", "Y"),
        ("up/i.hdf5", "length_mismatch", None),
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/unreadable_files.parquet")
    assert collect_tuples(quarantined_df, "recording_id") == [("empty.h5",), ("f.h5",)]


def test_sliced_reads_keep_timestamps_and_values_aligned(spark, landed):
    output_dir, _ = landed
    samples_df = GROUPED.read(spark, output_dir, "samples").filter(
        "recording_id LIKE 'up/%'"
    )
    assert collect_tuples(samples_df.filter("channel = 'hr'"), "t", "value") == [
        (T0, 70),
        (T0 + 1, None),
        (T0 + 2, 72),
        (T0 + 3, 73),
    ]
    assert collect_tuples(FLAT.read(spark, output_dir, "samples")) == [
        ("up/g.hdf5", T0 + t, 70, 1, 0.125, -1, 9.75) for t in range(4)
    ]


def test_file_deleted_after_listing_is_unreadable(spark, tmp_path):
    metadata_df = read_file_metadata(
        spark.sql("SELECT 'gone.h5' AS path"), str(tmp_path), FakeHdf5File
    )
    assert "gone.h5" in metadata_df.first().decode_error


def test_invalid_unicode_in_pin_is_escaped(spark, tmp_path):
    # A deliberately corrupted pin, made up for this test.
    write_fake_hdf5(tmp_path / "a.h5", {}, pin=("str", "7\udcff"))
    metadata_df = read_file_metadata(
        spark.sql("SELECT 'a.h5' AS path"), str(tmp_path), FakeHdf5File
    )
    assert metadata_df.first().pin.text == "7\\udcff"


def test_two_dimensional_dataset_is_unreadable(spark, tmp_path):
    write_fake_hdf5(tmp_path / "wide.hdf5", flat_datasets([0]) | {"X": [[1, 2]]})
    summary_df = ingest_hdf5_folder(spark, str(tmp_path), opener=FakeHdf5File)
    unreadable_df = summary_df.filter("decode_error IS NOT NULL")
    assert collect_tuples(unreadable_df, "recording_id", "samples") == [
        ("wide.hdf5", 0)
    ]


def test_missing_decoder_fails_job_instead_of_marking_file_unreadable(spark, tmp_path):
    def opener(stream):
        raise ImportError("no decoder here")

    write_fake_hdf5(tmp_path / "a.h5", {})
    with pytest.raises(PythonException, match="no decoder here"):
        ingest_hdf5_folder(spark, str(tmp_path), opener=opener)


def test_converts_folder_to_json_documents(spark, tmp_path):
    datasets = grouped_datasets([0], [(0, 70.5)], [1, 2])
    write_fake_hdf5(tmp_path / "in/x/a.h5", datasets, pin=("str", "7"))
    write_fake_hdf5(tmp_path / "in/x/b.hdf5", flat_datasets([0, 1]))
    report_df = hdf5_folder_to_json(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", FakeHdf5File
    )
    assert collect_tuples(report_df, "layout", "output_file") == [
        ("flat", "x/b.json"),
        ("grouped", "x/7_20240101-000000_a.json"),
    ]
    document = json.loads(Path(tmp_path, "out/documents/flat/x/b.json").read_text())
    assert document["deviceid"] == "unknown"
    assert document["data"] == [
        {
            "timestamp": "2024-01-01T00:58:00Z",
            "heart_rate": 70,
            "acceleration": {"x": 0.12, "y": -1.0, "z": 9.75},
            "step_count": 2,
        }
    ]


def test_same_filename_in_different_folders_does_not_collide(spark, tmp_path):
    for watch in "ABC":
        write_fake_hdf5(tmp_path / f"in/watch{watch}/day1.hdf5", flat_datasets([0]))
    Path(tmp_path, "in/broken.hdf5").touch()
    report_df = hdf5_folder_to_json(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", FakeHdf5File, "flat"
    )
    assert collect_tuples(report_df, "layout", "status", "output_file") == [
        *(("flat", "ok", f"watch{watch}/day1.json") for watch in "ABC"),
        ("flat", "unreadable", None),
    ]


def test_manifest_sets_input_files_layouts_and_output_paths(spark, tmp_path):
    for name in ("a.h5", "unlisted.h5"):
        write_fake_hdf5(tmp_path / "in" / name, grouped_datasets([0]), pin=("str", "7"))
    write_fake_hdf5(tmp_path / "in/b.hdf5", flat_datasets([0]))
    manifest = [
        ("a.h5", "grouped", "week 1/monday.json"),
        ("b.hdf5", "flat", "week 2"),
        ("b.hdf5", "grouped", None),
        ("gone.hdf5", "flat", None),
    ]
    manifest_df = spark.createDataFrame(
        manifest, "path string, layout string, output_path string"
    )
    report_df = hdf5_folder_to_json(
        spark, f"{tmp_path}/in", opener=FakeHdf5File, files=manifest_df
    )
    assert collect_tuples(
        report_df, "recording_id", "layout", "status", "output_file"
    ) == [
        ("a.h5", "grouped", "ok", "week 1/7_20240101-000000_monday.json"),
        ("b.hdf5", "flat", "ok", "week 2/b.json"),
        ("b.hdf5", "grouped", "missing_acc", None),
        ("gone.hdf5", "flat", "unreadable", None),
    ]


def test_incremental_ingest_processes_new_and_modified_files(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    write_fake_hdf5(input_dir / "site:1/a b.h5", grouped_datasets([0], [(0, 70)]))
    process_new_recordings(spark, str(input_dir), output_dir, opener=FakeHdf5File)

    write_fake_hdf5(input_dir / "site:1/a b.h5", grouped_datasets([0], [(0, 99)]))
    os.utime(input_dir / "site:1/a b.h5", (T0, T0))
    write_fake_hdf5(input_dir / "c%20.h5", grouped_datasets([0], [(0, 80)]))
    minutes_df = process_new_recordings(
        spark, str(input_dir), output_dir, opener=FakeHdf5File
    )
    assert collect_tuples(minutes_df, "path", "heart_rate") == [
        ("c%20.h5", 80),
        ("site:1/a b.h5", 99),
    ]
    document_path = Path(
        output_dir, "documents/grouped/site:1/InvalidPIN_20240101-000000_a b.json"
    )
    assert json.loads(document_path.read_text())["data"][0]["heart_rate"] == 99


@pytest.mark.parametrize(
    ("layout", "datasets"),
    [(GROUPED, grouped_datasets([0])), (FLAT, flat_datasets([0]))],
)
def test_hidden_and_empty_files_get_exactly_one_status(
    spark, tmp_path, layout, datasets
):
    hidden_files = [".c.hdf5", "_b.hdf5", "_dir/d.hdf5"]
    for name in hidden_files:
        write_fake_hdf5(tmp_path / "in" / name, datasets)
    Path(tmp_path, "in/empty.hdf5").touch()
    job = Hdf5IngestJob(spark, layout, f"{tmp_path}/in", opener=FakeHdf5File)
    job.sweep()
    job.sweep()
    statuses = collect_tuples(job.uploads.read(), "path", "status")
    assert statuses == [
        *((name, "ok") for name in hidden_files),
        ("empty.hdf5", "unreadable"),
    ]


@pytest.mark.parametrize(
    "error", [TimeoutError("timed out"), OSError("connection lost")]
)
def test_retries_transient_read_error(spark, tmp_path, error):
    def opener(stream):
        if not Path(tmp_path, "failed").exists():
            Path(tmp_path, "failed").touch()
            raise error
        return FakeHdf5File(stream)

    write_fake_hdf5(tmp_path / "in/a.h5", grouped_datasets([0], [(0, 70)]))
    minutes_df = process_new_recordings(spark, f"{tmp_path}/in", opener=opener)
    assert collect_tuples(minutes_df, "path", "heart_rate") == [("a.h5", 70)]


def test_persistent_storage_error_fails_run_without_data_loss(spark, tmp_path):
    def opener(stream):
        raise OSError(errno.EIO, "disk away")

    write_fake_hdf5(tmp_path / "in/a.h5", grouped_datasets([0]))
    folders = f"{tmp_path}/in", f"{tmp_path}/out"
    with pytest.raises(PythonException, match="disk away"):
        process_new_recordings(spark, *folders, opener=opener)
    assert process_new_recordings(spark, *folders, opener=FakeHdf5File).count() == 1


def test_persistent_decode_error_marks_file_unreadable(spark, tmp_path):
    def opener(stream):
        raise OSError("file signature not found")

    write_fake_hdf5(tmp_path / "a.h5", {})
    metadata_df = read_file_metadata(
        spark.sql("SELECT 'a.h5' AS path"), str(tmp_path), opener
    )
    assert metadata_df.first().decode_error == "file signature not found"


def test_ingests_real_hdf5_files(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    contents = {
        "a.h5": grouped_datasets([0, 60], [(0, 70)], [1]),
        "b.hdf5": flat_datasets([0, 1]),
    }
    for name, datasets in contents.items():
        with h5py.File(tmp_path / name, "w") as file:
            file.update(datasets)
            file.attrs["pin"] = ATTRIBUTE_TYPES["bytes"]("7")
    assert collect_tuples(ingest_hdf5_folder(spark, str(tmp_path))) == [
        ("flat", "b.hdf5", "missing", None, None, 2),
        ("grouped", "a.h5", "bytes", "b'7'", None, 4),
    ]


def test_listing_includes_hidden_files_and_special_characters(spark, tmp_path):
    names = [".hidden", "_a/b:c/d e/_f", "g:h", "ü/*"]
    for name in names:
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).touch()
    listed_files = collect_tuples(
        list_files(spark, str(tmp_path)), "path", "size_bytes"
    )
    assert listed_files == [(name, 0) for name in names]


def test_lists_wide_and_deep_tree_without_one_job_per_level(spark, tmp_path):
    depth = 40
    names = [f"{'d/' * n}f" for n in range(depth)] + [f"w/{n}/x/f" for n in range(100)]
    for name in names:
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).touch()
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        files_df = list_files(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.path for row in files_df.collect()) == sorted(names)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("listing")) < depth


def test_file_is_opened_once_for_metadata_and_once_for_all_sensors(spark, tmp_path):
    def opener(stream):
        with Path(tmp_path, "openings").open("a") as log:
            log.write("x")
        return FakeHdf5File(stream)

    write_fake_hdf5(
        tmp_path / "in/a.h5", grouped_datasets([0], [(0, 70), (1, 72)], [1, 2, 3])
    )
    minutes_df = process_new_recordings(spark, f"{tmp_path}/in", opener=opener)
    assert collect_tuples(minutes_df, "path", "heart_rate", "step_count") == [
        ("a.h5", 71, 3)
    ]
    assert Path(tmp_path, "openings").read_text() == "xx"


@pytest.mark.parametrize(
    ("layout", "datasets"),
    [(GROUPED, grouped_datasets([0])), (FLAT, flat_datasets([0]))],
)
def test_minutes_upsert_avoids_broadcast_joins(
    spark, tmp_path, capsys, layout, datasets
):
    class PlanPrintingChangeLog(ChangeLog):
        def upsert(self, rows, *args, **kwargs):
            rows.explain()
            return super().upsert(rows, *args, **kwargs)

    write_fake_hdf5(tmp_path / "a.hdf5", datasets)
    job = Hdf5IngestJob(spark, layout, str(tmp_path), opener=FakeHdf5File)
    job.minutes = PlanPrintingChangeLog(**vars(job.minutes))
    job.sweep()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert collect_tuples(job.result(), "path") == [("a.hdf5",)]


def test_map_records_limits_memory_use_for_large_rows(spark):
    def measure_allocations(rows):
        baseline_blocks = sys.getallocatedblocks()
        for row in rows:
            allocated_blocks = sys.getallocatedblocks() - baseline_blocks
            yield {
                "id": row["id"],
                "total": sum(row["readings"]),
                "held": allocated_blocks,
            }

    lengths = [10_000] * 100 + [1] * 900
    input_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "array_repeat(double(id), if(id < 100, 10000, 1)) AS readings"
    )
    results = map_records(
        input_df, measure_allocations, "id bigint, total double, held bigint"
    ).collect()
    assert [(row.id, row.total) for row in results] == [
        (i, i * n) for i, n in enumerate(lengths)
    ]
    assert max(row.held for row in results) < sum(lengths) / 5


def test_flat_ingest_quarantines_invalid_uploads_and_is_idempotent(
    spark, tables, tmp_path
):
    overrides = [{}, {"open_error": ""}, {"x": None}, {"x": [1.0, 2.0]}]
    data = tables(
        flat_files=[
            flat_file(i, "a.hdf5", 0) | override for i, override in enumerate(overrides)
        ]
    )
    for _ in range(2):
        samples_df = ingest_flat_files(spark, data, str(tmp_path))
    assert collect_tuples(samples_df, "file_id", "position") == [(0, 0)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/flat_files_set_aside.parquet")
    assert collect_tuples(quarantined_df, "file_id") == [(1,), (2,), (3,)]
