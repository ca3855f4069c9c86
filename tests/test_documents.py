import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pulsefold.plans.publishing.documents import (
    export_flat_documents,
    export_grouped_documents,
    flat_files_to_json,
    grouped_files_to_json,
    grouped_run_report,
    load_document_folder,
    write_documents,
)
from pulsefold.plans.publishing.requests import convert_listed_files
from pulsefold.sinks.named_files import write_named_files
from tests.support.results import collect_tuples
from tests.support.rows import (
    NAN,
    flat_file,
    grouped_file,
    grouped_header,
    grouped_samples,
)


def read_folder_contents(folder: Path) -> dict[str, str]:
    files = (file for file in folder.rglob("*") if file.is_file())
    return {
        str(file.relative_to(folder)): file.read_text(encoding="utf-8")
        for file in files
    }


@pytest.mark.parametrize(
    ("layout", "export"),
    [("grouped", export_grouped_documents), ("flat", export_flat_documents)],
)
def test_exports_documents_as_indented_json(spark, awkward, tmp_path, layout, export):
    documents = collect_tuples(
        export(spark, awkward, str(tmp_path)), "output_file", "document"
    )
    assert read_folder_contents(tmp_path / "documents" / layout) == {
        name: json.dumps(json.loads(document), indent=2) for name, document in documents
    }


def test_invalid_files_are_skipped_without_failing_batch(spark, tables, tmp_path):
    uploads = [
        grouped_file(1, "a.h5", 0, hr=[(0, 200)]),
        grouped_file(2, "a.h5", 10, acc=[0, 60], hr=[(0, 70)]),
        grouped_file(3, "b.h5", 0, acc=None),
        grouped_file(4, "c.h5", 0, pin="../up"),
        grouped_file(5, "d.h5", 0, pin="9" * 300),
        grouped_file(6, "e.h5", 0, pin="nul\0"),
        grouped_file(7, "f.H5", 0) | {"output_path": "out/2.json"},
        grouped_file(8, "g.txt", 0),
    ]
    report_df = grouped_files_to_json(
        spark, tables(grouped_files=uploads), str(tmp_path)
    )
    assert collect_tuples(report_df, "path", "status", "records") == [
        ("a.h5", "ok", 2),
        ("b.h5", "missing_acc", None),
        ("c.h5", "unsafe_output_name", None),
        ("d.h5", "unwritable", None),
        ("e.h5", "unwritable", None),
        ("f.H5", "duplicate_output", None),
    ]
    [(name, text)] = read_folder_contents(tmp_path / "documents/grouped").items()
    assert name == "out/4711_20240101-000000_2.json"
    assert json.loads(text)["data"] == [
        {"timestamp": "2024-01-01T00:58:00Z", "heart_rate": 70, "step_count": None},
        {"timestamp": "2024-01-01T00:59:00Z", "heart_rate": None, "step_count": None},
    ]
    assert spark.read.parquet(f"{tmp_path}/grouped_run_report.parquet").count() == 6


def test_rerun_overwrites_output_even_with_empty_document(spark, tables, tmp_path):
    for times in ([0, 60], [NAN]):
        input_dir = tables(flat_files=[flat_file(1, "in/a.hdf5", 0, times)])
        report_df = flat_files_to_json(spark, input_dir, str(tmp_path))
    assert collect_tuples(report_df, "records", "step_sum", "message") == [
        (0, None, "Processed: in/a.hdf5")
    ]
    [(name, text)] = read_folder_contents(tmp_path / "documents/flat").items()
    assert (name, json.loads(text)["data"]) == ("out/a.json", [])


def test_overlong_filename_keeps_rows_and_records_write_error(spark, tables, tmp_path):
    input_dir = tables(
        grouped_recordings=[
            grouped_header("a", output_path="n" * 300),
            grouped_header("b"),
        ],
        grouped_samples=grouped_samples("a", [0]) + grouped_samples("b", [0]),
        flat_files=[flat_file(1, f"{'n' * 300}.hdf5", 0)],
    )
    assert collect_tuples(grouped_run_report(spark, input_dir), "status") == [
        ("ok",),
        ("ok",),
    ]
    assert export_grouped_documents(spark, input_dir, str(tmp_path)).count() == 2
    assert collect_tuples(
        flat_files_to_json(spark, input_dir, str(tmp_path)), "status"
    ) == [("ok",)]
    for layout, expected_written in (("grouped", [False, True]), ("flat", [False])):
        report_df = spark.read.parquet(f"{tmp_path}/{layout}_run_report.parquet")
        write_results = collect_tuples(report_df, "written", "refusal")
        assert [written for written, _ in write_results] == expected_written
        assert "too long" in write_results[0][1]


def test_load_deduplicates_minutes_after_reupload(spark, tables, tmp_path):
    initial_uploads = [
        grouped_file(n, f"{name}.h5", 0, pin=name) for n, name in enumerate("abc")
    ]
    reuploads = [
        grouped_file(3, "a.h5", 9, [-3540, 0], pin="a"),
        grouped_file(4, "b.h5", 9, None),
    ]
    for uploads in (initial_uploads, reuploads):
        grouped_files_to_json(spark, tables(grouped_files=uploads), str(tmp_path))
    assert len(read_folder_contents(tmp_path / "documents")) == 4
    minutes_df = load_document_folder(spark, f"{tmp_path}/documents")
    assert collect_tuples(minutes_df.groupBy("device_id").count()) == [
        ("a", 60),
        ("c", 1),
    ]


def test_equivalent_output_paths_do_not_overwrite_each_other(spark, tables, tmp_path):
    uploads = [
        flat_file(1, "1/a.hdf5", 0, heart_rate=61) | {"output_path": "./out//"},
        flat_file(2, "2/a.hdf5", 0, heart_rate=62),
    ]
    flat_files_to_json(spark, tables(flat_files=uploads), str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/flat_run_report.parquet")
    assert collect_tuples(report_df, "file_id", "status", "written") == [
        (1, "ok", True),
        (2, "ok", False),
    ]
    assert collect_tuples(
        load_document_folder(spark, f"{tmp_path}/documents"), "heart_rate"
    ) == [(61,)]


def test_reports_every_request_and_writes_only_requested_files(spark, tables, tmp_path):
    grouped = [
        grouped_file(n, f"{name}.hdf5", 0) for n, name in enumerate(["_a", "b", "z"])
    ]
    flat = [
        flat_file(7, "b.hdf5", 5),
        flat_file(8, "c.hdf5", 0),
        flat_file(9, "d.hdf5", 0),
    ]
    input_dir = tables(grouped_files=grouped, flat_files=flat)
    expected_by_request = {
        ("_a.hdf5", "flat", "x"): ("missing_dataset", None),
        ("_a.hdf5", "grouped", "x/y.json"): ("ok", "x/4711_20240101-000000_y.json"),
        ("b.hdf5", "flat", "x"): ("ok", "x/b.json"),
        ("b.hdf5", "grouped", "b.json"): ("missing_acc", None),
        ("c.hdf5", "flat", "n" * 300): ("unwritable", None),
        ("d.hdf5", "flat", None): ("unsafe_output_name", None),
        ("e.hdf5", "flat", "x"): ("not_found", None),
    }
    requests_df = spark.createDataFrame(
        list(expected_by_request), ["path", "layout", "output_path"]
    )
    report_df = convert_listed_files(spark, input_dir, str(tmp_path), requests_df)
    assert collect_tuples(report_df, "path", "layout", "status", "output_file") == [
        (*request[:2], *expected) for request, expected in expected_by_request.items()
    ]
    assert len(read_folder_contents(tmp_path / "documents")) == 2


def write(parts_df, folder: Path):
    """Write file parts in ascending position order, marking position 0 as the last part."""
    parts_df = parts_df.selectExpr("*", "position = 0 AS is_last")
    return write_named_files(
        parts_df, "output_file", f"{folder}/out", f"{folder}/drafts"
    )


def test_file_parts_are_written_in_order_across_batches(spark, tmp_path):
    parts_df = spark.range(50_000, numPartitions=7).selectExpr(
        "concat('f', id % 2, '.gz') AS output_file",
        "-(id DIV 2) AS position",
        "concat(id, 'é') AS text",
    )
    assert write(parts_df, tmp_path).isEmpty()
    assert read_folder_contents(tmp_path) == {
        f"out/f{parity}.gz": "".join(f"{n}é" for n in range(49_998 + parity, -1, -2))
        for parity in (0, 1)
    }


def test_task_failure_mid_write_preserves_existing_output(spark, tmp_path):
    write(
        spark.sql("SELECT 'f' AS output_file, 0 AS position, 'earlier' AS text"),
        tmp_path,
    )
    parts_df = spark.range(60_000).selectExpr(
        "if(id < 0, 'g', 'f') AS output_file", "-id AS position"
    )
    row_number_sql = "row_number() OVER (PARTITION BY output_file ORDER BY position)"
    parts_df = parts_df.selectExpr(
        "*", f"if({row_number_sql} < 55000, 'x', raise_error('lost power')) AS text"
    )
    with pytest.raises(PySparkException, match="lost power"):
        write(parts_df, tmp_path)
    assert read_folder_contents(tmp_path / "out") == {"f": "earlier"}


def test_invalid_documents_are_quarantined(spark, tmp_path):
    # Synthetic documents, deliberately corrupted for this test.
    file_contents = {
        "cut.json": '{"pwid": "1", "data": [{"timest',
        "mistyped.json": '{"pwid": "1", "data": [{"heart_rate": "high"}]}',
        "nameless.json": '{"data": [{"heart_rate": 70}]}',
        "photo.png": "PNG" * 1_000_000,
        "sound.json": '{"deviceid": "", "data": [{"heart_rate": 70}]}',
    }
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, text in file_contents.items():
        Path(input_dir, name).write_text(text)

    minutes_df = load_document_folder(spark, str(input_dir), str(tmp_path))
    assert collect_tuples(minutes_df, "layout", "device_id", "heart_rate") == [
        ("flat", "", 70)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/document_quarantine.parquet")
    assert collect_tuples(quarantine_df, "path", "fault") == [
        ("cut.json", "unparsable"),
        ("mistyped.json", "unparsable"),
        ("nameless.json", "no_identity"),
        ("photo.png", "not_a_document"),
    ]
    assert quarantine_df.filter("length(text) > 1024").isEmpty()
