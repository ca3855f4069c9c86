from pathlib import Path
from types import SimpleNamespace

import pytest

from pulsefold.plans.publishing.reuploads import (
    merge_minutes,
    merge_reuploaded_minutes,
    open_minutes_table,
)
from pulsefold.sinks.change_log import ChangeLog
from pulsefold.storage import (
    materialize,
    open_filesystem,
    resolve_output_folder,
    qualify_path,
    scratch_tables,
    get_shared_folder,
    store,
)
from tests.support.results import collect_tuples
from tests.support.rows import grouped_file

SCHEMA = "k string, n int, v int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_upsert_keeps_latest_change_and_overwrites_replayed_batch(
    spark, rows, tmp_path
):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["k", "n"])
    assert collect_tuples(table.read()) == []
    table.upsert(rows(("a", 1, 10), ("b", 1, 10)), 0)
    table.upsert(rows(("c", 1, 99)), 1)
    table.upsert(rows(("a", 1, None)), 1)
    assert collect_tuples(table.read()) == [("a", 1, None), ("b", 1, 10)]
    assert collect_tuples(table.read(before=1)) == [("a", 1, 10), ("b", 1, 10)]


def test_replace_writes_only_changed_rows(spark, rows, tmp_path):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["k", "n"])
    table.upsert(rows(("a", 1, None), ("a", 2, 20), ("a", 3, 30), ("b", 1, 10)), 0)
    new_df = rows(("a", 1, None), ("a", 2, None), ("a", 4, 40))
    table.replace(table.read(before=1, within=new_df.select("k")), new_df, 1)
    assert collect_tuples(table.read()) == [*collect_tuples(new_df), ("b", 1, 10)]
    assert collect_tuples(table.changed_keys(1)) == [("a", 2), ("a", 3), ("a", 4)]


def test_read_uses_compacted_folders_instead_of_source_batches(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("pulsefold.sinks.change_log.MERGE_EVERY", 2)
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["k", "n"])
    table.upsert(rows(("a", 1, 0), ("b", 1, 10), ("c", 1, 10)), 0)
    for batch_id in range(1, 7):
        tombstones = [("b", 1, None)] * (batch_id == 4)
        table.upsert(
            rows(("a", 1, batch_id), *tombstones), batch_id, withdrawn="v IS NULL"
        )
    assert collect_tuples(table.read()) == [("a", 1, 6), ("c", 1, 10)]
    assert collect_tuples(table.read(before=3)) == [
        ("a", 1, 2),
        ("b", 1, 10),
        ("c", 1, 10),
    ]
    folders = {Path(file_uri).parent.name for file_uri in table.read().inputFiles()}
    assert folders == {"merged-0-3", "merged-4-5", "batch-6"}


def test_uncommitted_merge_is_ignored_until_rerun_commits_it(spark, tables, tmp_path):
    uploads = [
        grouped_file(1, "a", 0, acc=[0, 120], hr=[(60, 70), (120, 70)]),
        grouped_file(2, "a", 10, acc=[60, 180], hr=[(60, 70), (120, 75)]),
        grouped_file(3, "a", 20, acc=None),
        grouped_file(4, "b", 0, hr=[(0, 60)]),
    ]
    data = tables(grouped_files=uploads)
    output_dir = str(tmp_path)
    table = open_minutes_table(spark, output_dir)
    changes = collect_tuples(merge_reuploaded_minutes(spark, data, output_dir))
    assert [change[2:5] for change in changes] == [
        ("delete", None, None),
        ("update", 70, 75),
        ("insert", None, None),
    ]

    Path(table.path, "batch-1", "_SUCCESS").unlink()
    assert collect_tuples(table.read(), "heart_rate") == [(None,), (60,), (70,), (70,)]
    assert collect_tuples(merge_reuploaded_minutes(spark, data, output_dir)) == changes
    assert collect_tuples(table.read(), "heart_rate") == [(None,), (60,), (70,), (75,)]
    assert merge_minutes(materialize(table.read()), output_dir, merge_id=2).isEmpty()


def test_output_folder_defaults_to_unique_path_in_shared_folder(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3, numPartitions=1))
        [scratch_file] = scratch_df.inputFiles()
        stored_df = store(scratch_df)
    assert not Path(open_filesystem(scratch_file)[1]).exists()
    assert collect_tuples(stored_df) == [(0,), (1,), (2,)]


def test_shared_folder_must_be_configured_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_qualified_path_preserves_special_characters(spark):
    assert (
        open_filesystem(qualify_path(spark, "/data/a b/c%20:d/"))[1]
        == "/data/a b/c%20:d"
    )
