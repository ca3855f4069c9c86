from datetime import date

import pytest

from pulsefold import cli
from pulsefold.jobs import JOBS
from tests.support.results import collect_tuples
from tests.support.rows import grouped_header, grouped_samples

FOLDER_ARGS = ["--input", "in", "--output", "out"]


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (["publish_minute_table", "--day", "2024-03-01"], "day", date(2024, 3, 1)),
        (["grouped_coarser_buckets", "--widths", "60", "600"], "widths", [60, 600]),
        (["non_wear_periods", "--max-range", "0.5"], "max_range", 0.5),
        (["stream_upload_counts"], "inbox", None),
    ],
)
def test_job_parameters_map_to_cli_options(arguments, name, value):
    assert (
        getattr(cli.build_parser().parse_args([*arguments, *FOLDER_ARGS]), name)
        == value
    )


def test_main_runs_job_and_writes_output(spark, tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    input_dir = tables(
        grouped_recordings=[grouped_header("a")], grouped_samples=grouped_samples("a")
    )
    cli.main(
        [
            "validate_grouped",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            "--show",
            "5",
        ]
    )
    assert "empty_acc" in capsys.readouterr().out
    result_df = spark.read.parquet(f"{tmp_path}/validate_grouped_result.parquet")
    assert collect_tuples(result_df) == [("a", "empty_acc", 0)]
    assert (tmp_path / "grouped_quarantine.parquet").is_dir()
