"""CLI entry point: `python -m pulsefold JOB --input FOLDER --output FOLDER [options]`."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pulsefold.jobs import JOBS, Job
from pulsefold.session import build_session
from pulsefold.sinks.tables import write_table

_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    arguments: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "pulsefold",
) -> None:
    """Run a job and write its result to the `<job>_result` table in the output folder."""
    options = vars(build_parser(jobs, program).parse_args(arguments))
    name, input_dir, output_dir, master, show_rows = (
        options.pop(key) for key in ("job", "input", "output", "master", "show")
    )
    job = jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    save_result = options.pop("result")

    result = job(build_session(master), input_dir, **options)
    if save_result:
        result = write_table(result, output_dir, f"{name}_result")
    if show_rows:
        result.show(show_rows, truncate=False)


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "pulsefold"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog=program, description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder of input tables or files"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        subparser.add_argument(
            "--no-result",
            dest="result",
            action="store_false",
            help="keep only what the job stores itself",
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        annotation = parameter.annotation
        value_type, *_ = typing.get_args(annotation) or (annotation,)
        if (
            name != "output_dir"
            and isinstance(value_type, type)
            and value_type in _PARSERS
        ):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_PARSERS[value_type],
                nargs="+" if typing.get_origin(annotation) is Sequence else None,
                default=parameter.default,
                help="default: %(default)s",
            )
