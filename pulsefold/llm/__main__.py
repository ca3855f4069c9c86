"""CLI entry point: `python -m pulsefold.llm JOB --input FOLDER --output FOLDER [options]`."""

from collections.abc import Sequence

from pulsefold import cli
from pulsefold.llm.jobs import JOBS


def main(arguments: Sequence[str] | None = None) -> None:
    cli.main(arguments, JOBS, "pulsefold.llm")


if __name__ == "__main__":
    main()
