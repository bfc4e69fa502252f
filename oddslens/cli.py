"""Command-line interface: `python -m oddslens JOB DATA_DIR`, with an option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from oddslens.jobs import Job, discover_jobs
from oddslens.session import build_session
from oddslens.sources.csv_files import write_csv


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "oddslens", description="Prediction-market trader analytics."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
    return parser


def limit(text: str) -> int | None:
    """Parse an integer limit, or `none` for no limit."""
    return None if text == "none" else int(text)


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        value_type = (*typing.get_args(hints[name]), hints[name])[0]
        if value_type in (str, int, float):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=limit if hints[name] == int | None else value_type,
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, master, output_path, file_format = map(
        options.pop, ("job", "master", "save", "format")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("oddslens").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if output_path is None:
        result.show(truncate=44)
    elif file_format == "csv":
        write_csv(result, output_path, mode="errorifexists")
    else:
        result.write.parquet(output_path, mode="errorifexists")
