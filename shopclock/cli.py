"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from shopclock.catalog import Job, discover_jobs
from shopclock.plans.importing import import_export
from shopclock.plans.reports import run_reports
from shopclock.runtime import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopclock", description="Opening-hours and review analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    _add_command(subparsers, "reports", run_reports)
    _add_command(subparsers, "import", import_export)
    add_job_commands(subparsers, discover_jobs())
    return parser


def add_job_commands(subparsers, jobs: Mapping[str, Job]) -> None:
    """Register a subcommand for each job."""
    for name, job in jobs.items():
        command = _add_command(subparsers, name, job)
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job and save its result if ``--save`` is given; otherwise show the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shopclock").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if job is run_reports:
        print(*(report.path for report in result.values()), sep="\n")
    elif save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show(truncate=40)


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        default = parameter.default
        flag = f"--{parameter.name.replace('_', '-')}"
        if default is parameter.empty:
            command.add_argument(parameter.name)
        elif parameter.name == "output_dir":
            help_text = (
                f"default: {default or 'a new folder under spark.checkpoint.dir'}"
            )
            command.add_argument(
                parameter.name, nargs="?", default=default, help=help_text
            )
        elif isinstance(default, tuple):
            command.add_argument(
                flag,
                nargs="+",
                type=type(default[0]),
                default=default,
                help="default: %(default)s",
            )
        else:
            arg_type = str if default is None else type(default)
            command.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    return command
