"""Command-line interface for the corpus jobs: ``python -m shopclock.llm JOB DATA_DIR``."""

import argparse
from collections.abc import Sequence

from shopclock import cli
from shopclock.catalog import discover_jobs
from shopclock.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shopclock.llm",
        description="Prepare a text corpus for training.",
    )
    cli.add_job_commands(
        parser.add_subparsers(required=True, metavar="job"), discover_jobs([jobs])
    )
    cli.main(argv, parser)


if __name__ == "__main__":
    main()
