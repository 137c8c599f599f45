"""Command-line entry point for corpus jobs: ``python -m crisol.llm <job> <tables> <output>``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from crisol.llm import queries
from crisol.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="crisol.llm", description="Run a corpus job on Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            command = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            command.add_argument("tables", help="the folder that holds <table>.parquet")
            command.add_argument("output", help="a new folder for the result")
            command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
