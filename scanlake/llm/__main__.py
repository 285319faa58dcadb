"""Run one corpus query from the command line: ``python -m scanlake.llm NAME --data ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from scanlake.llm import queries
from scanlake.session import get_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of the named query as a new Parquet table."""
    parser = argparse.ArgumentParser(
        "scanlake.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument("--output", required=True, help="the table to write")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
