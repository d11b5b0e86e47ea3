"""Command-line entry point: ``python -m chalkline.llm QUERY SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from chalkline.llm import queries
from chalkline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus queries and write its result as Parquet."""
    parser = argparse.ArgumentParser("chalkline.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("source", help="the data folder")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
