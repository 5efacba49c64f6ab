"""Run a corpus operator on a table directory and write the result as Parquet."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from farelens.config import InputError
from farelens.llm import queries
from farelens.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query. On invalid parameters, print a one-line error and return exit code 2."""
    parser = ArgumentParser(prog="farelens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.READY_MADE:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    try:
        options.query(build_session(), options.data).write.parquet(options.output)
    except InputError as error:
        print(f"farelens.llm: {error}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
