"""Run one corpus query on a folder of tables, and print or store its result."""

import argparse
import inspect

from garimpo.llm import queries
from garimpo.session import get_session
from garimpo.sources.tables import write_parquet


def main() -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="garimpo.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("--data", required=True, metavar="PATH")
            subparser.add_argument(
                "--output", metavar="PATH", help="store the result as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    result = args.query(get_session(), args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
