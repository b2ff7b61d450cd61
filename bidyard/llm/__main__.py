"""Apply one corpus operator to a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bidyard.errors import BidyardError
from bidyard.llm import queries
from bidyard.session import build_session
from bidyard.sources.tables import publish

QUERIES = {
    name: query
    for name, query in vars(queries).items()
    if inspect.getmodule(query) is queries
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one query, publish its result, and return the exit status."""
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="bidyard.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--out",
        required=True,
        help="folder in which the result is published under its name",
    )
    arguments = parser.parse_args(argv)
    query = QUERIES[arguments.name]
    options = (
        {"out_dir": f"{arguments.out}/shards"}
        if query is queries.resharded_documents
        else {}
    )
    try:
        publish(
            query(spark or build_session(), arguments.data, **options),
            f"{arguments.out}/{arguments.name}",
        )
    except BidyardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
