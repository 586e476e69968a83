"""Run one corpus query and write its result: ``python -m mentionmill.llm NAME CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mentionmill.llm import queries
from mentionmill.session import session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_names = [
        name for name, function in functions if function.__module__ == queries.__name__
    ]
    parser = argparse.ArgumentParser(
        prog="mentionmill.llm", description=queries.__doc__
    )
    parser.add_argument(
        "name", choices=query_names, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    getattr(queries, args.name)(
        SparkSession.getActiveSession() or session(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
