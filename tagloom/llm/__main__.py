"""CLI entry point: run one corpus query on a data directory and write the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagloom.llm import queries
from tagloom.session import build_session
from tagloom.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tagloom.llm", description="Prepare a corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="the folder with one Parquet table per name",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(
        args.query(SparkSession.getActiveSession() or build_session(), args.data),
        args.output,
    )


if __name__ == "__main__":
    main()
