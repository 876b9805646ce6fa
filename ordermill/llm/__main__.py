"""Run one corpus report: ``python -m ordermill.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermill.llm import queries
from ordermill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill.llm")
    commands = parser.add_subparsers(metavar="report", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.set_defaults(query=query)
            command.add_argument(
                "--data", required=True, help="folder with the corpus's tables"
            )
            command.add_argument(
                "--output", required=True, help="new folder for the report"
            )
            if "target" in inspect.signature(query).parameters:
                command.add_argument(
                    "--target", required=True, help="new folder for the files"
                )

    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = map(options.pop, ("query", "data", "output"))
    spark = SparkSession.getActiveSession() or build_session()
    query(spark, data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
