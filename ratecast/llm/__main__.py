"""Run one of the corpus queries from the command line: python -m ratecast.llm <query> <corpus> <output>."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from ratecast.llm import queries
from ratecast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write the result as Parquet, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="python -m ratecast.llm", description="Text corpus operators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in getmembers(queries, isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("corpus", help="folder of the corpus tables")
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("ratecast-llm")
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
