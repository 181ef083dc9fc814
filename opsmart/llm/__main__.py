"""Run one corpus query and save its result: python -m opsmart.llm QUERY CORPUS OUTPUT."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from opsmart.llm import queries
from opsmart.session import cluster_session, local_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m opsmart.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("corpus", help="folder that holds <table>.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, with so many cores"
    )
    args = parser.parse_args(argv)
    spark = (
        local_session(args.cores)
        if args.cores
        else SparkSession.getActiveSession() or cluster_session()
    )
    QUERIES[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
