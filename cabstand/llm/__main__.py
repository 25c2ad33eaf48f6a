"""Run one corpus operator on a data folder and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabstand.llm import queries
from cabstand.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="cabstand.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=registry, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder with the Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)

    query = registry[args.name]
    spark = spark or build_session()
    if "output" in inspect.signature(query).parameters:
        query(spark, args.data, output=args.output)
    else:
        query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
