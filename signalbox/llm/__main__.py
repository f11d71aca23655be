"""Run a corpus query: ``python -m signalbox.llm NAME --tables FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from signalbox.llm.queries import QUERIES
from signalbox.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="signalbox.llm", description="Spark jobs that prepare a text corpus."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--tables", required=True, help="folder with one <name>.parquet per input table"
    )
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; otherwise its first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](
        SparkSession.getActiveSession() or build_session(), args.tables
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
