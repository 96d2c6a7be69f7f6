"""Run a corpus query against a data directory."""

from argparse import ArgumentParser
from collections.abc import Sequence

from platewise.llm import queries
from platewise.session import build_session

QUERIES = {query.__name__: query for query in queries.QUERIES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, then write the result to Parquet or show its first rows."""
    parser = ArgumentParser(prog="python -m platewise.llm", description=__doc__)
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the input tables as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
