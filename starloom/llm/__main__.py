"""Apply one corpus operator to a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from starloom.llm import queries
from starloom.session import build_session

_QUERIES = (
    queries.quality_scores,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.fingerprints,
    queries.secret_findings,
    queries.license_findings,
    queries.source_mix,
    queries.token_counts,
    queries.packed_pieces,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "source", help="folder with the documents, labels or embeddings"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"starloom {args.query.__name__}")
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
