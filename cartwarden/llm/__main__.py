"""Apply one corpus operator to a folder of tables, and write the result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from cartwarden.llm import queries
from cartwarden.session import build_session

_QUERIES = (
    queries.main_texts,
    queries.quality_scores,
    queries.document_licences,
    queries.document_fingerprints,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.packed_pieces,
    queries.formatted_chats,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwarden.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"cartwarden {args.query.__name__}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
