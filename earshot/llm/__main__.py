"""Command-line entry point: ``python -m earshot.llm QUERY --data-dir FOLDER --output NEW_FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from earshot.llm import queries
from earshot.session import build_session

QUERIES = [
    queries.exact_duplicates,
    queries.similar_documents,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.pseudonymised_documents,
    queries.document_licenses,
    queries.source_mix,
    queries.document_pieces,
    queries.stored_tokens,
    queries.similar_embeddings,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="earshot.llm", description="Prepare a corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("``", "")
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder that holds each table as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"earshot {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
