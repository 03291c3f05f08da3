"""`python -m kerbside.llm QUERY --data FOLDER`: run a corpus operator on a data directory."""

import argparse
from collections.abc import Sequence

from kerbside.llm import queries
from kerbside.llm.workspace import write_table
from kerbside.session import build_session

QUERIES = (
    queries.page_texts,
    queries.archived_pages,
    queries.document_languages,
    queries.document_scores,
    queries.similar_documents,
    queries.similar_embeddings,
    queries.repeated_strings,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.packed_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and show its result or write it to a table."""
    parser = argparse.ArgumentParser(
        prog="kerbside.llm", description="Corpus operators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="a folder with <table>.parquet inputs"
        )
        subparser.add_argument(
            "--table", help="store the result here instead of showing it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(f"kerbside {args.query.__name__}"), args.data)
    if args.table:
        write_table(result, args.table)
    else:
        result.show()


if __name__ == "__main__":
    main()
