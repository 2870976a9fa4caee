"""CLI for the corpus queries: ``python -m textduet.llm NAME --data PATH``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from textduet.llm import queries
from textduet.session import get_session

QUERIES = (
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.document_languages,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.mixing_rates,
    queries.packed_pieces,
    queries.document_shards,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the process arguments."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="textduet.llm", description="Run a query over the standard corpus tables."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write Parquet to this new folder instead of showing rows",
    )
    options = parser.parse_args(argv)
    result_df = queries_by_name[options.name](get_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
