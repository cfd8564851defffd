"""Run a corpus query on a data directory: `python -m casemart.llm NAME DATA OUTPUT`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casemart.llm import queries
from casemart.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.token_counts,
        queries.document_languages,
        queries.language_model_scores,
        queries.source_mixture,
        queries.document_shards,
        queries.periodic_runs,
        queries.spelling_variants,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="casemart.llm", description="Run a corpus query on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data", help="the folder with the corpus tables")
    parser.add_argument(
        "output", help="a new folder for the result, written as Parquet"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    QUERIES[options.name](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
