"""Run one training-data job on a folder of Parquet tables and write its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayledger.llm import queries
from stayledger.runtime.session import build_session

_JOBS = (
    queries.html_extraction,
    queries.warc_round_trip,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.token_counts,
    queries.best_fit_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(prog="python -m stayledger.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "tables",
            help="the folder with documents.parquet, pages.parquet and benchmark.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(args.master), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
