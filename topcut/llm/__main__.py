"""Command-line entry point: `python -m topcut.llm JOB --source FOLDER --target FOLDER`."""

import argparse
from collections.abc import Sequence

from topcut.llm import queries
from topcut.session import build_session

JOBS = (
    queries.benchmark_contamination,
    queries.stratified_shards,
    queries.embedding_duplicates,
    queries.license_notices,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.chat_perspectives,
    queries.jaccard_components,
    queries.quality_scores,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to Parquet if a target is given, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="topcut.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--target", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(f"topcut {args.job.__name__}")
    result_df = args.job(spark, args.source)
    if args.target:
        result_df.write.parquet(args.target)
        result_df = spark.read.parquet(args.target)
    result_df.show(args.show)


if __name__ == "__main__":
    main()
