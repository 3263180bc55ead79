"""Command-line entry point: ``python -m feira.llm <job> --data <corpus folder> --output <new folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from feira.llm import queries
from feira.session import build_session
from feira.storage.scratch import cleaning_up

JOBS = (
    queries.near_duplicates,
    queries.document_quality,
    queries.document_languages,
    queries.token_counts,
    queries.repeated_passages,
    queries.packed_token_ids,
    queries.piece_segmentations,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="feira.llm", description="Run one job over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="the folder that holds the corpus tables",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        if job is queries.packed_token_ids:
            subparser.add_argument(
                "--tokens",
                dest="folder",
                required=True,
                help="a new folder for the token files",
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session(f"feira {job.__name__}")
    with cleaning_up(spark):
        job(spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
