"""Run a corpus job and write its result: ``python -m flightmart.llm JOB --data ... --output ...``."""

import argparse
from collections.abc import Sequence
from functools import partial

from flightmart.llm import jobs
from flightmart.session import build_session

JOBS = (
    jobs.document_quality,
    jobs.template_free_texts,
    jobs.document_duplicates,
    jobs.embedding_duplicates,
    jobs.source_mix,
    jobs.document_pieces,
    jobs.token_shard_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a new Parquet table at ``<output>/<job name>``."""
    parser = argparse.ArgumentParser(
        prog="python -m flightmart.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    job = (
        partial(args.job, output_dir=args.output)
        if args.job is jobs.token_shard_digests
        else args.job
    )
    job(build_session(), args.data).write.parquet(f"{args.output}/{args.name}")


if __name__ == "__main__":
    main()
