"""Command-line interface. See ``python -m windvane.llm --help``."""

import argparse
from collections.abc import Sequence

from windvane.llm import jobs
from windvane.session import build_session

COMMANDS = (
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.duplicate_groups,
    jobs.benchmark_leaks,
    jobs.source_mixture,
    jobs.ring_shards,
    jobs.packed_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus folder and write the result as Parquet."""
    parser = argparse.ArgumentParser(prog="windvane.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in COMMANDS:
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        command.add_argument("corpus", help="the folder with the input tables")
        command.add_argument("output", help="a new Parquet folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
