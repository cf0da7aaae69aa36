"""Run a corpus job on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deskmill.llm import queries
from deskmill.session import build_session
from deskmill.sinks.outputs import (
    validate_output_folders,
    fail_if_nested,
    write_parquet,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.license_notices,
    queries.simhash_groups,
    queries.source_mix,
    queries.document_languages,
    queries.toxicity_scores,
    queries.embedding_groups,
    queries.repeated_spans,
    queries.document_fingerprints,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.whitened_embeddings,
    queries.piece_round_trips,
    queries.spelling_variants,
)


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "tables",
            help="the folder with the Parquet tables documents, labels, embeddings or pages",
        )
        command.add_argument(
            "output", help="the folder to write, outside that of the tables"
        )
        command.add_argument(
            "--overwrite", action="store_true", help="set an earlier output aside"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the job named in ``argv``. The output path is validated first, to fail before any work is done."""
    args = _build_parser(jobs).parse_args(argv)
    spark = build_session(args.master)
    fail_if_nested(spark, [args.tables, args.output])
    validate_output_folders(spark, [args.output], args.overwrite)
    write_parquet(args.job(spark, args.tables), args.output, overwrite=args.overwrite)
