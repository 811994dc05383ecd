"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from triplake.cli.options import build_parser
from triplake.session import create_session_builder
from triplake.workspace import temporary_results


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and clean up its temporary files. Return exit status 1 if an ingestion was incomplete."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("triplake").setLevel(logging.INFO)
    spark = create_session_builder(f"triplake {args.command}").getOrCreate()
    with temporary_results(spark):
        return 1 if args.run(spark, args) else 0
