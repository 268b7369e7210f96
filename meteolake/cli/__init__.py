"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from meteolake.cli.commands import COMMANDS
from meteolake.cli.options import key_value
from meteolake.cli.reports import format_report_list
from meteolake.session import build_session
from meteolake.workspace import scratch_scope

log = logging.getLogger("meteolake")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="meteolake", description=__doc__)
    parser.add_argument(
        "--conf", help="KEY=VALUE for Spark", type=key_value, action="append"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            epilog=format_report_list() if name == "report" else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"meteolake {args.command}", dict(args.conf or []))
        with scratch_scope(spark):
            args.job(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
