"""Command-line interface. Every command returns an exit code that a scheduler can act on."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from blotter.cli import lookups, pipeline, snapshots, streams
from blotter.session import create_session
from blotter.warehouse.constraints import ConstraintViolation

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        return options.command(create_session(options.master), options)
    except ConstraintViolation as violation:
        log.error("%s", violation)
        return 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Police incident feeds, warehouse and reports."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (pipeline, lookups, streams, snapshots):
        module.add_commands(subparsers)
    return parser
