"""Argument parsing helpers shared by the CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import SparkSession

from blotter.warehouse.store import Warehouse

Command = Callable[[SparkSession, Namespace], int]


class Commands(Protocol):
    """Protocol for the object returned by `ArgumentParser.add_subparsers`."""

    def add_parser(self, name: str, **kwargs: str | None) -> ArgumentParser:
        """Add a subcommand and return its parser."""


def add_command(subparsers: Commands, command: Command) -> ArgumentParser:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""
    parser = subparsers.add_parser(
        command.__name__, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    return parser


def add_warehouse_command(
    subparsers: Commands,
    command: Command,
    *,
    output: str | None = None,
    needs_input: bool = False,
) -> ArgumentParser:
    """Register a subcommand with the warehouse options. If given, `output` adds --output with that help text."""
    parser = add_command(subparsers, command)
    now = datetime.now(UTC).isoformat(timespec="seconds")
    parser.add_argument("--state", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--input",
        required=needs_input,
        help="the snapshot that the warehouse starts from",
    )
    parser.add_argument(
        "--as-of",
        type=wall_clock_time,
        default=now,
        help="the time of the run (default: now)",
    )
    if output:
        parser.add_argument("--output", required=True, help=output)
    return parser


def open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Open the warehouse specified by the options from `add_warehouse_command`."""
    return Warehouse.open(spark, options.state, options.input)


def wall_clock_time(text: str) -> datetime:
    """Parse an ISO timestamp as a naive datetime, converting to UTC if it has an offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def positive_number(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)
