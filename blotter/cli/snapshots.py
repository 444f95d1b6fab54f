"""CLI commands for creating warehouse snapshots and running named queries against them."""

from __future__ import annotations

import importlib
import inspect
from argparse import ArgumentTypeError, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.cli.options import (
    Commands,
    add_command,
    add_warehouse_command,
    open_warehouse,
    wall_clock_time,
)

Query = Callable[..., DataFrame]

# Packages that contain a `queries` module.
PACKAGES = (
    "sources",
    "warehouse",
    "plans",
    "quality",
    "reports",
    "spatial",
    "linking",
    "models",
    "publish",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in all `queries` modules, keyed by name."""
    modules = (
        importlib.import_module(f"blotter.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def add_commands(subparsers: Commands) -> None:
    """Register the snapshot and query subcommands."""
    add_warehouse_command(subparsers, snapshot, output="a new folder for the tables")

    parser = add_command(subparsers, query)
    parser.add_argument("name", type=_query_named, help="one of the queries below")
    parser.add_argument("--input", required=True, help="the snapshot's folder")
    parser.add_argument(
        "--as-of", type=wall_clock_time, help="the moment that counts as now"
    )
    parser.add_argument("--output", help="a new folder for the result as Parquet")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {func.__doc__}" for name, func in discover_queries().items()
    )


def snapshot(spark: SparkSession, options: Namespace) -> int:
    """Copy the warehouse's current tables to a snapshot, for querying or for seeding another warehouse."""
    open_warehouse(spark, options).write_snapshot(options.output)
    return 0


def query(spark: SparkSession, options: Namespace) -> int:
    """Run a query against a snapshot, and show the first rows or write the full result as Parquet."""
    use_as_of = options.as_of and "as_of" in inspect.signature(options.name).parameters
    result = options.name(
        spark, options.input, **({"as_of": options.as_of} if use_as_of else {})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=80)
    return 0


def _query_named(name: str) -> Query:
    try:
        return discover_queries()[name]
    except KeyError:
        raise ArgumentTypeError(f"there is no query {name}; see --help") from None
