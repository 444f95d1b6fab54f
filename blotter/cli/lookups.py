"""CLI equivalents of the site's pages, backed by the warehouse's current fact table."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter.cli.options import (
    Commands,
    add_warehouse_command,
    open_warehouse,
    positive_number,
)
from blotter.functions.labels import CATEGORIES, JURISDICTIONS
from blotter.reports import browse, prose
from blotter.reports.brief import Brief
from blotter.reports.periods import GRANULARITIES, PRESETS
from blotter.reports.trends import TrendHistory
from blotter.reports.windows import RECENT_DAYS, filter_recent


def add_commands(subparsers: Commands) -> None:
    """Register the lookup subcommands."""
    search_parser = _add_filter_arguments(add_warehouse_command(subparsers, search))
    search_parser.add_argument(
        "words", nargs="*", help="each must occur in some displayed field"
    )
    search_parser.add_argument(
        "--days", type=positive_number, default=RECENT_DAYS, help="how far to look back"
    )
    search_parser.add_argument("--min-severity", type=positive_number, default=1)
    search_parser.add_argument("--sort", choices=browse.SORT_ORDERS, default="newest")
    search_parser.add_argument("--page", type=positive_number, default=1)

    add_warehouse_command(subparsers, cases).add_argument(
        "number", help="part of a case number"
    )

    trends_parser = _add_filter_arguments(add_warehouse_command(subparsers, trends))
    period_group = trends_parser.add_mutually_exclusive_group()
    period_group.add_argument("--preset", choices=PRESETS, default="90d")
    period_group.add_argument(
        "--months",
        nargs=2,
        type=_parse_month,
        metavar="YYYY-MM",
        help="the first and last month",
    )
    trends_parser.add_argument(
        "--by",
        choices=GRANULARITIES,
        help="the buckets (default: those that suit the period)",
    )
    trends_parser.add_argument(
        "--per-100k", action="store_true", help="show the volume as rates"
    )

    add_warehouse_command(subparsers, brief)


def search(spark: SparkSession, options: Namespace) -> int:
    """Search, filter and sort the incident log, and show one page of results."""
    incident_filter = browse.IncidentFilter(
        options.days, options.min_severity, options.jurisdiction, options.category
    )
    incidents = _read_facts(spark, options, options.days).filter(
        incident_filter.condition(options.as_of)
    )
    _print_report(
        "Incidents",
        browse.search_event_log(
            incidents, " ".join(options.words), options.sort, options.page
        ),
        "position",
    )
    return 0


def cases(spark: SparkSession, options: Namespace) -> int:
    """Search recent cases by partial case number and show the latest matches."""
    matches = browse.suggest_cases(
        filter_recent(_read_facts(spark, options, RECENT_DAYS), options.as_of),
        [options.number],
    )
    _print_report("Cases", matches.drop("query"), "position")
    return 0


def trends(spark: SparkSession, options: Namespace) -> int:
    """Show a period's totals, volume over time, peak and change per category."""
    history = TrendHistory.of(_read_facts(spark, options), options.as_of)
    filters = options.jurisdiction, options.category
    if options.months:
        period = history.extent.months("custom", *options.months, *filters)
    else:
        period = history.extent.preset(options.preset, *filters)
    period = replace(period, granularity=options.by or period.granularity)

    volumes = history.volume_table(period)
    volumes = volumes.filter(
        volumes.measure == ("per_100k" if options.per_100k else "count")
    )
    _print_report("Totals", history.period_totals([period]), "jurisdiction")
    _print_report(f"Volume by {period.granularity}", volumes, "bucket_start")
    _print_report(
        f"Busiest {period.granularity}", history.peak_buckets([period]), "jurisdiction"
    )
    _print_report(
        "Categories", history.category_deltas([period]), "jurisdiction", "position"
    )
    return 0


def brief(spark: SparkSession, options: Namespace) -> int:
    """Print the daily brief for the latest data day."""
    digest = Brief.of(_read_facts(spark, options), options.as_of).digest()
    for bullet in prose.with_bullets(digest).first().bullets:
        print(f"- {bullet.sentence}")
    return 0


def _read_facts(
    spark: SparkSession, options: Namespace, days: int | None = None
) -> DataFrame:
    return open_warehouse(spark, options).facts.read(
        since=days and options.as_of - timedelta(days=days)
    )


def _add_filter_arguments(options: ArgumentParser) -> ArgumentParser:
    options.add_argument("--jurisdiction", choices=JURISDICTIONS)
    options.add_argument("--category", choices=CATEGORIES)
    return options


def _parse_month(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def _print_report(heading: str, report: DataFrame, *order_by: str) -> None:
    """Print all rows as a Markdown table, fetching one partition at a time to limit driver memory."""
    sorted_df = report.drop("period").orderBy(*order_by)
    print(
        f"{heading}\n\n| {' | '.join(sorted_df.columns)} |\n{'|---' * len(sorted_df.columns)}|"
    )
    for row in sorted_df.select(
        *(sorted_df[name].cast("string") for name in sorted_df.columns)
    ).toLocalIterator():
        print(f"| {' | '.join(' '.join((value or '').split()) for value in row)} |")
    print()
