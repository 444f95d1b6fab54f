"""Report queries over a snapshot's fact table. Trend reports can be filtered by jurisdiction and category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.reports import browse, estimates, map_layers, prose, signals, trends
from blotter.reports.brief import Brief
from blotter.reports.browse import IncidentFilter
from blotter.reports.heatmap import build_daypart_grids, count_by_weekday_hour
from blotter.reports.summary import summary, build_weekly_headline
from blotter.reports.trends import TrendHistory
from blotter.reports.windows import filter_plausible_dates, filter_recent
from blotter.snapshot import SNAPSHOT_TIME, Snapshot

# Default request parameters for the interactive reports.
MONTH_RANGES = (
    {"one": "2020-12", "other": "2017-01"},
    {"one": "2026-03", "other": "2026-09", "category": "violent"},
    {"one": "2023-06", "other": "2023-09", "jurisdiction": "pgc"},
    {"one": "2015-06", "other": "2016-12"},
)
MAP_VIEWS = (
    IncidentFilter(days=30),
    IncidentFilter(days=7, min_severity=4, jurisdiction="dc"),
    IncidentFilter(days=90, min_severity=7, category="violent"),
    IncidentFilter(days=1, jurisdiction="moco", category="property"),
)
CASE_FRAGMENTS = ("#cr-26 1", "4-17", "gx 2605")
TYPED_CASE_NUMBERS = ("cr2", "#26-1", "4 17", "#2 6")
SEARCH_QUERIES = (
    "parked vehicle",
    "ORRERY theft",
    "ward 3 violent",
    "café",
    "george's b & e",
    "100%",
    "",
)


def weekly_summary_sentence(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the home page headline for the last seven days, with its underlying metrics."""
    return build_weekly_headline(summary(_load_facts(spark, data_dir), as_of))


def data_extent(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the date range and jurisdictions available to the trend reports."""
    return trends.get_data_extent(
        trends.compute_trend_counts(_load_facts(spark, data_dir), as_of)
    )


def preset_volume_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    jurisdiction: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return gap-filled incident counts and per-capita rates by jurisdiction for the four preset periods."""
    history = _load_history(spark, data_dir, as_of)
    return history.volume_series(
        history.extent.presets(jurisdiction, category)
    ).selectExpr(
        "period AS preset", "bucket_start", "jurisdiction", "incident_count", "per_100k"
    )


def custom_range_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    requests: Sequence[Mapping[str, str]] = MONTH_RANGES,
) -> DataFrame:
    """Return gap-filled counts for month ranges, each given as `DateExtent.months` kwargs and numbered from 1."""
    history = _load_history(spark, data_dir, as_of)
    periods = [
        history.extent.months(str(request_no), **request)
        for request_no, request in enumerate(requests, 1)
    ]
    return history.volume_series(periods).selectExpr(
        "int(period) AS request_no",
        "granularity",
        "bucket_start",
        "bucket_label",
        "jurisdiction",
        "incident_count",
    )


def volume_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    jurisdiction: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return monthly counts and rates by jurisdiction over the full history."""
    history = _load_history(spark, data_dir, as_of)
    period = history.extent.preset("all", jurisdiction, category)
    return history.volume_table(period).withColumnRenamed("bucket_start", "month_start")


def period_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    jurisdiction: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return totals, shares, daily means and rates for each preset period."""
    history = _load_history(spark, data_dir, as_of)
    return history.period_totals(
        history.extent.presets(jurisdiction, category)
    ).withColumnRenamed("period", "preset")


def category_deltas(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    jurisdiction: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the period-over-period change in category totals for each preset period."""
    history = _load_history(spark, data_dir, as_of)
    return history.category_deltas(
        history.extent.presets(jurisdiction, category)
    ).withColumnRenamed("period", "preset")


def category_crosstab(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    jurisdiction: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return a category-by-jurisdiction crosstab for each preset period."""
    history = _load_history(spark, data_dir, as_of)
    crosstab = history.category_crosstab(history.extent.presets(jurisdiction, category))
    return crosstab.withColumnRenamed("period", "preset")


def peak_buckets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    jurisdiction: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the day, week or month with the most incidents in each preset period."""
    history = _load_history(spark, data_dir, as_of)
    return history.peak_buckets(
        history.extent.presets(jurisdiction, category)
    ).withColumnRenamed("period", "preset")


def weekly_kpi_history(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the week-over-week change as of each day in the history."""
    return _load_history(spark, data_dir, as_of).weekly_changes()


def signal_history(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the spike and lull signals for each day in the history, with their streaks."""
    return signals.build_signal_history(_load_history(spark, data_dir, as_of))


def daypart_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the weekday-by-daypart grid over the last 90 days for each filter combination."""
    return build_daypart_grids(
        count_by_weekday_hour(_load_facts(spark, data_dir), as_of)
    )


def day_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return ranked counts by jurisdiction and by category for the latest data day."""
    return _load_brief(spark, data_dir, as_of).breakdown()


def fortnight_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return daily totals for the two weeks ending on the latest data day."""
    return _load_brief(spark, data_dir, as_of).fortnight()


def slice_baselines(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each slice's count and same-weekday baseline for the latest data day, including slices with no signal."""
    brief = _load_brief(spark, data_dir, as_of)
    return brief.baselines().select(
        *signals.SLICE_COLUMNS, "incident_count", brief.rule.baseline.alias("baseline")
    )


def anomaly_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the slices flagged as a spike or lull on the latest data day."""
    return _load_brief(spark, data_dir, as_of).signals()


def notable_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the six most severe incidents on the latest data day."""
    return _load_brief(spark, data_dir, as_of).notable()


def brief_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top categories, homicide count, geographic balance and whether the weekly feed is missing."""
    return prose.compute_brief_metrics(_load_brief(spark, data_dir, as_of).digest())


def brief_bullets(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the daily brief as ordered plain-language bullets."""
    return prose.bullets(_load_brief(spark, data_dir, as_of).digest())


def brief_narrative(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the daily brief as paragraphs, omitting those that do not apply to the day."""
    return prose.build_narrative(_load_brief(spark, data_dir, as_of).digest())


def filter_map_incidents(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    views: Sequence[IncidentFilter] = MAP_VIEWS,
) -> DataFrame:
    """Return the incidents visible in each filtered map view, with views numbered from 1."""
    visible_incidents = browse.build_map_views(
        _load_facts(spark, data_dir), dict(enumerate(views, 1)), as_of
    )
    return visible_incidents.select(
        "view_no",
        "incident_key",
        *signals.SLICE_COLUMNS,
        "severity_weight",
        "occurred_at",
        "latitude",
        "longitude",
    )


def map_legend_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return legend counts and the map's bounding box for each date range and severity filter."""
    return map_layers.build_legends(_load_facts(spark, data_dir), as_of)


def category_guide(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each category's label, description and recent count for the legend tooltips."""
    return map_layers.build_category_guide(_load_recent_facts(spark, data_dir, as_of))


def playback_frames(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the geolocated incidents in each of the 30 daily playback frames."""
    return map_layers.assign_playback_frames(_load_recent_facts(spark, data_dir, as_of))


def case_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    queries: Sequence[str] = CASE_FRAGMENTS,
) -> DataFrame:
    """Return the recent geolocated incidents whose case number contains a query string."""
    return browse.find_cases(
        browse.filter_geolocated(_load_recent_facts(spark, data_dir, as_of)), queries
    ).select(
        "query",
        "incident_key",
        "case_number",
        "jurisdiction",
        "occurred_at",
        "latitude",
        "longitude",
    )


def case_suggestions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    queries: Sequence[str] = TYPED_CASE_NUMBERS,
) -> DataFrame:
    """Return the eight most recent cases matching each partial case number."""
    return browse.suggest_cases(_load_recent_facts(spark, data_dir, as_of), queries)


def search_incidents(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    queries: Sequence[str] = SEARCH_QUERIES,
) -> DataFrame:
    """Return the recent incidents that match every term of a free-text query."""
    matches = browse.search(_load_recent_facts(spark, data_dir, as_of), queries)
    return matches.select("query", "incident_key", "occurred_at", "title")


def event_log_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    view: IncidentFilter | None = None,
    query: str = "",
) -> DataFrame:
    """Paginate incidents deterministically, 60 per page, for each sort order.

    Uses the incidents matching `view`, or recent incidents by default. A search `query` filters them further.
    """
    facts = _load_facts(spark, data_dir)
    incidents = (
        facts.filter(view.condition(as_of)) if view else filter_recent(facts, as_of)
    )
    return browse.assign_pages(
        browse.search(incidents, [query]) if query else incidents
    )


def incident_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the display text for each recent incident."""
    return browse.build_incident_cards(_load_recent_facts(spark, data_dir, as_of))


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate the number of distinct blocks with incidents per jurisdiction and year, including rollups."""
    return estimates.distinct_blocks(
        filter_plausible_dates(_load_facts(spark, data_dir), as_of)
    )


def approx_report_lag_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate the median and tail percentiles of the lag between an offense and its report."""
    return estimates.estimate_report_lags(
        filter_plausible_dates(_load_facts(spark, data_dir), as_of)
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent addresses over the full history, such as malls or default geocodes."""
    return estimates.estimate_frequent_addresses(_load_facts(spark, data_dir))


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).facts()


def _load_recent_facts(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return filter_recent(_load_facts(spark, data_dir), as_of)


def _load_history(spark: SparkSession, data_dir: str, as_of: datetime) -> TrendHistory:
    return TrendHistory.of(_load_facts(spark, data_dir), as_of)


def _load_brief(spark: SparkSession, data_dir: str, as_of: datetime) -> Brief:
    return Brief.of(_load_facts(spark, data_dir), as_of)
