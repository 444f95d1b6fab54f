"""Compare every query that can be expressed in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.linking import queries as linking
from blotter.linking import queries_sql as linking_sql
from blotter.plans import queries as plans
from blotter.plans import queries_sql as plans_sql
from blotter.publish import queries as publish
from blotter.publish import queries_sql as publish_sql
from blotter.quality import queries as quality
from blotter.quality import queries_sql as quality_sql
from blotter.reports import queries as reports
from blotter.reports import queries_sql as reports_sql
from blotter.sources import queries as sources
from blotter.sources import queries_sql as sources_sql
from blotter.spatial import queries as spatial
from blotter.spatial import queries_sql as spatial_sql
from blotter.streaming import queries as streaming
from blotter.streaming import queries_sql as streaming_sql
from blotter.warehouse import queries as warehouse
from blotter.warehouse import queries_sql as warehouse_sql
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    warehouse.normalize_moco: warehouse_sql.MOCO_FACTS,
    warehouse.normalize_pgc: warehouse_sql.PGC_FACTS,
    warehouse.normalize_fairfax: warehouse_sql.FAIRFAX_FACTS,
    warehouse.normalize_pwc: warehouse_sql.PWC_FACTS,
    warehouse.normalize_dc: warehouse_sql.DC_FACTS,
    warehouse.seed_offense_map: warehouse_sql.SEEDED_OFFENSE_MAP,
    warehouse.load_warehouse: warehouse_sql.UPSERTED_FACTS,
    warehouse.rebuild_fact_table: warehouse_sql.REBUILT_FACTS,
    warehouse.merge_new_batches: warehouse_sql.FACTS_AFTER_THREE_LOADS,
    warehouse.daily_counts: warehouse_sql.DAILY_COUNTS,
    warehouse.daily_counts_from_raw: warehouse_sql.DAILY_COUNTS_FROM_RAW,
    warehouse.source_counts: warehouse_sql.SOURCE_COUNTS,
    warehouse.check_fact_constraints: warehouse_sql.CONSTRAINT_VIOLATIONS,
    warehouse.classify_moco_offenses: warehouse_sql.MOCO_LABEL_CLASSES,
    warehouse.classify_pgc_offenses: warehouse_sql.PGC_LABEL_CLASSES,
    warehouse.classify_fairfax_pwc_offenses: warehouse_sql.VIRGINIA_LABEL_CLASSES,
    warehouse.offense_titles: warehouse_sql.OFFENSE_TITLES,
    warehouse.reclassify_stored_facts: warehouse_sql.RECLASSIFIED_INCIDENTS,
    warehouse.unmapped_offense_labels: warehouse_sql.UNMAPPED_LABELS,
    sources.extract_moco: sources_sql.NEW_MOCO_RECORDS,
    sources.extract_pgc: sources_sql.NEW_PGC_RECORDS,
    sources.extract_dc: sources_sql.NEW_DC_RECORDS,
    sources.extract_fairfax: sources_sql.NEW_FAIRFAX_RECORDS,
    sources.extract_pwc: sources_sql.NEW_PWC_RECORDS,
    sources.audit_feed_pulls: sources_sql.PULL_AUDIT,
    sources.failed_request_causes: sources_sql.FAILED_REQUESTS,
    sources.discover_year_layers: sources_sql.YEAR_LAYERS,
    sources.read_raw_zone: sources_sql.RAW_PGC_ROWS,
    sources.advance_watermarks: sources_sql.NEXT_WATERMARKS,
    quality.compact_raw_zone: quality_sql.COMPACTION_COUNTS,
    quality.validate_raw_rows: quality_sql.FLAGGED_RAW_ROWS,
    quality.raw_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.late_arrival_audit: quality_sql.LATE_ARRIVALS,
    quality.source_coverage_gaps: quality_sql.COVERAGE_GAPS,
    quality.warehouse_parity: quality_sql.WAREHOUSE_PARITY,
    quality.incident_revision_history: quality_sql.REVISION_HISTORY,
    quality.preliminary_count_revisions: quality_sql.COUNT_REVISIONS,
    reports.data_extent: reports_sql.DATA_EXTENT,
    reports.preset_volume_series: reports_sql.PRESET_VOLUMES,
    reports.custom_range_series: reports_sql.CUSTOM_RANGE_VOLUMES,
    reports.volume_table: reports_sql.MONTHLY_VOLUME_TABLE,
    reports.period_totals: reports_sql.PERIOD_TOTALS,
    reports.category_deltas: reports_sql.CATEGORY_DELTAS,
    reports.category_crosstab: reports_sql.CATEGORY_CROSSTAB,
    reports.peak_buckets: reports_sql.PEAK_BUCKETS,
    reports.weekly_kpi_history: reports_sql.WEEKLY_CHANGES,
    reports.signal_history: reports_sql.SIGNAL_HISTORY,
    reports.daypart_grid: reports_sql.DAYPART_GRIDS,
    reports.day_breakdown: reports_sql.DAY_BREAKDOWN,
    reports.fortnight_series: reports_sql.FORTNIGHT,
    reports.slice_baselines: reports_sql.SLICE_BASELINES,
    reports.anomaly_signals: reports_sql.ANOMALY_SIGNALS,
    reports.notable_incidents: reports_sql.NOTABLE_INCIDENTS,
    reports.brief_facts: reports_sql.BRIEF_FACTS,
    reports.filter_map_incidents: reports_sql.MAP_VIEWS,
    reports.map_legend_counts: reports_sql.MAP_LEGENDS,
    reports.category_guide: reports_sql.CATEGORY_GUIDE,
    reports.playback_frames: reports_sql.PLAYBACK_FRAMES,
    reports.case_lookup: reports_sql.CASE_MATCHES,
    reports.case_suggestions: reports_sql.CASE_SUGGESTIONS,
    reports.search_incidents: reports_sql.SEARCH_RESULTS,
    reports.event_log_pages: reports_sql.EVENT_LOG_PAGES,
    reports.incident_cards: reports_sql.INCIDENT_CARDS,
    spatial.hex_boundaries: spatial_sql.HOTSPOT_VERTICES,
    spatial.emerging_hotspots: spatial_sql.EMERGING_HOTSPOTS,
    spatial.hotspot_regions: spatial_sql.HOTSPOT_REGIONS,
    spatial.incident_density_clusters: spatial_sql.DENSITY_CLUSTERS,
    spatial.repeat_addresses: spatial_sql.REPEATED_ADDRESSES,
    spatial.near_repeat_counts: spatial_sql.NEAR_REPEATS,
    linking.cross_source_duplicates: linking_sql.PROBABLE_DUPLICATES_SQL,
    linking.linked_cases: linking_sql.CASE_GROUPS_SQL,
    publish.export_summary: publish_sql.HEADLINE_FIGURES,
    publish.export_recent_incidents: publish_sql.SERVED_INCIDENTS,
    publish.export_trends: publish_sql.TREND_COUNTS,
    publish.export_heatmap: publish_sql.WEEKDAY_HOUR_COUNTS,
    publish.export_hex_hotspots: publish_sql.HEX_HOTSPOTS,
    publish.export_daily_digest: publish_sql.DAILY_DIGEST,
    publish.unpack_published_files: publish_sql.UNPACKED_INCIDENTS,
    plans.daily_refresh: plans_sql.REFRESH_REPORT,
    plans.backfill_history: plans_sql.BACKFILLED_FACTS,
    plans.resume_stopped_refresh: plans_sql.MOCO_AFTER_REFRESH,
    streaming.stream_land_pages: streaming_sql.LANDED_RECORDS,
    streaming.stream_fact_upsert: warehouse_sql.REBUILT_FACTS,
    streaming.stream_corrected_daily_counts: streaming_sql.CORRECTED_DAILY_COUNTS,
    streaming.stream_drop_overlap_repeats: streaming_sql.DISTINCT_PWC_RECORDS,
    streaming.stream_sliding_hotspots: streaming_sql.SLIDING_HOTSPOTS,
    streaming.stream_spike_alerts: streaming_sql.SPIKE_ALERTS,
    streaming.stream_address_bursts: streaming_sql.ADDRESS_BURSTS,
}


def compare(spark, query, data_dir):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single query on tables this small leaves most cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {query: pool.submit(compare, spark, query, data_dir) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "query", [reports.event_log_pages, linking.linked_cases, spatial.near_repeat_counts]
)
def test_results_are_unchanged_after_losing_all_shuffle_files(
    spark, data_dir, as_if_large, query
):
    result_df = query(spark, data_dir)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "query", [reports.anomaly_signals, publish.export_daily_digest]
)
def test_signals_match_reference_sql_when_many_slices_have_baselines(
    spark, large_data_dir, query
):
    compare(spark, query, large_data_dir)
