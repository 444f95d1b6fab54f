"""Tests for the physical plan properties that queries need to scale to much larger tables."""

import re

import pytest

from blotter.quality.raw import find_invalid_rows
from blotter.reports import brief
from blotter.reports import queries as reports
from blotter.reports.browse import search
from blotter.snapshot import SNAPSHOT_TIME, Snapshot
from blotter.sources.feeds import FAIRFAX
from blotter.spatial import queries as spatial
from blotter.spatial.global_grid import GlobalGrid
from blotter.storage.scratch import checkpoint_measured
from blotter.warehouse import queries as warehouse
from blotter.warehouse.normalize import normalize_feeds

# The JVM does not JIT-compile methods above this bytecode size, and interpreted code is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000

PER_ROW_TRANSFORMS = {
    "typing": lambda snapshot: normalize_feeds(snapshot.raw_tables()),
    "validation": lambda snapshot: find_invalid_rows(
        snapshot.raw(FAIRFAX), FAIRFAX, SNAPSHOT_TIME
    ),
    "search": lambda snapshot: search(snapshot.facts(), reports.SEARCH_QUERIES),
    "global grid": lambda snapshot: GlobalGrid()
    .with_cells(snapshot.facts())
    .groupBy("h3")
    .count(),
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [reports.daypart_grid, reports.map_legend_counts, spatial.emerging_hotspots],
)
def test_time_filters_are_pushed_down_and_columns_are_pruned(plan_of, query):
    plan = plan_of(query)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(occurred_at", plan)
    assert not re.search(
        r"ReadSchema: .*(block_address|offense_raw|incident_key)", plan
    )


def test_anomaly_signals_scan_recent_weeks_once(plan_of, monkeypatch):
    def explain_and_checkpoint(df, **aggregates):
        df.explain("formatted")
        return checkpoint_measured(df, **aggregates)

    monkeypatch.setattr(brief, "checkpoint_measured", explain_and_checkpoint)
    plans = plan_of(reports.anomaly_signals)
    assert plans.count("ReadSchema") == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(occurred_at", plans)
    assert not re.search(
        r"ReadSchema: .*(block_address|offense_raw|incident_key)", plans
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.search_incidents,
        reports.case_lookup,
        reports.incident_cards,
        reports.filter_map_incidents,
    ],
)
def test_lookups_use_single_scan_without_shuffles_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("ReadSchema"), count_shuffles(plan)) == (1, 0)
    assert "Python" not in plan


@pytest.mark.parametrize("query", [warehouse.normalize_fairfax, warehouse.normalize_dc])
def test_version_deduplication_uses_partial_aggregation_and_single_shuffle(
    plan_of, query
):
    plan = plan_of(query)
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan


@pytest.mark.parametrize("query", [reports.case_suggestions, spatial.sample_map_points])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS)
def test_per_row_codegen_stays_within_jit_method_size_limit(
    spark, data_dir, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    PER_ROW_TRANSFORMS[name](Snapshot(spark, data_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_event_log_numbering_avoids_window_and_single_partition(plan_of):
    plan = plan_of(reports.event_log_pages)
    assert "Window" not in plan
    assert "SinglePartition" not in plan
