"""Tests for trend and spatial reports, using small inputs and hand-calculated expected results."""

from datetime import date

import pytest

from blotter.reports import queries as reports
from blotter.reports.browse import IncidentFilter
from blotter.spatial import queries as spatial
from tests.builders import ago, day, facts, collect_sorted


def on(days_ago, count=1, **columns):
    return [{"occurred_at": ago(days_ago), **columns}] * count


def cell_center(q, r):
    return {
        "latitude": 0.801 * r / 111.2,
        "longitude": 0.534 * 3**0.5 * (q + r / 2) / 86.6,
    }


@pytest.fixture
def report(spark, run_on):
    return lambda query, rows, *args: run_on(
        query, *args, fct_incidents=facts(spark, *rows)
    )


def test_crosstab_includes_unknown_jurisdictions_in_total_and_breaks_ties_by_severity(
    report,
):
    violent_rows = [
        row | {"offense_category": "violent"}
        for row in on(90, jurisdiction="pgc") + on(0, jurisdiction="xx")
    ]
    rows = (
        on(0)
        + on(91)
        + on(1, jurisdiction="moco")
        + violent_rows
        + on(0, 2, offense_category="aa")
    )
    assert collect_sorted(
        report(reports.category_crosstab, rows).filter("preset = '90d'").drop("preset")
    ) == [
        ("aa", 2, 0, 0, 0, 0, 2, 3),
        ("property", 1, 1, 0, 0, 0, 2, 2),
        ("violent", 0, 0, 1, 0, 0, 2, 1),
    ]


def test_peak_is_earliest_tied_bucket_even_if_it_starts_before_the_data(report):
    peaks_df = (
        report(reports.peak_buckets, on(0) + on(1) + on(9, 2))
        .filter("jurisdiction IS NULL")
        .drop("jurisdiction")
    )
    expected = [("1y", 1, 2), ("90d", 7, 2), ("all", 1, 4), ("ytd", 1, 2)]
    assert collect_sorted(peaks_df) == [
        (preset, date(2026, 6, start), n, pytest.approx(n / 6.78972))
        for preset, start, n in expected
    ]


def test_trend_reports_apply_filters(report):
    rows = (
        on(0)
        + on(1, 2, jurisdiction="pgc")
        + on(2, 3, jurisdiction="pgc", offense_category="violent")
    )
    crosstab_df = report(reports.category_crosstab, rows, ago(0), "pgc", "property")
    assert set(
        collect_sorted(crosstab_df, "offense_category", "dc", "pgc", "total")
    ) == {("property", 0, 2, 2)}


def test_event_log_pages_apply_filter_and_search(report):
    rows = (
        on(1, city="Alderby")
        + on(8, city="Alderby")
        + on(1, city="Alderby", jurisdiction="pgc")
        + on(1)
    )
    pages_df = report(
        reports.event_log_pages,
        rows,
        ago(0),
        IncidentFilter(days=7, jurisdiction="dc"),
        "alder theft",
    )
    assert collect_sorted(pages_df, "incident_key") == [("k0000",)] * 3


def test_weekly_change_of_exactly_three_percent_counts_as_unchanged(report):
    assert collect_sorted(
        report(reports.weekly_kpi_history, on(14, 100) + on(7, 103) + on(0))
    ) == [
        ("dc", day(1), 103, 100, pytest.approx(3), "same"),
        ("dc", day(0), 1, 103, pytest.approx(-10200 / 103), "down"),
    ]


def test_signal_thresholds_are_inclusive_and_zero_count_day_is_a_lull(report):
    spike_rows = on(56, 32, jurisdiction="pgc") + on(0, 6, jurisdiction="pgc")
    rows = (
        on(57, 24) + on(56, 24) + on(0) + spike_rows + on(56, 23, jurisdiction="moco")
    )
    assert collect_sorted(
        report(reports.signal_history, rows).drop("offense_category")
    ) == [
        ("dc", day(1), 0, 3, 0, "lull", 1),
        ("dc", day(0), 1, 3, pytest.approx(1 / 3), "lull", 2),
        ("pgc", day(0), 6, 4, 1.5, "spike", 1),
    ]


def test_day_breakdown_includes_later_hours_and_breaks_ties_by_name(report):
    later_rows = [
        {"jurisdiction": code, "occurred_at": ago(hours=-3)}
        for code in ("pwc", "pgc", "moco", "fairfax")
    ]
    assert collect_sorted(
        report(reports.day_breakdown, on(0, 2) + later_rows + on(-1) + on(1)).drop(
            "latest_day"
        )
    ) == [
        ("category", "property", 6, 1, 1, True),
        ("jurisdiction", "dc", 2, 1, 1, True),
        ("jurisdiction", "fairfax", 1, 2, 0.5, True),
        ("jurisdiction", "moco", 1, 3, 0.5, True),
        ("jurisdiction", "pgc", 1, 4, 0.5, True),
        ("jurisdiction", "pwc", 1, 5, 0.5, False),
    ]


def test_playback_ends_at_latest_incident_even_without_coordinates(report):
    rows = (
        on(-1)
        + on(-2)
        + on(0, latitude=39.0)
        + [row | cell_center(9, 9) for row in on(0) + on(28, 2) + on(29)]
    )
    actual = collect_sorted(
        report(reports.playback_frames, rows), "frame_no", "frame_date", "frame_total"
    )
    assert actual == [(0, day(28), 2), (0, day(28), 2), (28, day(0), 1)]


def test_hotspot_status_thresholds_are_inclusive(report):
    cells = [
        on(62, 32) + on(6, 6),
        on(7, 32) + on(0, 2),
        on(7, 24) + on(0, 2),
        on(7, 23) + on(0, 5),
        on(63) + on(0, 4),
    ]
    rows = [
        row | cell_center(q, 7)
        for q, incidents in enumerate(cells)
        for row in incidents
    ]
    assert collect_sorted(report(spatial.emerging_hotspots, rows)) == [
        (0, 7, 6, 4, 1.5, "rising"),
        (1, 7, 2, 4, 0.5, "fading"),
        (2, 7, 2, 3, pytest.approx(2 / 3), "steady"),
        (3, 7, 5, 2.875, pytest.approx(40 / 23), "new"),
        (4, 7, 4, 0, None, "thin"),
    ]


def test_regions_connect_adjacent_hotspots_but_not_through_below_threshold_cells(
    report,
):
    counts = {(0, 0): 2, (1, -1): 3, (2, -1): 2, (1, 0): 1, (1, 1): 2}
    rows = [
        row
        for cell, count in counts.items()
        for row in on(90, count, **cell_center(*cell))
    ]
    actual = collect_sorted(report(spatial.hotspot_regions, rows))
    assert actual == [
        (0, 0, 2, 0, 0, 3, 7),
        (1, -1, 3, 0, 0, 3, 7),
        (1, 1, 2, 1, 1, 1, 2),
        (2, -1, 2, 0, 0, 3, 7),
    ]


def test_repeat_addresses_are_normalized_and_yearly_total_includes_single_incident_addresses(
    report,
):
    main_street_rows = on(
        0, block_address=" 1 main\tst", offense_category="violent"
    ) + on(364, block_address="1 MAIN  ST")
    other_rows = (
        on(0, 2, block_address="A")
        + on(0, block_address="single")
        + on(0, 2, block_address=" ")
    )
    actual = collect_sorted(
        report(
            spatial.repeat_addresses,
            main_street_rows + other_rows + on(365, block_address="A"),
        )
    )
    assert actual == [
        ("dc", "1 MAIN ST", 2, 6, "property", 1, 0.4),
        ("dc", "A", 2, 6, "property", 2, 0.8),
    ]


def test_hex_boundaries_returns_vertices_of_origin_cell(report):
    actual = collect_sorted(
        report(
            spatial.hex_boundaries,
            on(30, 2, **cell_center(0, 0)) + on(31, **cell_center(5, 5)),
        )
    )
    east, north = 0.00534, 0.0024
    vertices = [
        (north, east),
        (2 * north, 0),
        (north, -east),
        (-north, -east),
        (-2 * north, 0),
        (-north, east),
    ]
    assert actual == [(0, 0, index, *vertex) for index, vertex in enumerate(vertices)]
