"""Edge-case tests for summary metrics, trends and search."""

from datetime import date, datetime

import pytest

from blotter.reports import browse
from blotter.reports.heatmap import build_daypart_grids, count_by_weekday_hour
from blotter.reports.map_layers import build_legends
from blotter.reports.periods import DateExtent
from blotter.reports.summary import NO_DATA_MESSAGE, summary, build_weekly_headline
from blotter.reports.trends import TrendHistory
from blotter.reports.windows import filter_recent
from tests.builders import NOW, ago, facts, collect_sorted, values


def test_recent_window_includes_both_bounds(spark):
    times = [ago(90, microseconds=1), ago(90), ago(-1), ago(-1, microseconds=-1), None]
    incidents_df = facts(spark, *({"occurred_at": time} for time in times))
    assert values(filter_recent(incidents_df, NOW), "occurred_at") == [ago(90), ago(-1)]


def test_summary_counts_future_incidents_as_new(spark):
    times = [
        datetime(2216, 1, 1),
        ago(1),
        ago(7),
        ago(7, seconds=1),
        ago(14),
        ago(14, seconds=1),
        None,
        ago(50_000),
    ]
    summary_df = summary(
        facts(
            spark, *({"occurred_at": time, "latitude": time and 38.9} for time in times)
        ),
        NOW,
    )
    row = summary_df.first()
    assert (
        row.new_incidents_24h,
        row.today_count,
        row.last_7d_count,
        row.prev_7d_count,
    ) == (2, 0, 3, 2)
    assert (row.data_start_date, row.pct_missing_coords) == (ago(50_000).date(), 12.5)
    assert build_weekly_headline(summary_df).first().sentence == (
        "The last seven days brought 3 incidents in Washington DC. "
        "That is up on the week before (+50.0%). Property Crime led."
    )


def test_summary_handles_empty_input(spark):
    assert collect_sorted(build_weekly_headline(summary(facts(spark), NOW))) == [
        (0, None, "same", None, NO_DATA_MESSAGE)
    ]


def test_presets_are_clamped_to_data_extent():
    starts = [
        period.first
        for period in DateExtent(date(2020, 1, 1), date(2024, 2, 29)).presets()
    ]
    assert starts == [
        date(2023, 12, 1),
        date(2023, 3, 1),
        date(2024, 1, 1),
        date(2020, 1, 1),
    ]
    assert {
        period.first
        for period in DateExtent(date(2024, 2, 1), date(2024, 2, 29)).presets()
    } == {date(2024, 2, 1)}


@pytest.mark.parametrize(
    ("span", "granularity"),
    [(120, "day"), (121, "week"), (550, "week"), (551, "month")],
)
def test_custom_period_granularity_depends_on_span(span, granularity):
    period = DateExtent(ago(span).date(), NOW.date()).months(
        "reversed", "2030-12", "2010-01"
    )
    assert (period.days, period.granularity) == (span + 1, granularity)


def test_trends_fill_gaps_and_do_not_sum_rates(spark):
    incidents_df = facts(
        spark,
        {},
        {},
        {"jurisdiction": "pwc", "occurred_at": ago(100)},
        {"jurisdiction": "elsewhere"},
    )
    history = TrendHistory.of(incidents_df, NOW)
    last_quarter = history.extent.preset("90d")

    series_df = history.volume_series(
        [last_quarter, history.extent.months("outside", "2017-01", "2017-02")]
    )
    assert values(series_df, "incident_count") == [0] * (3 * 91 - 2) + [1, 2]
    assert collect_sorted(
        history.period_totals([last_quarter]),
        "jurisdiction",
        "incident_count",
        "per_100k",
    ) == [
        (None, 3, pytest.approx(3e5 / (678_972 + 482_204))),
        ("dc", 2, pytest.approx(2e5 / 678_972)),
        ("elsewhere", 1, 0),
        ("pwc", 0, 0),
    ]
    assert set(values(history.category_deltas([last_quarter]), "prior_count")) == {None}


def test_daypart_grid_breaks_ties_by_earliest_cell_from_monday(spark):
    sunday_night = datetime(2026, 6, 14, 3)
    monday_morning = datetime(2026, 6, 15, 6)
    hourly_df = count_by_weekday_hour(
        facts(spark, {"occurred_at": sunday_night}, {"occurred_at": monday_morning}),
        NOW,
    )
    grid = (
        build_daypart_grids(hourly_df)
        .filter("jurisdiction IS NULL AND offense_category IS NULL")
        .collect()
    )
    assert len(grid) == 28
    assert [(cell.weekday, cell.daypart) for cell in grid if cell.is_busiest] == [
        (1, "Morning")
    ]
    assert [(cell.weekday, cell.daypart) for cell in grid if cell.is_quietest] == [
        (1, "Afternoon")
    ]


def test_legend_lists_every_category_even_for_empty_view(spark):
    incidents_df = facts(
        spark,
        {"offense_category": "unheard of", "latitude": 38.0, "longitude": -77.0},
        {"latitude": float("nan"), "longitude": -77.0},
    )
    actual = collect_sorted(
        build_legends(incidents_df, NOW, [7], [1, 7]),
        "min_severity",
        "incident_count",
        "shown_total",
        "north",
    )
    assert actual == [(1, 0, 1, 38.0)] * 7 + [(7, 0, 0, None)] * 7


def test_search_terms_are_literal_and_may_match_different_fields(spark):
    incidents_df = facts(
        spark,
        {"block_address": "1 CAFÉ ROW"},
        {"offense_raw": "100% PROOF", "jurisdiction": "pgc"},
    )
    queries = ["theft  café", "cafe", "0%", "1.0", "george's proof", "${x} \\ '", " "]
    actual = collect_sorted(
        browse.search(incidents_df, queries), "query", "incident_key"
    )
    expected = [
        (" ", "k0000"),
        (" ", "k0001"),
        ("0%", "k0001"),
        ("george's proof", "k0001"),
        ("theft  café", "k0000"),
    ]
    assert actual == expected


def test_suggestions_require_three_characters_and_ignore_punctuation(spark):
    incidents_df = facts(
        spark,
        *(
            {"case_number": f"CR-26 {age}", "occurred_at": ago(age)}
            for age in range(10)
        ),
        {},
    )
    actual = collect_sorted(
        browse.suggest_cases(incidents_df, ["#cr 2", "#2-6"]),
        "query",
        "position",
        "label",
    )
    assert actual == [("#cr 2", age + 1, f"#CR-26 {age}") for age in range(8)]
    assert browse.suggest_cases(incidents_df, ["c"]).isEmpty()


def test_get_page_matches_full_pagination(spark, as_if_large):
    incidents_df = facts(
        spark,
        *({"occurred_at": ago(n % 4), "severity_weight": n % 3} for n in range(25)),
    )
    event_log = collect_sorted(browse.assign_pages(incidents_df, page_size=10))
    assert len(event_log) == 75
    for order in ("newest", "oldest", "severity"):
        page = [
            row.incident_key
            for row in browse.get_page(incidents_df, order, 3, page_size=10).collect()
        ]
        assert page == [
            key
            for sort_order, page_no, _, key, _ in event_log
            if (sort_order, page_no) == (order, 3)
        ]
        assert len(page) == 5
