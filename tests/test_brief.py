"""Tests for the daily brief's thresholds and for consistent metrics across its output formats."""

from xml.etree import ElementTree

import pytest

from blotter.publish.email import Outbox
from blotter.publish.share_card import share_card
from blotter.reports import prose
from blotter.reports.brief import STALE_AFTER_DAYS, Brief
from blotter.storage.scratch import checkpoint
from tests.builders import NOW, ago, facts, collect_sorted


def slice_rows(jurisdiction, category, last_week_count, today_count):
    dimensions = {"jurisdiction": jurisdiction, "offense_category": category}
    return [dimensions | {"occurred_at": ago(7)}] * last_week_count + [
        dimensions
    ] * today_count


@pytest.fixture(scope="module")
def busy_day(spark):
    # The markup is synthetic: agency text must always be escaped in rendered output.
    murder = {
        "offense_category": "homicide",
        "severity_weight": 10,
        "offense_raw": "MURDER <script>",
        "method": "GUN",
    }
    intervening_rows = [{"occurred_at": ago(days)} for days in range(1, 6)]
    signal_rows = [
        *slice_rows("dc", "property", 24, 9),
        *slice_rows("moco", "violent", 32, 1),
    ]
    return facts(spark, *signal_rows, murder, *intervening_rows)


@pytest.fixture(scope="module")
def digest(busy_day):
    return checkpoint(Brief.of(busy_day, NOW).digest())


def test_latest_day_ignores_future_timestamps_even_when_feeds_are_stale(spark):
    incidents_df = facts(
        spark,
        {"occurred_at": ago(400)},
        {"occurred_at": ago(seconds=-1)},
        {"occurred_at": None},
    )
    assert Brief.of(incidents_df, NOW).day == ago(400).date()


@pytest.mark.parametrize("age", [0, STALE_AFTER_DAYS, STALE_AFTER_DAYS + 1, 400])
def test_baseline_uses_full_window_regardless_of_data_age(spark, age):
    incidents_df = facts(
        spark, *({"occurred_at": ago(age + 7 * weeks)} for weeks in range(10))
    )
    assert collect_sorted(
        Brief.of(incidents_df, NOW).baselines(), "incident_count", "baseline_total"
    ) == [(1, 8)]


def test_signal_thresholds_use_unrounded_values(spark):
    counts = {
        "thin": (23, 9),
        "spike": (32, 6),
        "high": (33, 6),
        "lull": (32, 2),
        "low": (31, 2),
        "silent": (26, 0),
    }
    rows = [
        row
        for category, (last_week_count, today_count) in counts.items()
        for row in slice_rows("dc", category, last_week_count, today_count)
    ]
    signals_df = Brief.of(facts(spark, *rows), NOW).signals()
    assert collect_sorted(
        signals_df, "position", "offense_category", "baseline", "ratio", "direction"
    ) == [
        (1, "silent", 3.2, 0.0, "lull"),
        (2, "lull", 4.0, 0.5, "lull"),
        (3, "spike", 4.0, 1.5, "spike"),
    ]


def test_empty_dates_are_excluded_from_weekday_average_but_included_in_baseline(digest):
    row = digest.first()
    assert row.trailing_avg_same_weekday == 56.0
    assert [signal.baseline for signal in row.signals] == [3.0, 4.0]


def test_bullets(digest):
    bullets = collect_sorted(prose.bullets(digest))
    assert [bullet[:-1] for bullet in bullets] == [
        (1, "total", None, None, 11, "quieter"),
        (2, "top_category", None, "property", 9, None),
        (3, "jurisdiction", "dc", None, 10, None),
        (4, "jurisdiction", "moco", None, 1, None),
        (5, "homicides", None, "homicide", 1, None),
        (6, "signal", "dc", "property", 9, "spike"),
        (7, "signal", "moco", "violent", 1, "lull"),
    ]
    assert all(
        f" {count} " in sentence and (band or "") in sentence
        for *_, count, band, sentence in bullets
    )
    spike_text = bullets[5][-1]
    assert (
        spike_text
        == "Washington DC had a spike in Property Crime: 9 incidents against a Tuesday average of 3.0."
    )


def test_narrative(digest):
    paragraphs = collect_sorted(prose.build_narrative(digest))
    assert [paragraph[:-1] for paragraph in paragraphs] == [
        (1, "total", 11),
        (2, "categories", 9),
        (3, "geography", 2),
        (4, "late_feed", None),
        (5, "signals", 2),
        (6, "homicides", 1),
        (7, "peak", 56),
    ]
    assert "9 incidents or 81.8% of the day" in paragraphs[1][-1]
    assert paragraphs[2][-1].endswith(
        "widely between jurisdictions: Washington DC 10; Montgomery County 1."
    )
    assert "Tuesday, June 9, with 56 incidents" in paragraphs[6][-1]


def test_narrative_omits_optional_paragraphs_on_low_volume_day(spark):
    paragraphs = collect_sorted(
        prose.build_narrative(
            Brief.of(facts(spark, {"jurisdiction": "pgc"}), NOW).digest()
        )
    )
    assert [paragraph[:2] for paragraph in paragraphs] == [
        (1, "total"),
        (2, "categories"),
        (3, "geography"),
    ]
    assert paragraphs[0][-1] == "Agencies recorded 1 incident on Tuesday, June 16."


def test_brief_handles_no_data(spark, folder):
    undated_df = facts(spark, {"occurred_at": None})
    empty_digest_df = checkpoint(Brief.of(undated_df, NOW).digest())
    assert [
        bullet[:-1] for bullet in collect_sorted(prose.bullets(empty_digest_df))
    ] == [(1, "no_data", None, None, None, None)]
    assert prose.build_narrative(empty_digest_df).isEmpty()
    assert prose.compute_brief_metrics(empty_digest_df).isEmpty()
    assert "No incidents" in share_card(empty_digest_df).first().svg
    assert not Outbox(folder).queue(undated_df, NOW)


def test_queues_one_html_escaped_email_per_data_date(busy_day, folder):
    assert [
        Outbox(folder).queue(busy_day, as_of) for as_of in (ago(hours=1), NOW, ago(-3))
    ] == [True, False, False]
    (message,) = Outbox(folder).read().collect()
    assert (message.queued_at, message.subject) == (
        ago(hours=1),
        "The day's record: 11 incidents on Tuesday, June 16",
    )
    assert "<b>Homicide (gun)</b>" in message.body_html
    assert "MURDER &lt;script&gt;" in message.body_html
    assert "<script>" not in message.body_html
    assert message.body_html.count("Agency label") == 6


def test_share_card_is_valid_svg_with_top_jurisdictions_and_category(digest):
    texts = [
        element.text
        for element in ElementTree.fromstring(share_card(digest).first().svg).findall(
            ".//{*}text"
        )
    ]
    assert texts[:4] == [
        "11 incidents",
        "Tuesday, June 16 · usually 56",
        "Washington DC: 10",
        "Montgomery County: 1",
    ]
    assert texts[4] == "Property Crime: 9"
