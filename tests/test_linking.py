"""Tests for case number linking, cross-agency duplicate detection and news-to-incident matching."""

from itertools import permutations
from unittest.mock import patch

from pyspark.sql.functions import col, datediff, regexp_extract, regexp_replace

from blotter.functions.text import case_key
from blotter.linking.cases import group_linked_cases
from blotter.linking.duplicates import find_probable_duplicates
from blotter.linking.news import MAX_DELAY_DAYS, match_news
from blotter.operators.frames import local_frame
from blotter.operators.proximity import filter_border_candidates, search
from blotter.snapshot import Snapshot
from tests.builders import NOW, ago, facts, collect_plan_metrics, collect_sorted, values


def test_corrected_case_numbers_link_incidents_transitively(spark):
    rows = [
        ("3", "#a-1"),
        ("2", "A 1"),
        ("2", "b"),
        ("10", "B"),
        ("7", "#"),
        ("8", ""),
        ("9", None),
        (" ", "b"),
    ]
    groups_df = group_linked_cases(
        local_frame(
            spark, "incident_id string, case_number string", [*rows, *rows, (None, "b")]
        )
    )
    linked = [(key, "10", 3, 2) for key in ("10", "2", "3")]
    singletons = [(key, key, 1, 0) for key in "789"]
    assert collect_sorted(groups_df) == linked + singletons


def test_finds_duplicates_across_grid_cell_boundaries(spark, as_if_large):
    # Each pair is 149 metres apart, at a different offset within its grid cell. The moco incidents have no neighbors.
    locations = [(38.5 + 0.0101 * n, -77.0 - 0.0003 * n) for n in range(20)]
    rows = [
        {
            "incident_key": f"{agency}-{n}",
            "jurisdiction": agency,
            "latitude": lat + dy,
            "longitude": lon + dx,
        }
        for n, (lat, lon) in enumerate(locations)
        for agency, dy, dx in [
            ("dc", 0, 0),
            ("pgc", 0.00095, 0.00121),
            ("moco", 0, 0.5),
        ]
    ]
    incidents_df = facts(spark, *rows, {"jurisdiction": "pwc"})
    pairs = [
        (f"{left}-{n}", f"{right}-{n}")
        for n in range(20)
        for left, right in [("dc", "pgc"), ("pgc", "dc")]
    ]

    assert collect_sorted(
        find_probable_duplicates(incidents_df), "incident_key", "best_match_key"
    ) == sorted(pairs)
    assert set(
        values(
            filter_border_candidates(incidents_df, "jurisdiction", 0.15), "jurisdiction"
        )
    ) == {"dc", "pgc"}


def test_finds_duplicates_across_time_bucket_boundaries(spark):
    # Each pair is 149 metres and exactly one hour apart, at a different location and time. moco is just too early.
    offsets = [
        ("dc", 0, 0, 0),
        ("pgc", 0.00095, 0.00121, -3600),
        ("moco", 0, 0, 3600.000001),
    ]
    rows = [
        {
            "incident_key": f"{agency}-{n}",
            "jurisdiction": agency,
            "occurred_at": ago(n, minutes=10 * n, seconds=dt),
        }
        | {"latitude": 38.5 + 0.0101 * n + dy, "longitude": -77.0 - 0.0003 * n + dx}
        for n in range(30)
        for agency, dy, dx, dt in offsets
    ]
    pairs = [
        (f"{left}-{n}", 1, f"{right}-{n}", 3600)
        for n in range(30)
        for left, right in permutations(["dc", "pgc"])
    ]
    assert collect_sorted(
        find_probable_duplicates(facts(spark, *rows)).drop("distance_km")
    ) == sorted(pairs)


def test_duplicate_detection_counts_repeated_rows_and_ignores_incomplete_rows(spark):
    dc = {"incident_key": "a", "latitude": 38.9, "longitude": -77.0}
    pgc = dc | {"incident_key": "b", "jurisdiction": "pgc"}
    incomplete = [
        pgc | {column: None}
        for column in ("jurisdiction", "offense_category", "occurred_at", "latitude")
    ]
    duplicates_df = find_probable_duplicates(
        facts(spark, dc, dc, dc | {"incident_key": None}, pgc, *incomplete)
    )

    assert collect_sorted(duplicates_df) == [
        *((key, 1, "b", 0, 0.0) for key in (None, "a", "a")),
        ("b", 3, "a", 0, 0.0),
    ]
    assert collect_sorted(find_probable_duplicates(facts(spark))) == []


def test_colocated_incidents_far_apart_in_time_are_pruned_before_search(spark):
    point = {"latitude": 38.9, "longitude": -77.0}
    rows = [
        point | {"jurisdiction": ["dc", "pgc"][days % 2], "occurred_at": ago(days)}
        for days in range(2000)
    ]
    incidents_df = facts(
        spark, *rows, point | {"jurisdiction": "pgc", "occurred_at": NOW}
    )

    with patch("blotter.linking.duplicates.search", wraps=search) as search_spy:
        assert values(find_probable_duplicates(incidents_df), "incident_key") == [
            "k0000",
            "k2000",
        ]
    _, sources_df, *_ = search_spy.call_args.args
    assert sources_df.count() < 50


def test_news_matches_on_location_offense_and_time(spark, as_if_large):
    robbery = {"offense_raw": "ROBBERY", "city": "ALDERBY", "occurred_at": ago(1)}
    incidents_df = facts(
        spark,
        robbery | {"incident_key": "meant", "block_address": "400 BLK N QUILLON RD"},
        robbery
        | {"incident_key": "other block", "block_address": "900 BLK N QUILLON RD"},
        robbery
        | {
            "incident_key": "other offense",
            "block_address": "400 BLK N QUILLON RD",
            "offense_raw": "ARSON",
        },
        robbery
        | {
            "incident_key": "no address",
            "area_name": "Thornmere District",
            "severity_weight": 7,
        },
        robbery | {"incident_key": "its twin", "area_name": "Thornmere District"},
        {"occurred_at": None, "offense_raw": None},
    )
    # Synthetic news items.
    items = [
        (
            "detailed",
            NOW,
            "Robbery in Alderby",
            "It happened on Monday in the 400 block of Quillon Road.",
        ),
        ("vague", NOW, "Thornmere robbery", None),
        ("too late", ago(-5), "Robbery on Quillon Road", ""),
        ("too early", ago(2), "Robbery on Quillon Road", ""),
        (
            "no crime",
            NOW,
            "Fair in Alderby",
            "It opens on Monday in the 400 block of Quillon Road.",
        ),
        ("blank", None, None, None),
    ]
    news_df = local_frame(
        spark,
        "item_id string, published_at timestamp_ntz, headline string, body string",
        items,
    )
    assert collect_sorted(match_news(news_df, incidents_df)) == [
        ("detailed", "meant", 100.0, 1),
        ("vague", "no address", 60.0, 2),
    ]


def test_full_street_names_hours_and_case_numbers_disambiguate_incidents(spark):
    oak_hill = {"block_address": "OAK HILL RD", "occurred_at": ago(9)}
    incidents_df = facts(
        spark,
        oak_hill | {"incident_key": "hill evening"},
        oak_hill | {"incident_key": "hill morning", "occurred_at": ago(9, hours=9)},
        oak_hill | {"incident_key": "leaf", "block_address": "OAK LEAF DR"},
        {"incident_key": "numbered", "case_number": "CR26-17", "occurred_at": ago(400)},
    )
    # Synthetic news items.
    bodies = {
        "hill evening": "A theft on <b>Oak Hill</b> Road at 6 p.m.",
        "hill morning": "THEFT AROUND 9 AM ON OAK HILL RD",
        "leaf": "A theft on Oak Leaf Drive",
        "numbered": "Callers should mention case #cr26 17.",
        "another street": "A theft on Oak Tree Road",
    }
    items = [(item_id, NOW, None, body) for item_id, body in bodies.items()]
    news_df = local_frame(
        spark,
        "item_id string, published_at timestamp_ntz, headline string, body string",
        items,
    )
    matches = collect_sorted(
        match_news(news_df, incidents_df, max_delay_days=9), "item_id", "incident_key"
    )
    assert matches == [
        (item_id, item_id) for item_id in bodies if item_id != "another street"
    ]


def test_news_matching_avoids_row_explosion_on_skewed_location(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    blocks = range(400)
    incidents_df = facts(
        spark, *({"block_address": f"{block} BLK QUILLON RD"} for block in blocks)
    )
    # Synthetic news items.
    items = [
        (block, NOW, "Theft", f"At 10 am in the {block} block of Quillon Road")
        for block in blocks
    ]
    news_df = local_frame(
        spark,
        "item_id bigint, published_at timestamp_ntz, headline string, body string",
        items,
    )
    matches_df = match_news(news_df, incidents_df)

    assert max(collect_plan_metrics(matches_df, "numOutputRows")) <= 20 * len(blocks)
    assert collect_sorted(matches_df) == [
        (block, f"k{block:04d}", 100.0, 1) for block in blocks
    ]


def test_news_items_with_same_id_are_scored_independently(spark):
    incidents_df = facts(spark, {"block_address": "QUILLON RD", "city": "ALDERBY"})
    # Synthetic news items.
    items = [
        (1, NOW, None, "A theft on Quillon Road"),
        (1, NOW, None, "A theft in Alderby"),
    ]
    news_df = local_frame(
        spark,
        "item_id bigint, published_at timestamp_ntz, headline string, body string",
        items,
    )
    assert collect_sorted(match_news(news_df, incidents_df)) == [(1, "k0000", 60.0, 1)]
    assert (
        collect_sorted(match_news(news_df, facts(spark)))
        == collect_sorted(match_news(news_df.limit(0), incidents_df))
        == []
    )


def test_news_matches_cited_case_when_case_number_is_masked(spark, large_data_dir):
    snapshot, case_pattern = (
        Snapshot(spark, large_data_dir),
        r"(?i)case (#?[a-z]*[ -]?\d[\d -]*\d)",
    )
    news_df = (
        snapshot.news()
        .withColumn("case", case_key(regexp_extract("body", case_pattern, 1)))
        .filter("case <> ''")
    )
    cases_df = snapshot.facts().withColumn("case", case_key(col("case_number")))
    labeled_df = news_df.join(cases_df, "case")
    true_pairs = set(collect_sorted(labeled_df, "item_id", "incident_key"))
    eligible_ids = set(
        values(
            labeled_df.filter(
                datediff("published_at", "occurred_at").between(0, MAX_DELAY_DAYS)
            ),
            "item_id",
        )
    )

    masked_df = news_df.join(cases_df, "case", "left_semi").withColumn(
        "body", regexp_replace("body", case_pattern, "")
    )
    predicted_pairs = set(
        collect_sorted(
            match_news(masked_df, snapshot.facts()), "item_id", "incident_key"
        )
    )
    assert len(predicted_pairs & true_pairs) >= 0.85 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.85 * len(eligible_ids)
