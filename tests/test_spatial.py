"""Tests for spatiotemporal searches against brute-force results, and for per-cell scoring and sampling."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from blotter.linking.duplicates import find_probable_duplicates
from blotter.operators import proximity, range_tree
from blotter.operators.frames import local_frame
from blotter.operators.joins import ROWS_PER_SALT
from blotter.spatial.clusters import find_density_clusters
from blotter.spatial.hotspots import compute_priority_scores, sample_points
from blotter.spatial.repeats import count_near_repeats
from tests.builders import NOW, ago, facts, collect_sorted

MALL = {"latitude": 38.9, "longitude": -77.0}
UNLOCATED = [
    {"latitude": 38.9},
    MALL | {"latitude": float("nan")},
    MALL | {"latitude": 389.0},
]


@pytest.fixture(scope="module")
def town():
    """Generate incidents with a third at one location and many timestamps tied or exactly on a window boundary."""
    rng = random.Random(7)
    locations = [
        {"latitude": rng.gauss(38.9, 0.007), "longitude": rng.gauss(-77, 0.009)}
        for _ in range(150)
    ]
    return [
        {
            "incident_key": f"town-{i:03d}",
            "jurisdiction": rng.choice(["dc", "moco", "pgc"]),
            "offense_category": rng.choice(["property", "violent"]),
            "occurred_at": ago(
                rng.choice([0, 1, 5, 14, 15, 30]),
                minutes=rng.choice([0, 30, 60, 61, 120, 1080]),
            ),
            **(MALL if i % 3 == 0 else rng.choice(locations)),
        }
        for i in range(360)
    ]


def distance_km(a, b):
    return math.hypot(
        86.6 * (a["longitude"] - b["longitude"]),
        111.2 * (a["latitude"] - b["latitude"]),
    )


def find_similar_nearby(incidents, target, radius_km):
    same_category = (
        other
        for other in incidents
        if other["offense_category"] == target["offense_category"]
    )
    return [other for other in same_category if distance_km(target, other) <= radius_km]


def test_near_repeats_match_brute_force(spark, town, as_if_large):
    expected = []
    for row in town:
        earlier = [
            other
            for other in find_similar_nearby(town, row, 0.25)
            if other["occurred_at"] < row["occurred_at"]
        ]
        priors = [
            other
            for other in earlier
            if row["occurred_at"] - other["occurred_at"] <= timedelta(days=14)
        ]
        latest = max((other["occurred_at"] for other in priors), default=None)
        expected.append(
            (
                row["incident_key"],
                len(priors),
                sum(distance_km(row, other) == 0 for other in priors),
                latest,
            )
        )
    assert (
        collect_sorted(
            count_near_repeats(
                facts(spark, *town, *UNLOCATED, MALL | {"occurred_at": None})
            )
        )
        == expected
    )


def test_probable_duplicates_match_brute_force(spark, town, as_if_large):
    expected = []
    for row in town:
        candidates = [
            (
                abs(row["occurred_at"] - other["occurred_at"]).total_seconds(),
                other["incident_key"],
                distance_km(row, other),
            )
            for other in find_similar_nearby(town, row, 0.15)
            if other["jurisdiction"] != row["jurisdiction"]
        ]
        if matches := [candidate for candidate in candidates if candidate[0] <= 3600]:
            gap_seconds, key, distance = min(matches)
            expected.append(
                (
                    row["incident_key"],
                    len(matches),
                    key,
                    gap_seconds,
                    pytest.approx(distance, abs=1e-9),
                )
            )
    assert (
        collect_sorted(find_probable_duplicates(facts(spark, *town, *UNLOCATED)))
        == expected
    )


def test_density_clusters_match_brute_force(spark, town, as_if_large):
    adjacency = {
        row["incident_key"]: [
            other["incident_key"] for other in town if distance_km(row, other) <= 0.25
        ]
        for row in town
    }
    clusters = {key: key for key, neighbors in adjacency.items() if len(neighbors) >= 5}

    def get_min_label(key):
        return min(
            (clusters[neighbor] for neighbor in adjacency[key] if neighbor in clusters),
            default=None,
        )

    while (merged := {key: get_min_label(key) for key in clusters}) != clusters:
        clusters = merged
    roles = {
        key: "core" if key in clusters else "border" if get_min_label(key) else "noise"
        for key in adjacency
    }
    assert set(roles.values()) == {"core", "border", "noise"}

    expected = [
        (key, len(neighbors), roles[key], get_min_label(key))
        for key, neighbors in adjacency.items()
    ]
    assert (
        collect_sorted(find_density_clusters(facts(spark, *town, *UNLOCATED)))
        == expected
    )


def test_priority_halves_weekly_and_increases_with_cell_density(spark):
    rows = [
        {},
        {"occurred_at": ago(7)},
        MALL,
        MALL,
        {"occurred_at": ago(30, seconds=1)},
        {"occurred_at": ago(-1)},
    ]
    assert collect_sorted(
        compute_priority_scores(facts(spark, *rows), NOW),
        "incident_key",
        "cell_incidents",
        "score",
    ) == [
        ("k0000", 0, 3.0),
        ("k0001", 0, 1.5),
        ("k0002", 1, pytest.approx(3.3)),
        ("k0003", 1, pytest.approx(3.3)),
    ]


def test_samples_are_uniform_deterministic_and_weighted_by_cell_count(spark):
    num_cells, per_cell = 200, 30
    rows = [
        MALL | {"latitude": cell / 10, "case_number": str(n)}
        for cell in range(num_cells)
        for n in range(per_cell)
    ]
    incidents_df = facts(spark, *rows, MALL, *UNLOCATED)
    sample = collect_sorted(sample_points(incidents_df))

    assert sample == collect_sorted(sample_points(incidents_df.repartition(3)))
    assert Counter((count, weight) for *_, count, weight in sample) == {
        (per_cell, 1.5): 20 * num_cells,
        (1, 1.0): 1,
    }
    counts_by_position = Counter(
        int(key[1:]) % per_cell
        for _, _, _, key, count, _ in sample
        if count == per_cell
    )
    standard_error = math.sqrt(num_cells * 2 / 9)
    assert all(
        abs(counts_by_position[i] - num_cells * 2 / 3) < 4 * standard_error
        for i in range(per_cell)
    )


def test_counts_are_exact_with_skewed_location_and_timestamp(spark, as_if_large):
    num_skewed = 3 * ROWS_PER_SALT
    before = MALL | {"incident_key": "before", "occurred_at": ago(2)}
    after = MALL | {
        "incident_key": "after",
        "jurisdiction": "pgc",
        "occurred_at": ago(1, minutes=-1),
    }
    incidents_df = facts(
        spark, *[MALL | {"occurred_at": ago(1)}] * num_skewed, before, after
    )

    priors = Counter(
        row.prior_count for row in count_near_repeats(incidents_df).collect()
    )
    assert priors == {0: 1, 1: num_skewed, num_skewed + 1: 1}
    matches = Counter(
        (row.match_count, row.best_match_key)
        for row in find_probable_duplicates(incidents_df).collect()
    )
    assert matches == {(1, "after"): num_skewed, (num_skewed, "k0000"): 1}


def test_proximity_search_is_exact_for_dense_points_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(proximity, "ROWS_PER_BLOCK", 900)
    monkeypatch.setattr(range_tree, "ROWS_PER_CHUNK", 1)
    rng = np.random.default_rng(3)
    lats = rng.normal(38.9, 0.002, 4000).round(4)
    lons = rng.normal(-77, 0.002, 4000)
    times = rng.integers(0, 90, 4000)
    rows = zip(range(4000), lats.tolist(), lons.tolist(), times.tolist(), strict=True)
    points_df = local_frame(
        spark, "id int, latitude double, longitude double, instant bigint", rows
    ).selectExpr(
        "*",
        "0 AS town",
        "struct(id) AS probe",
        "struct(instant, id) AS source",
        "2L AS count",
    )
    actual_df = (
        proximity.search(
            points_df.selectExpr("*", "instant - 30 AS start", "instant AS end"),
            points_df,
            ["town"],
            0.25,
        )
        .groupBy("probe.id")
        .agg(
            F.sum("count"),
            F.min("first")["id"],
            F.min(struct(-col("last.instant"), "last.id"))["id"],
        )
    )

    def compute_expected_row(i):
        is_near = np.hypot(86.6 * (lons - lons[i]), 111.2 * (lats - lats[i])) <= 0.25
        neighbors = np.flatnonzero(
            is_near & (times >= times[i] - 30) & (times <= times[i])
        )
        return (
            i,
            2 * len(neighbors),
            neighbors[times[neighbors].argmin()],
            neighbors[times[neighbors].argmax()],
        )

    assert collect_sorted(actual_df) == list(map(compute_expected_row, range(4000)))
