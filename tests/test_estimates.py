"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from blotter.functions.duckdb_sql import HISTORICAL_INCIDENTS
from blotter.reports import queries
from blotter.reports.estimates import estimate_frequent_addresses
from tests.builders import facts, collect_sorted
from tests.comparison import run_sql


def get_exact_values(sql, data_dir):
    """Run a SQL query and return a dict of its last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value
        for *key, value in (row.values() for row in run_sql(sql, data_dir).to_pylist())
    }


def test_distinct_address_counts_are_within_error_bounds(spark, large_data_dir):
    exact_counts = get_exact_values(
        f"""SELECT jurisdiction, year(day), count(*), count(DISTINCT (jurisdiction, block_address))
            FROM {HISTORICAL_INCIDENTS} WHERE block_address <> '' GROUP BY CUBE (jurisdiction, year(day))""",
        large_data_dir,
    )
    estimates = {
        tuple(key): count
        for *key, count in queries.approx_distinct_addresses(
            spark, large_data_dir
        ).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact_counts.items()
    )


def test_report_lag_quantiles_are_within_error_bounds(spark, large_data_dir):
    lags_by_group = get_exact_values(
        f"""SELECT jurisdiction, offense_category, list_sort(list(date_sub('second', occurred_at, reported_at)))
            FROM {HISTORICAL_INCIDENTS} WHERE reported_at >= occurred_at GROUP BY jurisdiction, ROLLUP (offense_category)""",
        large_data_dir,
    )
    estimates = queries.approx_report_lag_quantiles(spark, large_data_dir).collect()
    assert len(estimates) == len(lags_by_group)
    for jurisdiction, category, count, *quantiles in estimates:
        lags = lags_by_group[jurisdiction, category]
        rank_tolerance = 0.005 * count + 1
        assert count == len(lags)
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(lags, lag) + rank_tolerance
            )


def test_frequent_address_counts_are_within_error_bounds(spark, large_data_dir):
    counts_sql = "SELECT jurisdiction, block_address, count(*) FROM fct_incidents WHERE block_address <> '' GROUP BY ALL"
    exact_counts = get_exact_values(counts_sql, large_data_dir)
    total = sum(exact_counts.values())
    rows = queries.approx_frequent_addresses(spark, large_data_dir).collect()
    estimates = {
        (row.jurisdiction, row.block_address): row.estimated_count for row in rows
    }

    assert {row.total_incidents for row in rows} == {total}
    assert {
        address for address, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(
        exact_counts[address] >= 0.001 * total >= abs(count - exact_counts[address])
        for address, count in estimates.items()
    )


def test_frequent_addresses_avoid_composite_key_collisions(spark):
    rows = [
        {"jurisdiction": "a:b", "block_address": "c"},
        {"jurisdiction": "a", "block_address": "b:c"},
        {},
    ]
    assert collect_sorted(estimate_frequent_addresses(facts(spark, *rows))) == [
        ("a", "b:c", 1, 2),
        ("a:b", "c", 1, 2),
    ]
    assert estimate_frequent_addresses(facts(spark, {})).isEmpty()
