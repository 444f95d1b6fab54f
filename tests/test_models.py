"""Tests that evaluate the models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from blotter.functions.duckdb_sql import HISTORICAL_INCIDENTS, INCIDENTS_WITH_CELLS
from blotter.models import queries
from blotter.models.daily_counts import forecast_slices
from blotter.models.labels import LabelClassifier, propose_categories
from blotter.models.profiles import cluster_profiles
from blotter.models.weekly_cells import forecast_cells
from blotter.operators.frames import local_frame
from blotter.snapshot import Snapshot
from tests.builders import NOW, ago, facts, collect_sorted, values
from tests.comparison import assert_same_rows, run_sql


def error(rows, prediction_col):
    return sum(abs(row[prediction_col] - row.actual_count) for row in rows)


def test_classifier_is_accurate_on_held_out_agency(spark, large_data_dir):
    labels = queries.learn_offense_category(spark, large_data_dir).collect()
    correct_count = sum(
        label.incident_count
        for label in labels
        if label.predicted_category == label.stored_category
    )
    assert correct_count >= 0.9 * sum(label.incident_count for label in labels)
    assert all(0 <= label.confidence <= 1 for label in labels)


def test_saved_model_classifies_new_labels_case_insensitively(spark, folder):
    assault = {"offense_raw": "Street Assault", "offense_category": "violent"}
    LabelClassifier(folder).fit(
        facts(spark, {}, {}, {}, assault, {"offense_raw": None}, {"offense_raw": "?"})
    )
    expected = {
        "ASSAULT AT HOME": "violent",
        "assault at home": "violent",
        "bike theft": "property",
        "!": "property",
    }
    predictions_df = LabelClassifier(folder).predict(
        local_frame(spark, "offense_raw string", zip(expected))
    )
    assert (
        dict(collect_sorted(predictions_df, "offense_raw", "predicted_category"))
        == expected
    )


def test_no_categories_are_proposed_without_training_data(spark, folder):
    assert propose_categories(facts(spark, {}), "dc", LabelClassifier(folder)).isEmpty()


def test_daily_forecasts_beat_same_weekday_baseline(spark, large_data_dir):
    forecast_df = queries.forecast_daily_counts(spark, large_data_dir)
    expected_sql = f"""
        SELECT jurisdiction, offense_category, DATE '2026-05-30' + ahead::INT AS forecast_date,
               count(*) FILTER (day = DATE '2026-05-30' + ahead::INT) AS actual_count,
               count(*) FILTER (age BETWEEN 0 AND 55 AND (age + ahead) % 7 = 0) / 8 AS baseline
        FROM (SELECT *, DATE '2026-05-30' - day AS age, unnest(range(1, 15)) AS ahead FROM {HISTORICAL_INCIDENTS})
        GROUP BY 1, 2, 3 HAVING max(age) >= 0"""
    assert_same_rows(
        forecast_df.drop("predicted_count").toArrow(),
        run_sql(expected_sql, large_data_dir),
    )
    rows = forecast_df.collect()
    assert error(rows, "predicted_count") <= error(rows, "baseline")


def test_cell_forecasts_beat_last_week_baseline(spark, large_data_dir):
    forecast_df = queries.predict_next_week_hotspots(spark, large_data_dir)
    expected_sql = f"""
        SELECT q, r, count(*) FILTER (day BETWEEN '2026-05-31' AND '2026-06-06') AS last_week_count,
               count(*) FILTER (day BETWEEN '2026-06-07' AND '2026-06-13') AS actual_count
        FROM (SELECT *, occurred_at::DATE AS day FROM {INCIDENTS_WITH_CELLS})
        GROUP BY q, r HAVING bool_or(day BETWEEN '2016-01-01' AND '2026-06-06')"""
    assert_same_rows(
        forecast_df.drop("predicted_count").toArrow(),
        run_sql(expected_sql, large_data_dir),
    )
    rows = forecast_df.collect()
    assert error(rows, "predicted_count") <= error(rows, "last_week_count")


@pytest.mark.parametrize("forecast", [forecast_slices, forecast_cells])
def test_forecasts_do_not_leak_data_after_cutoff(spark, data_dir, forecast):
    cutoff = date(2026, 5, 30)
    facts_df = Snapshot(spark, data_dir).facts()
    history_df = facts_df.filter(to_date("occurred_at") < cutoff + timedelta(days=1))
    with_future, without_future = (
        forecast(df, cutoff).drop("actual_count").toArrow()
        for df in (facts_df, history_df)
    )
    assert_same_rows(with_future, without_future)
    assert min(without_future["predicted_count"].to_pylist()) >= 0


@pytest.mark.parametrize("forecast", [forecast_slices, forecast_cells])
def test_history_older_than_one_year_affects_model_fit(spark, forecast):
    point = {"latitude": 38.9, "longitude": -77.0}
    base_rows = [
        point | {"occurred_at": ago(days)} for days in [*range(100), *range(7), 900]
    ]
    old_rows = [
        point | {"occurred_at": ago(7 * weeks)}
        for weeks in range(60, 70)
        for _ in range(80)
    ]
    forecasts = (
        forecast(facts(spark, *rows), NOW.date())
        for rows in (base_rows, base_rows + old_rows)
    )
    base_peak, peak_with_old_rows = (
        max(values(df, "predicted_count")) for df in forecasts
    )
    assert abs(peak_with_old_rows - base_peak) > 0.01 * base_peak


def test_profile_clusters_are_compact_and_converged(spark, large_data_dir):
    cells = queries.cluster_cell_profiles(spark, large_data_dir).collect()
    shares = np.array([cell.shares for cell in cells])
    clusters = np.array([cell.cluster_no for cell in cells])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.stack(
        [
            np.linalg.norm(shares - shares[clusters == i].mean(0), axis=1)
            for i in range(4)
        ],
        1,
    )
    assigned_distances = distances[np.arange(len(cells)), clusters]
    assert [cell.distance for cell in cells] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(1) == clusters) >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * ((shares - shares.mean(0)) ** 2).sum()


@pytest.mark.parametrize("different", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, different):
    profiles_df = local_frame(
        spark, "shares array<double>", zip(np.eye(7)[:different].tolist() * 2)
    )
    assert sorted(set(values(cluster_profiles(profiles_df), "cluster_no"))) == list(
        range(different)
    )
