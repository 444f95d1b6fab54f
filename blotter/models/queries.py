"""Queries that fit and apply the models on a snapshot's fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.models.daily_counts import forecast_slices
from blotter.models.labels import LabelClassifier, propose_categories
from blotter.models.profiles import build_cell_profiles, cluster_profiles
from blotter.models.weekly_cells import forecast_cells
from blotter.snapshot import Snapshot
from blotter.storage.scratch import new_scratch_folder


def learn_offense_category(
    spark: SparkSession, data_dir: str, agency: str = "pwc"
) -> DataFrame:
    """Propose categories for one agency's labels using a model trained on the other agencies and saved to scratch."""
    classifier = LabelClassifier(new_scratch_folder(spark, "label-model"))
    return propose_categories(Snapshot(spark, data_dir).facts(), agency, classifier)


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 30)
) -> DataFrame:
    """Forecast two weeks of daily counts per jurisdiction and category, with a same-weekday baseline."""
    return forecast_slices(Snapshot(spark, data_dir).facts(), cutoff)


def predict_next_week_hotspots(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 6, 6)
) -> DataFrame:
    """Predict each hexagonal cell's count for the next week, with last week's count as a naive baseline."""
    return forecast_cells(Snapshot(spark, data_dir).facts(), cutoff)


def cluster_cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hexagonal cells into four clusters by offense mix, to compare similar locations across jurisdictions."""
    return cluster_profiles(build_cell_profiles(Snapshot(spark, data_dir).facts()))
