"""Record linkage jobs that run on a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.linking.cases import group_linked_cases
from blotter.linking.duplicates import find_probable_duplicates
from blotter.linking.news import match_news
from blotter.snapshot import Snapshot
from blotter.sources.feeds import MOCO


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that another agency probably also recorded, each with its best match."""
    return find_probable_duplicates(Snapshot(spark, data_dir).facts())


def linked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group moco incidents by shared case numbers, including numbers superseded by corrections."""
    return group_linked_cases(Snapshot(spark, data_dir).raw(MOCO))


def match_news_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match local news items to incidents by quoted case number or by place, time and offense."""
    snapshot = Snapshot(spark, data_dir)
    return match_news(snapshot.news(), snapshot.facts())
