"""Shared pytest fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.operators.joins import BROADCAST_LIMIT_SETTING
from blotter.schema import OFFENSE_MAP_COLUMNS
from blotter.session import create_session
from blotter.sources.feeds import FEEDS
from blotter.storage.files import Folder
from tests.builders import table


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = create_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the snapshot used by most comparison tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to a snapshot with enough incidents to evaluate models and sketches."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a named query on a snapshot of the given tables. Raw tables and the offense map default to empty."""

    def run_query(query, *args, **tables):
        schemas = {"dim_offense_map": OFFENSE_MAP_COLUMNS} | {
            f"raw_{feed.name}": feed.raw_columns for feed in FEEDS
        }
        for name, df in (
            {name: table(spark, schemas[name], []) for name in schemas} | tables
        ).items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path), *args)

    return run_query


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
