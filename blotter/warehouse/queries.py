"""Warehouse jobs that run against a snapshot. Any output is written to a new scratch folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.functions.calendar import date_ranges
from blotter.operators.frames import union_all
from blotter.schema import FACT_COLUMNS, STORED_FACT_COLUMNS, to_ddl
from blotter.snapshot import LOAD_DATES, SNAPSHOT_TIME, Snapshot
from blotter.sources.feeds import DC, FAIRFAX, MOCO, PGC, PWC, Feed
from blotter.storage.scratch import new_scratch_folder
from blotter.storage.table import Table
from blotter.taxonomy.classify import with_titles
from blotter.taxonomy.offense_map import seeded
from blotter.taxonomy.review import (
    classify_distinct_labels,
    filter_changed_incidents,
    reclassify,
    rank_unmapped_labels,
)
from blotter.taxonomy.rules import TAXONOMIES
from blotter.warehouse import rollups
from blotter.warehouse.constraints import check_constraints
from blotter.warehouse.fact_table import FactTable, load_action
from blotter.warehouse.mappings import MAPPINGS
from blotter.warehouse.normalize import normalize_feeds, build_facts
from blotter.warehouse.store import InitialState, Warehouse


def normalize_moco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build moco fact rows, keeping the version with the latest start time per incident."""
    return build_facts({MOCO: Snapshot(spark, data_dir).raw(MOCO)})


def normalize_pgc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pgc fact rows, handling the column names of every source schema version."""
    return build_facts({PGC: Snapshot(spark, data_dir).raw(PGC)})


def normalize_fairfax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fairfax fact rows, keeping the most severe of each incident's victim and offense rows."""
    return build_facts({FAIRFAX: Snapshot(spark, data_dir).raw(FAIRFAX)})


def normalize_pwc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pwc fact rows, deduplicating each case to its most severe offense row."""
    return build_facts({PWC: Snapshot(spark, data_dir).raw(PWC)})


def normalize_dc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dc fact rows classified by the offense map, keeping the latest report per incident."""
    snapshot = Snapshot(spark, data_dir)
    return build_facts({DC: snapshot.raw(DC)}, seeded(snapshot.offense_map()))


def seed_offense_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the built-in codes into the offense map, preserving local additions."""
    initial_state = InitialState(offense_map=Snapshot(spark, data_dir).offense_map())
    return Warehouse(
        new_scratch_folder(spark, "warehouse"), initial_state
    ).seed_offense_map()


def load_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert all raw tables into a copy of the stored facts, and return it with each row's `load_action`."""
    snapshot = Snapshot(spark, data_dir)
    initial_state = InitialState(
        snapshot.raw_tables(),
        offense_map=snapshot.offense_map(),
        facts=snapshot.facts(),
    )
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"), initial_state)
    warehouse.load(as_of)
    return warehouse.facts.read().select(
        *STORED_FACT_COLUMNS, load_action().alias("load_action")
    )


def rebuild_fact_table(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write a fact table from the raw tables alone, and return it."""
    snapshot = Snapshot(spark, data_dir)
    table = FactTable(new_scratch_folder(spark, "facts"))
    table.rebuild(
        normalize_feeds(snapshot.raw_tables(), seeded(snapshot.offense_map())), as_of
    )
    return table.read().select(*FACT_COLUMNS)


def merge_new_batches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    load_dates: Sequence[date] = LOAD_DATES,
) -> DataFrame:
    """Build and return a fact table using incremental loads, starting a new load at each of `load_dates`."""
    snapshot = Snapshot(spark, data_dir)
    raw_tables = snapshot.raw_tables()
    offense_map = seeded(snapshot.offense_map())
    table = FactTable(new_scratch_folder(spark, "facts"))
    for offset, load_filter in enumerate(
        date_ranges(col("extract_date"), load_dates).values()
    ):
        batches = {feed: raw.filter(load_filter) for feed, raw in raw_tables.items()}
        table.merge(normalize_feeds(batches, offense_map), as_of, {"replay": offset})
    return table.read().select(*FACT_COLUMNS, "first_load", "last_changed_load")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the fact view and its daily rollup, and return the rollup."""
    rollups.register_views(Snapshot(spark, data_dir).facts())
    return spark.table(rollups.DAILY_COUNTS_VIEW)


def daily_counts_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollup directly from the raw tables, to preview a load without writing anything."""
    snapshot = Snapshot(spark, data_dir)
    return rollups.daily_counts(
        build_facts(snapshot.raw_tables(), seeded(snapshot.offense_map()))
    )


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per jurisdiction and in total."""
    return rollups.count_facts_by_source(Snapshot(spark, data_dir).facts())


def check_fact_constraints(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the violations of every uniqueness, not-null and plausibility constraint."""
    snapshot = Snapshot(spark, data_dir)
    return check_constraints(snapshot.facts(), snapshot.offense_map(), as_of)


def classify_moco_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and severity of each moco label."""
    return _classify_feed_labels(Snapshot(spark, data_dir), MOCO)


def classify_pgc_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and severity of each pgc label, across all source schema versions."""
    return _classify_feed_labels(Snapshot(spark, data_dir), PGC)


def classify_fairfax_pwc_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and severity of each fairfax and pwc label, using their shared rules."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        _classify_feed_labels(snapshot, feed).select(
            lit(feed.name).alias("source"), "*"
        )
        for feed in (FAIRFAX, PWC)
    )


def offense_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable title of each stored agency label."""
    return with_titles(
        Snapshot(spark, data_dir).facts().select("offense_raw").distinct()
    )


def reclassify_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the stored facts with the current taxonomy, write them, and return the incidents that changed."""
    snapshot = Snapshot(spark, data_dir)
    reclassified = reclassify(snapshot.facts(), seeded(snapshot.offense_map()))
    output_table = Table(
        new_scratch_folder(spark, "facts"), to_ddl(STORED_FACT_COLUMNS)
    )
    output_table.replace(reclassified.select(*STORED_FACT_COLUMNS))
    return filter_changed_incidents(reclassified)


def unmapped_offense_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labels in the catch-all category by volume to show where the taxonomy needs rules."""
    return rank_unmapped_labels(Snapshot(spark, data_dir).facts())


def _classify_feed_labels(snapshot: Snapshot, feed: Feed) -> DataFrame:
    mapping = MAPPINGS[feed]
    labelled = snapshot.raw(feed).withColumn(
        "offense_raw", mapping.columns["offense_raw"]
    )
    return classify_distinct_labels(
        labelled, TAXONOMIES[feed.name], mapping.classified_on
    )
