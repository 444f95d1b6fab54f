"""End-to-end pipeline runs on a snapshot. Each writes its state and output to new scratch folders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.calendar import timestamp_ntz_literal
from blotter.plans.drill import RecoveryDrill
from blotter.plans.refresh import get_last_run_report, refresh, update_warehouse
from blotter.schema import FACT_COLUMNS
from blotter.snapshot import SNAPSHOT_TIME, Snapshot
from blotter.sources.feeds import FEEDS, MOCO
from blotter.sources.watermarks import compute_next_watermarks, parse_watermarks
from blotter.storage.scratch import new_scratch_folder
from blotter.warehouse.fact_table import TRACKED_COLUMNS
from blotter.warehouse.store import InitialState, Warehouse


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily refresh (extract, land, load and publish) and return the per-feed run report."""
    state_folder = new_scratch_folder(spark, "warehouse")
    site_folder = new_scratch_folder(spark, "site")
    refresh(spark, data_dir, state_folder.path, site_folder.path, as_of)
    return get_last_run_report(Warehouse.open(spark, state_folder.path, data_dir))


def backfill_history(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill an empty warehouse from the feed responses and return its fact table."""
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"))
    update_warehouse(warehouse, Snapshot(spark, data_dir).responses(), as_of)
    return warehouse.facts.read().select(*FACT_COLUMNS)


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Interrupt and resume a moco refresh at each step, then return the moco facts with the saved watermark."""
    snapshot = Snapshot(spark, data_dir)
    initial_state = InitialState(
        watermarks=parse_watermarks(snapshot.watermarks()), facts=snapshot.facts()
    )
    warehouse = RecoveryDrill(
        new_scratch_folder(spark, "warehouse"),
        initial_state,
        snapshot.responses(),
        MOCO,
        as_of,
    ).run()
    facts = warehouse.facts.read().filter(col("jurisdiction") == MOCO.name)
    watermark = timestamp_ntz_literal(warehouse.watermarks.of(MOCO))
    return facts.select(
        "incident_key", *TRACKED_COLUMNS, watermark.alias("watermark_at")
    )
