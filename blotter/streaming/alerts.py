"""Streaming spike and burst alerts, updated when late incidents arrive."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    hour,
    isnull,
    lit,
    minute,
    to_date,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.arithmetic import floor_div
from blotter.functions.calendar import MICROSECOND, epoch_micros
from blotter.operators.joins import broadcast_if_small
from blotter.reports.signals import DEFAULT_RULE, SLICE_COLUMNS, SignalRule
from blotter.storage.files import Folder
from blotter.storage.scratch import checkpoint_measured
from blotter.storage.table import Table
from blotter.streaming.job import (
    StreamJob,
    Streams,
    build_batch_metadata,
    is_batch_committed,
    build_incident_inputs,
)

BURST_GAP = timedelta(hours=72)
MIN_BURST_SIZE = 3

_SLICE_DATE_KEY = [*SLICE_COLUMNS, "alert_date"]
_ADDRESS_KEY = ("block_address", "jurisdiction")


class SpikeAlerts(StreamJob):
    """Detects daily spikes per slice in the "incidents" stream and records when each reached its threshold.

    Alerts are recomputed from the daily counts after every micro-batch, so an alert is retracted if late incidents
    raise its baseline enough. Crossing times are computed only for new or changed alerts.
    """

    inputs = build_incident_inputs(*SLICE_COLUMNS)

    def __init__(self, folder: Folder, rule: SignalRule = DEFAULT_RULE) -> None:
        super().__init__(folder)
        base_schema = "jurisdiction string, offense_category string, alert_date date, incident_count bigint"
        self._rule = rule
        self._instants = Table(
            folder / "instants",
            f"{base_schema}, occurred_at timestamp_ntz",
            sort_by=["alert_date"],
        )
        self._days = Table(folder / "days", f"{base_schema}, baseline_total bigint")
        self._alerts = Table(
            folder / "alerts",
            f"{base_schema}, baseline_total bigint, crossed_at timestamp_ntz",
        )

    def writer(self, streams: Streams) -> DataStreamWriter:
        incidents = streams["incidents"].filter("occurred_at IS NOT NULL")
        return incidents.withColumn(
            "alert_date", to_date("occurred_at")
        ).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the three tables, skipping any that have already committed it."""
        metadata = build_batch_metadata(batch_id)
        count_expr = count("*").alias("incident_count")
        if not is_batch_committed(self._instants, batch_id):
            self._instants.upsert(
                batch_df.groupBy(*_SLICE_DATE_KEY, "occurred_at").agg(count_expr),
                notes=metadata,
            )
        if not is_batch_committed(self._days, batch_id):
            self._days.replace(self._days_after(batch_df), notes=metadata)
        if not is_batch_committed(self._alerts, batch_id):
            self._alerts.replace(self._current_alerts(), notes=metadata)

    def read(self) -> DataFrame:
        baseline = self._rule.baseline.alias("baseline")
        return self._alerts.read().select(
            *_SLICE_DATE_KEY, "incident_count", baseline, "crossed_at"
        )

    def _days_after(self, batch_df: DataFrame) -> DataFrame:
        """Return daily counts and baselines including the batch. The table grows with dates, not incident volume."""
        baseline_window = (
            Window.partitionBy(*SLICE_COLUMNS, dayofweek("alert_date"))
            .orderBy(unix_date("alert_date"))
            .rangeBetween(-self._rule.lookback_days, -1)
        )
        return (
            batch_df.select(*_SLICE_DATE_KEY, lit(1).alias("incident_count"))
            .unionByName(self._days.read().drop("baseline_total"))
            .groupBy(*_SLICE_DATE_KEY)
            .agg(F.sum("incident_count").alias("incident_count"))
            .withColumn(
                "baseline_total",
                zeroifnull(F.sum("incident_count").over(baseline_window)),
            )
        )

    def _current_alerts(self) -> DataFrame:
        spikes = self._days.read().filter(
            self._rule.direction(col("incident_count")) == "spike"
        )
        alerts, metrics = checkpoint_measured(
            spikes.join(self._alerts.read(), spikes.columns, "left"),
            first_changed=F.min(when(isnull("crossed_at"), col("alert_date"))),
        )
        if metrics["first_changed"] is None:
            return alerts
        changed = alerts.filter("crossed_at IS NULL").drop("crossed_at")
        crossings = self._crossings(changed, metrics["first_changed"])
        return alerts.filter("crossed_at IS NOT NULL").unionByName(
            changed.join(crossings, _SLICE_DATE_KEY)
        )

    def _crossings(self, alerts: DataFrame, start_date: date) -> DataFrame:
        """Find when each alert's count reached its threshold, first by minute and then by exact timestamp.

        All alerts must be on or after `start_date`, which lets the scan skip earlier history.
        """
        thresholds = broadcast_if_small(
            alerts.select(*_SLICE_DATE_KEY, self._rule.spike_count.alias("needed"))
        )
        minute_of_day = hour("occurred_at") * 60 + minute("occurred_at")
        recent_counts = self._instants.read().filter(col("alert_date") >= start_date)
        counts = recent_counts.join(thresholds, _SLICE_DATE_KEY).withColumn(
            "minute", minute_of_day
        )
        candidates = counts.drop("needed").join(
            _find_threshold_crossing(counts, "minute"), [*_SLICE_DATE_KEY, "minute"]
        )
        return _find_threshold_crossing(candidates, "occurred_at").select(
            *_SLICE_DATE_KEY, col("occurred_at").alias("crossed_at")
        )


class AddressBursts(StreamJob):
    """Sessionizes the "incidents" stream by address into runs with no gap longer than `max_gap`.

    Runs below the minimum burst size are also stored, because a late incident may merge them. Each micro-batch
    rewrites only the addresses it contains.
    """

    inputs = build_incident_inputs(*_ADDRESS_KEY, "severity_weight")

    def __init__(self, folder: Folder, max_gap: timedelta = BURST_GAP) -> None:
        super().__init__(folder)
        self._gap = max_gap
        schema = """jurisdiction string, block_address string, first_at timestamp_ntz, last_at timestamp_ntz,
                    incident_count bigint, max_severity tinyint"""
        self._runs = Table(folder / "runs", schema, _ADDRESS_KEY)

    def writer(self, streams: Streams) -> DataStreamWriter:
        valid_incidents = streams["incidents"].filter(
            "block_address <> '' AND occurred_at IS NOT NULL"
        )
        single_incident_runs = valid_incidents.selectExpr(
            *_ADDRESS_KEY,
            "occurred_at AS first_at",
            "occurred_at AS last_at",
            "1L AS incident_count",
            "severity_weight AS max_severity",
        )
        return single_incident_runs.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored runs for its addresses, unless it is already committed."""
        if not is_batch_committed(self._runs, batch_id):
            runs = batch_df.unionByName(
                self._runs.rows_for(batch_df.select(*_ADDRESS_KEY).distinct())
            )
            self._runs.upsert(
                self._joined_up(runs), notes=build_batch_metadata(batch_id)
            )

    def read(self) -> DataFrame:
        return self._runs.read().filter(f"incident_count >= {MIN_BURST_SIZE}")

    def _joined_up(self, runs: DataFrame) -> DataFrame:
        """Merge runs that overlap or are separated by at most the maximum gap.

        Runs that start in the same gap-sized time bucket always merge. Pre-aggregating them limits skew: even the
        busiest address passes only one row per bucket to the window functions.
        """
        first_at = col("first_at")
        window = Window.partitionBy(*_ADDRESS_KEY).orderBy("first_at")
        merge_cutoff = (
            F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self._gap
        )
        bucketed = _merge_runs(
            runs.withColumn(
                "slot", floor_div(epoch_micros(first_at), self._gap // MICROSECOND)
            ),
            "slot",
        )
        flagged = bucketed.withColumn("after_gap", first_at > merge_cutoff)
        return _merge_runs(
            flagged.withColumn("run_no", count_if("after_gap").over(window)), "run_no"
        )


def _find_threshold_crossing(counts: DataFrame, time_col: str) -> DataFrame:
    """Per slice and date, return the `time_col` where the running count reaches `needed`, and the remainder needed there."""
    prior_count = F.sum("incidents").over(
        Window.partitionBy(*_SLICE_DATE_KEY).orderBy(time_col)
    ) - col("incidents")
    return (
        counts.groupBy(*_SLICE_DATE_KEY, "needed", time_col)
        .agg(F.sum("incident_count").alias("incidents"))
        .withColumn("needed", col("needed") - prior_count)
        .filter("needed BETWEEN 1 AND incidents")
        .drop("incidents")
    )


def _merge_runs(runs: DataFrame, group_col: str) -> DataFrame:
    """Aggregate runs into one per address and `group_col` value."""
    return (
        runs.groupBy(*_ADDRESS_KEY, group_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("incident_count").alias("incident_count"),
            F.max("max_severity").alias("max_severity"),
        )
        .drop(group_col)
    )
