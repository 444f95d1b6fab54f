"""Streaming jobs update stored results for late-arriving data and are idempotent when Spark replays a batch."""

from datetime import timedelta
from pathlib import Path

import pytest

from blotter.sources.feeds import MOCO, PWC
from blotter.storage.files import unique_name
from blotter.streaming.alerts import AddressBursts, SpikeAlerts
from blotter.streaming.counts import CorrectedDailyCounts, SlidingHotspots
from blotter.streaming.ingest import DeduplicateRecords, LandPages, UpsertFacts
from blotter.streaming.job import STATE_SETTINGS
from tests.builders import (
    NOW,
    ago,
    facts,
    features,
    epoch_millis,
    raw,
    responses,
    collect_sorted,
    values,
)


@pytest.fixture
def deliver(folder):
    """Run a job on one batch. With `crash`, delete the last checkpoint commit and restart to force a replay."""

    def run_batch(job, stream_name, batch_df, crash=False):
        input_dir = folder / "inbox"
        batch_df.coalesce(1).write.parquet(
            (input_dir / stream_name / unique_name("delivery")).path
        )
        streams = job.file_streams(input_dir)
        job.start(streams).awaitTermination()
        if crash:
            commits_dir = Path(job.folder.path, "_progress", "commits")
            last_batch_id = max(commits_dir.glob("[0-9]*")).name
            for commit_file in [
                commits_dir / last_batch_id,
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ]:
                commit_file.unlink()
            job.start(streams).awaitTermination()
        return job.read()

    return run_batch


def test_ingests_pages_exactly_once_and_quarantines_malformed_pages(
    spark, folder, deliver
):
    # EditorTag is a synthetic field used only for this test.
    page = features(
        {"CaseNo": " 1", "EditorTag": "private"}, geometry={"x": 0, "y": "n/a"}
    )
    responses_df = responses(
        spark, {"source": "pwc", "body": page}, {"source": "moco", "body": None}
    )
    job = LandPages(folder / "job")
    landed_df = deliver(job, "responses", responses_df, crash=True)

    assert collect_sorted(landed_df) == [(1, 0, "pwc", NOW.date(), " 1", None, 0.0)]
    assert collect_sorted(job.broken_pages.read()) == [(2, "moco")]
    assert "private" not in str(
        spark.read.parquet((job.raw_zone.folder / "pwc").path).collect()
    )


def test_upsert_replaces_fact_only_with_higher_ranked_version(spark, folder, deliver):
    def make_offenses_df(**labels):
        return raw(
            spark,
            PWC,
            *(
                {"caseno": case_no, "ibrcode": label}
                for case_no, label in labels.items()
            ),
        )

    job = UpsertFacts(folder / "job")
    deliver(job, "pwc", make_offenses_df(a="MURDER", b="DUI"))
    stored_df = deliver(job, "pwc", make_offenses_df(a="DUI", b="ARSON"), crash=True)
    assert collect_sorted(stored_df, "incident_key", "offense_raw") == [
        ("pwc-a", "MURDER"),
        ("pwc-b", "ARSON"),
    ]
    assert job.facts.load_count() == 2


def test_correction_removes_incident_from_previous_group(spark, folder, deliver):
    def make_record(incident_id, days_ago, district=None):
        return {
            "incident_id": incident_id,
            "start_date": str(ago(days_ago)),
            "district": district,
        }

    job = CorrectedDailyCounts(folder / "job")
    initial_df = deliver(
        job,
        "moco",
        raw(
            spark,
            MOCO,
            make_record("1", 9, "EAST"),
            make_record("2", 5),
            {"incident_id": "3"},
        ),
    )
    assert collect_sorted(initial_df) == [
        (ago(9).date(), "EAST", 1),
        (ago(5).date(), None, 1),
    ]
    corrected_df = deliver(
        job,
        "moco",
        raw(spark, MOCO, make_record("1", 5), make_record("2", 7, "WEST")),
        crash=True,
    )
    assert collect_sorted(corrected_df) == [(ago(5).date(), None, 2)]


def test_drops_exact_duplicates_regardless_of_lateness(spark, folder, deliver):
    record = {"occurredon": epoch_millis(NOW)}
    job = DeduplicateRecords(folder / "job", PWC)
    reformatted = {"occurredon": f"{epoch_millis(NOW)}.0"}
    deliver(
        job, "pwc", raw(spark, PWC, record | {"extracted_at": ago(900)}, record, {})
    )
    deduplicated_df = deliver(
        job, "pwc", raw(spark, PWC, record, reformatted, {}), crash=True
    )
    assert values(deduplicated_df, "occurredon") == [
        None,
        record["occurredon"],
        reformatted["occurredon"],
    ]


def test_late_incident_updates_its_sliding_windows(spark, folder, deliver):
    job = SlidingHotspots(folder / "job")
    location = {"latitude": 38.9, "longitude": -77.0}
    assert deliver(job, "incidents", facts(spark, location, location, {})).isEmpty()
    windows_df = deliver(
        job, "incidents", facts(spark, location | {"occurred_at": ago(5)}), crash=True
    )
    assert collect_sorted(windows_df.drop("q", "r")) == [
        (NOW.date(), 3, 9),
        (ago(-1).date(), 3, 9),
    ]


def test_late_incidents_update_and_retract_alert(spark, folder, deliver):
    def make_incidents_df(*timestamps):
        return facts(spark, *({"occurred_at": timestamp} for timestamp in timestamps))

    job = SpikeAlerts(folder / "job")
    columns = ("incident_count", "baseline", "crossed_at")
    initial_df = deliver(
        job,
        "incidents",
        make_incidents_df(
            *[ago(56)] * 24, *(ago(seconds=age) for age in (1, 2, 3, 70, 70))
        ),
    )
    assert collect_sorted(initial_df, *columns) == [(5, 3.0, ago(seconds=1))]
    updated_df = deliver(job, "incidents", make_incidents_df(ago(hours=5)), crash=True)
    assert collect_sorted(updated_df, *columns) == [(6, 3.0, ago(seconds=2))]
    assert deliver(job, "incidents", make_incidents_df(*[ago(56)] * 9)).isEmpty()


def test_late_incident_merges_two_bursts(spark, folder, deliver):
    def make_same_address_df(*timestamps):
        return facts(
            spark,
            *(
                {"block_address": "1 MALL WAY", "occurred_at": timestamp}
                for timestamp in timestamps
            ),
        )

    job = AddressBursts(folder / "job")
    columns = ("first_at", "last_at", "incident_count")
    outside_gap = ago(9) - timedelta(hours=72, microseconds=1)
    initial_df = deliver(
        job,
        "incidents",
        make_same_address_df(outside_gap, ago(9), ago(8), ago(8), ago(2)),
    )
    assert collect_sorted(initial_df, *columns) == [(ago(9), ago(8), 3)]
    merged_df = deliver(job, "incidents", make_same_address_df(ago(5)), crash=True)
    assert collect_sorted(merged_df, *columns) == [(ago(9), ago(2), 5)]


def test_uses_rocksdb_state_store_without_leaking_session_config(spark, folder):
    job = DeduplicateRecords(folder / "job", PWC)
    input_dir = folder / "inbox"
    raw(spark, PWC, {}).write.parquet((input_dir / PWC.name).path)
    query = job.start(job.file_streams(input_dir))
    query.awaitTermination()

    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
