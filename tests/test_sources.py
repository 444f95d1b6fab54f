"""Tests for extraction from recorded responses, the raw zone and watermarks."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from blotter.quality.raw import compacted
from blotter.sources import raw_zone
from blotter.sources.discovery import year_layers
from blotter.sources.failures import summarize_failed_requests, write_failure_log
from blotter.sources.feeds import DC, DC_PINNED_LAYERS, FAIRFAX, MOCO, PGC, PWC
from blotter.sources.ingest import IngestResult, ingest
from blotter.sources.pulls import audit_pulls
from blotter.sources.raw_zone import RawZone, get_landing_schema
from blotter.sources.responses import REQUEST_KEY_COLUMNS, ResponseBatch
from blotter.sources.watermarks import Watermarks, compute_next_watermarks
from tests.builders import (
    NOW,
    ago,
    features,
    epoch_millis,
    raw,
    responses,
    collect_sorted,
    values,
)

WATERMARK = ago(10)


@pytest.fixture
def zone(folder):
    return RawZone(folder / "raw")


@pytest.fixture
def watermarks(folder):
    return Watermarks(
        folder / "watermarks",
        {feed.name: WATERMARK for feed in (MOCO, DC, PGC, FAIRFAX, PWC)},
    )


def moco_page(*ids, start=NOW, **response):
    return {
        "source": "moco",
        "body": [{"incident_id": id_, "start_date": str(start)} for id_ in ids],
        **response,
    }


def test_ingest_lands_only_final_attempts_of_successful_runs(spark, zone, watermarks):
    responses_df = responses(
        spark,
        moco_page(body=None),
        moco_page("retried", start=ago(2)),
        moco_page("in the overlap", start=ago(10, hours=23), page_offset=10),
        moco_page("too old", start=ago(11), page_offset=20),
        moco_page("in a failed run", run_id=2),
        moco_page(run_id=2, page_offset=10, body={"error": True}),
    )
    for _ in range(2):
        assert ingest(
            ResponseBatch.of(responses_df), MOCO, zone, watermarks, NOW
        ) == IngestResult(landed_rows=2, failed_runs=1)
        assert values(zone.read(MOCO), "incident_id") == ["in the overlap", "retried"]
        assert watermarks.of(MOCO) == ago(2)


def test_unexpected_and_nested_fields_land_as_strings(spark, zone, watermarks):
    record = {
        "start_date": str(ago(10, hours=1)),
        "victims": 2.0,
        "geolocation": {"type": "Point"},
    }
    ingest(
        ResponseBatch.of(responses(spark, moco_page(body=[record]))),
        MOCO,
        zone,
        watermarks,
        NOW,
    )

    row = zone.read(MOCO, columns=get_landing_schema(MOCO)).first()
    assert (row.incident_id, row.victims) == (None, "2.0")
    assert json.loads(row.other_fields) == {"geolocation": '{"type":"Point"}'}
    assert watermarks.of(MOCO) == WATERMARK


def test_empty_batch_writes_nothing(spark, zone, watermarks, tmp_path):
    assert (
        ingest(
            ResponseBatch.of(responses(spark, moco_page())), MOCO, zone, watermarks, NOW
        )
        == IngestResult()
    )
    assert list(tmp_path.iterdir()) == []


def test_historical_dataset_is_skipped_once_watermark_passes_it(
    spark, zone, watermarks
):
    responses_df = responses(
        spark,
        {"source": "pgc", "body": [{"id": "1", "date": str(NOW)}]},
        {"source": "pgc", "endpoint": "historical", "body": None},
    )
    assert ingest(
        ResponseBatch.of(responses_df), PGC, zone, watermarks, NOW
    ) == IngestResult(landed_rows=1)


def test_ingest_skips_failed_services_and_drops_private_fields(spark, zone, watermarks):
    def build_responses(endpoint, fields, page):
        base_request = {"source": "fairfax", "endpoint": endpoint}
        return [
            base_request
            | {"kind": "layers", "body": {"layers": [{"id": 3}, {"id": 0}]}},
            base_request
            | {
                "kind": "fields",
                "layer_no": 3,
                "body": {"fields": [{"name": name} for name in fields]},
            },
            base_request | {"layer_no": 3, "body": page},
        ]

    # OfficerTag is a synthetic private field for this test.
    record = {
        "IncidentNumber": "1",
        "ReportDate": int(epoch_millis(NOW)),
        "Station": "unlisted",
        "OfficerTag": "private",
    }
    responses_df = responses(
        spark,
        *build_responses(
            "society",
            ["IncidentNumber", "ReportDate", "OfficerTag"],
            features(record, geometry={"x": -77.5}),
        ),
        *build_responses("person", ["DateReported"], {"error": {"code": 500}}),
        *build_responses("property", ["IncidentNumber"], features(record)),
    )
    assert ingest(
        ResponseBatch.of(responses_df), FAIRFAX, zone, watermarks, NOW
    ) == IngestResult(landed_rows=1, skipped_services=2)

    (row,) = spark.read.parquet((zone.folder / "fairfax").path).collect()
    assert (row.incidentnumber, row.station, row.latitude, row.longitude) == (
        "1",
        None,
        None,
        "-77.5",
    )
    assert "private" not in str(row)


def test_year_layers_use_listing_and_fall_back_to_pinned_layers(spark):
    names = {
        1: "crime incidents in 2025",
        2: "Crime Incidents - 2026",
        3: "Crime Incidents2026",
        4: "Last 30 Days",
    }
    listing = {"source": "dc", "kind": "layers"}
    responses_df = responses(
        spark,
        listing
        | {
            "body": {
                "layers": [{"id": layer, "name": name} for layer, name in names.items()]
            }
        },
        listing | {"run_id": 2, "body": {"error": {}}},
    )
    pinned_rows = [
        (2, year, layer, "pinned") for year, layer in DC_PINNED_LAYERS.items()
    ]
    assert collect_sorted(year_layers(responses_df)) == [
        (1, 2025, 1, "listing"),
        (1, 2026, 3, "listing"),
        *pinned_rows,
    ]


def test_pull_is_complete_only_if_contiguous_full_pages_end_with_partial_page(spark):
    pulls = [
        ("complete", {0: 2, 2: 2, 4: 1}),
        ("complete", {0: 2, 2: 0}),
        ("unfinished", {0: 2}),
        ("unfinished", {0: 2, 4: 1}),
        ("unfinished", {2: 1}),
        ("unfinished", {0: 1, 2: 1}),
        ("unfinished", {None: 1}),
        ("broken", {0: 2, 2: None}),
    ]
    pages = (
        moco_page(
            run_id=run_id,
            page_offset=offset,
            page_size=2,
            body=None if count is None else [{}] * count,
        )
        for run_id, (_, counts_by_offset) in enumerate(pulls)
        for offset, count in counts_by_offset.items()
    )
    actual = collect_sorted(audit_pulls(responses(spark, *pages)), "run_id", "status")
    assert actual == [(run_id, status) for run_id, (status, _) in enumerate(pulls)]


def test_uncommitted_landing_files_are_ignored(spark, zone):
    zone.land(MOCO, raw(spark, MOCO, {"incident_id": "complete"}), "first")
    orphan_dir = zone.folder / "moco" / "extract_date=2026-06-15" / "landing=stopped"
    raw(spark, MOCO, {"incident_id": "half written"}).drop(
        "extract_date"
    ).write.parquet(orphan_dir.path)
    assert values(zone.read(MOCO), "incident_id") == ["complete"]


def test_restored_batches_contain_only_their_own_columns(spark, zone):
    batches_df = raw(
        spark,
        PGC,
        {"id": "1", "extracted_at": ago(1, hours=1)},
        {"offense": ""},
        {"offense": ""},
    )
    zone.restore(PGC, batches_df)
    file_schemas = {
        tuple(spark.read.parquet(path).columns) for path in zone.read(PGC).inputFiles()
    }
    assert file_schemas == {("id", "extracted_at"), ("offense", "extracted_at")}
    assert collect_sorted(zone.read(PGC)) == collect_sorted(batches_df)


def test_watermarks_default_to_backfill_start_and_advance_monotonically(folder):
    assert Watermarks(folder).since(PWC) == datetime(2016, 6, 24)
    Watermarks(folder, {"pwc": NOW}).advance(PWC, ago(1))
    assert Watermarks(folder).of(PWC) == NOW


def test_trailing_json_members_invalidate_page(spark):
    # These bodies are deliberately corrupted for the test.
    responses_df = responses(
        spark,
        moco_page(body='[{"incident_id":"1"}],"x":1'),
        {
            "source": "dc",
            "body": '{"features":[{"attributes":{}}]},"exceededTransferLimit":true',
        },
    )
    assert (
        collect_sorted(audit_pulls(responses_df), "records", "status")
        == [(0, "broken")] * 2
    )


def test_nested_numbers_are_preserved_through_ingest_and_compaction(
    spark, zone, watermarks
):
    nested = '{"coordinates":[-77.10,39.123456789,39.5,"1.50"]}'
    record = f'{{"start_date":"{NOW}","latitude":39.10,"geolocation":{nested},"accuracy":1e3}}'
    ingest(
        ResponseBatch.of(responses(spark, moco_page(body=f"[{record},{record}]"))),
        MOCO,
        zone,
        watermarks,
        NOW,
    )

    (row,) = compacted(
        zone.read(MOCO, columns=get_landing_schema(MOCO)), MOCO
    ).collect()
    assert (row.latitude, json.loads(row.other_fields)) == (
        "39.10",
        {"geolocation": nested, "accuracy": "1e3"},
    )


def test_replay_after_watermark_rewind_lands_earlier_records(spark, zone, watermarks):
    pages = moco_page("typo", start=datetime(2216, 6, 1)), moco_page(
        "skipped", start=ago(40), page_offset=10
    )
    batch = ResponseBatch.of(responses(spark, *pages))
    ingest(batch, MOCO, zone, watermarks, NOW)
    assert (values(zone.read(MOCO), "incident_id"), watermarks.of(MOCO).year) == (
        ["typo"],
        2216,
    )

    watermarks.rewind(MOCO, ago(70))
    for _ in range(2):
        ingest(batch, MOCO, zone, watermarks, NOW)
        assert (values(zone.read(MOCO), "incident_id"), watermarks.of(MOCO)) == (
            ["skipped", "typo", "typo"],
            ago(40),
        )


def test_landing_ids_are_sequential_and_aborted_ids_are_never_read(spark, zone):
    zone.land(MOCO, raw(spark, MOCO, {"incident_id": "first"}), "first")
    with pytest.raises(AnalysisException):
        zone.land(MOCO, spark.range(1), "stopped")
    orphan_dir = zone.folder / "moco" / "extract_date=2026-06-15" / "landing=2"
    raw(spark, MOCO, {"incident_id": "half written"}).drop(
        "extract_date"
    ).write.parquet(orphan_dir.path)
    assert (zone.last_landing(MOCO), values(zone.read(MOCO), "incident_id")) == (
        1,
        ["first"],
    )

    zone.land(MOCO, raw(spark, MOCO, {"incident_id": "third"}), "third")
    assert (zone.last_landing(MOCO), values(zone.read(MOCO), "incident_id")) == (
        3,
        ["first", "third"],
    )
    assert values(zone.read(MOCO, after=1), "incident_id") == ["third"]


def test_restore_with_many_schemas_bounds_landing_count(spark, zone, monkeypatch):
    monkeypatch.setattr(raw_zone, "MAX_LAYOUTS", 1)
    batches_df = raw(
        spark,
        PGC,
        *(
            {name: "x", "extracted_at": ago(hours=n)}
            for n, name in enumerate(PGC.columns)
        ),
    )
    zone.restore(PGC, batches_df)
    assert (zone.last_landing(PGC), collect_sorted(zone.read(PGC))) == (
        2,
        collect_sorted(batches_df),
    )


def test_overlap_window_excludes_start_and_includes_watermark(spark, watermarks):
    cursors = [
        ago(11),
        ago(11, seconds=-1),
        WATERMARK,
        WATERMARK,
        NOW,
        "unreadable",
        None,
    ]
    raw_tables = {
        MOCO: raw(
            spark, MOCO, *({"start_date": cursor and str(cursor)} for cursor in cursors)
        ),
        PGC: raw(spark, PGC, {"date": str(ago(seconds=-1))}),
        PWC: raw(spark, PWC),
    }
    assert collect_sorted(compute_next_watermarks(raw_tables, watermarks, NOW)) == [
        ("moco", WATERMARK, 4, 3, NOW, ago(1), False),
        ("pgc", WATERMARK, 1, 0, ago(seconds=-1), ago(1, seconds=-1), True),
        ("pwc", WATERMARK, 0, 0, WATERMARK, ago(17), False),
    ]


def test_each_failed_attempt_is_logged_with_its_cause(spark, folder):
    # These bodies are deliberately corrupted for the test.
    bodies = {
        1: [
            None,
            "[] x",
            '{"error":{"code":5.0e2,"message":"busy"}}',
            '{"Error":1}',
            "null",
            "[]",
        ],
        2: [
            "[]",
            '{"error":{"code":1}}',
            '{"error":{"code":[429],"message":"[late]"}}',
            "",
        ],
        3: ['{"error":null}'],
        4: ["[]"],
    }
    responses_df = responses(
        spark,
        *(
            moco_page(run_id=run_id, body=body)
            for run_id in bodies
            for body in bodies[run_id]
        ),
    )
    log_df = write_failure_log(responses_df, folder / "log")

    assert values(log_df.filter("run_id = 2"), "attempt") == [2, 3, 4]
    assert collect_sorted(
        summarize_failed_requests(log_df).drop(*REQUEST_KEY_COLUMNS)
    ) == [
        (
            6,
            6,
            ["no_answer", "not_json", "service_error", "wrong_shape", "wrong_shape"],
            True,
            "5.0e2",
            "busy",
        ),
        (10, 4, ["service_error", "service_error", "not_json"], False, None, "[late]"),
        (11, 1, ["service_error"], False, None, None),
    ]
