"""Tests for live API ingestion, using a fake HTTP transport."""

import json
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from blotter.plans.refresh import refresh_live
from blotter.sources import fetching
from blotter.sources.feeds import FEEDS, PWC
from blotter.sources.fetching import Client
from blotter.sources.live import pull, replay_pulls
from blotter.sources.pulls import audit_pulls
from blotter.sources.watermarks import Watermarks
from blotter.storage.files import Folder
from blotter.warehouse.store import Warehouse
from tests.builders import NOW, ago, epoch_millis, responses, collect_sorted

# Dummy credential for tests.
TOKEN = "made-up-token"

PWC_REPORTS = [
    {"CaseNo": str(i), "OccurredOn": epoch_millis(NOW)}
    for i in range(2 * PWC.page_size + 5)
]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def services(url, parameters, headers):
    """Fake the source APIs. Only pwc returns reports, moco always fails, and every page echoes its request."""
    request_echo = {"parameters": parameters, "has_token": "X-App-Token" in headers}
    if "montgomery" in url:
        raise ConnectionResetError(url)
    if url.endswith(".json"):
        return json.dumps([request_echo] if parameters["$offset"] == "0" else [])
    if url.endswith("FeatureServer"):
        return json.dumps(
            {
                "layers": [
                    {"id": year - 2000, "name": f"Crime Incidents {year}"}
                    for year in (2025, 2026)
                ]
            }
        )
    if not url.endswith("query"):
        return json.dumps(
            {
                "fields": [
                    {"name": name}
                    for name in ("IncidentNumber", "ReportDate", "OfficerTag")
                ]
            }
        )
    offset = int(parameters["resultOffset"])
    reports = (
        PWC_REPORTS[offset : offset + int(parameters["resultRecordCount"])]
        if "Public_Crime" in url
        else []
    )
    return json.dumps(
        {"features": [{"attributes": report} for report in reports], **request_echo}
    )


@pytest.fixture(scope="module")
def client():
    return Client(services, TOKEN, first_pause_seconds=0, lanes=2)


@pytest.fixture(scope="module")
def pulled(spark, client, tmp_path_factory):
    watermarks = Watermarks(
        Folder(spark, str(tmp_path_factory.mktemp("marks"))),
        {feed.name: ago(1) for feed in FEEDS},
    )
    return pull(spark, watermarks, NOW, client)


def test_pull_paginates_until_partial_page_and_attempts_failed_requests_four_times(
    pulled,
):
    assert collect_sorted(
        audit_pulls(pulled),
        "source",
        "endpoint",
        "layer_no",
        "pages",
        "records",
        "status",
    ) == [
        ("dc", "incidents", 26, 1, 0, "complete"),
        *(
            ("fairfax", endpoint, 25, 1, 0, "complete")
            for endpoint in ("person", "property", "society")
        ),
        ("moco", "current", None, 2, 0, "broken"),
        ("pgc", "current", None, 1, 1, "complete"),
        ("pwc", "reports", 0, 3, len(PWC_REPORTS), "complete"),
    ]
    attempts = pulled.collect()
    assert set(
        Counter(row.page_offset for row in attempts if row.source == "moco").values()
    ) == {4}
    assert len({row.response_id for row in attempts}) == len(attempts)
    assert TOKEN not in str(attempts)
    assert {row.failure.partition(":")[0] for row in attempts if row.failure} == {
        "ConnectionResetError"
    }


def test_requests_include_time_filter_and_field_list(pulled):
    pages = {
        row.source: json.loads(row.body)
        for row in pulled.filter("page_offset = 0").collect()
        if row.body
    }
    pgc = pages["pgc"][0]
    pwc = pages["pwc"]
    fairfax = pages["fairfax"]
    assert pgc["parameters"]["$where"] == "date > '2026-06-14T18:00:00'"
    assert pwc["parameters"]["where"] == "OccurredOn > TIMESTAMP '2026-06-08 18:00:00'"
    assert (
        fairfax["parameters"]["where"] == "ReportDate > TIMESTAMP '2026-06-14 18:00:00'"
    )
    assert fairfax["parameters"]["outFields"] == "IncidentNumber,ReportDate"
    assert pwc["parameters"]["orderByFields"] == "OccurredOn ASC, OBJECTID ASC"
    assert (pgc["has_token"], pwc["has_token"]) == (True, False)


def test_retries_with_exponential_backoff_until_response_is_valid(monkeypatch):
    delays = []
    bodies = iter(["<html>", '{"error": {"code": 503}}', "", '{"layers": []}'])
    monkeypatch.setattr(fetching.time, "sleep", delays.append)
    request = {"kind": "layers", "url": "", "parameters": [], "is_socrata": False}
    (attempts,) = Client(lambda *_: next(bodies)).fetch(
        iter([pa.RecordBatch.from_pylist([request])])
    )
    assert (attempts.num_rows, delays) == (4, [2, 4, 8])


def test_live_refresh_loads_available_feeds_when_one_fails(folder, client):
    warehouse = Warehouse(folder / "state")
    assert refresh_live(warehouse, client, (folder / "site").path, NOW) == 1
    assert warehouse.facts.read().count() == len(PWC_REPORTS)
    assert warehouse.watermarks.of(PWC) == NOW


def test_pull_fetches_all_records_when_server_caps_page_size(spark, folder):
    def serve_capped_page(url, parameters, headers):
        if "Public_Crime" not in url:
            return "[]" if url.endswith(".json") else "{}"
        start = int(parameters["resultOffset"])
        end = start + min(int(parameters["resultRecordCount"]), 750)
        page = [{"attributes": report} for report in PWC_REPORTS[start:end]]
        return json.dumps(
            {"features": page, "exceededTransferLimit": end < len(PWC_REPORTS)}
        )

    pages_df = pull(
        spark, Watermarks(folder), NOW, Client(serve_capped_page, lanes=2)
    ).filter("source = 'pwc'")
    bodies = [
        json.loads(body) for _, body in collect_sorted(pages_df, "page_offset", "body")
    ]
    assert [
        feature["attributes"] for body in bodies for feature in body["features"]
    ] == PWC_REPORTS
    assert collect_sorted(audit_pulls(pages_df), "status") == [("complete",)]


@pytest.mark.parametrize(
    ("is_socrata", "body"),
    [(True, '{"message": "throttled"}'), (True, "[1]"), (False, "[]")],
)
def test_unexpected_response_schema_fails_after_four_attempts(is_socrata, body):
    paging = {
        "lane": 0,
        "page_size": 10,
        "offset_parameter": "offset",
        "size_parameter": "size",
    }
    request = {
        "kind": "page",
        "url": "",
        "parameters": [],
        "is_socrata": is_socrata,
        **paging,
    }
    (attempts,) = Client(lambda *_: body, first_pause_seconds=0).fetch(
        iter([pa.RecordBatch.from_pylist([request])])
    )
    assert ["the answer" in failure for failure in attempts["failure"].to_pylist()] == [
        True
    ] * 4


def test_replay_uses_only_responses_to_planned_requests(spark, folder):
    moco = {"source": "moco", "page_size": 2}
    recorded_df = responses(
        spark,
        *(
            moco | {"page_offset": offset, "body": [{}] * size}
            for offset, size in [(0, 2), (2, 1), (4, 2)]
        ),
        *(moco | {"run_id": 2, "body": body} for body in [None, None, None, None, []]),
        {"source": "pgc", "run_id": 3, "endpoint": "historical", "body": []},
    )
    pulls_df = replay_pulls(recorded_df, Watermarks(folder, {"pgc": NOW}), NOW)
    assert collect_sorted(
        pulls_df, "run_id", "endpoint", "attempts", "records", "status"
    ) == [
        (1, "current", 2, 3, "complete"),
        (2, "current", 4, 0, "broken"),
        (3, "current", 0, 0, "unanswered"),
    ]
