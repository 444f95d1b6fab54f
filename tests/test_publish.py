"""Tests for the published site files, read the way a browser client reads them."""

import json
import math
from itertools import product
from operator import itemgetter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import desc, struct, to_json

from blotter.functions.labels import POPULATIONS
from blotter.operators.frames import local_frame
from blotter.plans.refresh import publish
from blotter.publish.datasets import Digest, Summary, site_datasets
from blotter.publish.email import Outbox
from blotter.publish.packing import pack, unpack
from blotter.publish.site import Site, export_site
from blotter.sources.feeds import PWC
from blotter.warehouse.store import InitialState, Warehouse
from tests.builders import NOW, ago, facts, raw, sum_stage_metric, collect_sorted


def read_published_datasets(site_path):
    """Return the parsed JSON documents for each dataset listed in the manifest."""
    files = json.loads((site_path / "manifest.json").read_text())["files"]
    return {
        name: [json.loads((site_path / path).read_text()) for path in paths]
        for name, paths in files.items()
    }


def to_shard_files(packed_df):
    """Serialize packed documents to one JSON `body` per `shard`."""
    return packed_df.select("shard", to_json(struct("columns", "rows")).alias("body"))


def test_export_site_writes_six_datasets(spark, tmp_path):
    address = 'CAFÉ "NOIR"\n<rear>'
    point = {"latitude": 38.9000004, "longitude": -77.0}
    geocoded_row = point | {
        "block_address": address,
        "occurred_at": ago(10, seconds=0.5),
    }
    export_site(
        facts(spark, geocoded_row, {}, {"occurred_at": ago(1000)}), str(tmp_path), NOW
    )
    site = read_published_datasets(tmp_path)

    incidents = [
        dict(zip(shard["columns"], row, strict=True))
        for shard in site["incidents"]
        for row in shard["rows"]
    ]
    assert list(
        map(
            itemgetter("occurred_at", "block_address", "latitude", "severity_weight"),
            incidents,
        )
    ) == [
        ("2026-06-16T10:00:00", None, None, 3),
        ("2026-06-06T17:59:59", address, 38.9, 3),
    ]
    (summary,), (trends,), (hexes,), (digest,) = (
        site[name] for name in ("summary", "trends", "hexes", "digest")
    )
    assert (summary["last_updated"], summary["records_by_jurisdiction"]) == (
        "2026-06-16T18:00:00Z",
        {"dc": 3},
    )
    assert summary["populations"] == trends["populations"] == POPULATIONS
    assert trends["rows"][0] == ["2023-09-20", "dc", "property", 1]
    assert site["heatmap"][0]["rows"] == [
        [2, 10, "dc", "property", 1],
        [6, 17, "dc", "property", 1],
    ]
    ((cell, boundary),) = hexes["boundaries"].items()
    assert (hexes["windows"], len(boundary)) == (
        {"7": [], "30": [[cell, 1, "property", 1.0]]},
        6,
    )
    assert (digest["notable"][0]["title"], digest["notable"][0]["occurred_at"]) == (
        "Theft",
        "2026-06-16T10:00:00",
    )
    assert digest["bullets"][0] == "Agencies recorded 1 incident on Tuesday, June 16."


def test_empty_fact_table_exports_six_valid_datasets(spark, tmp_path):
    site = export_site(facts(spark), str(tmp_path), NOW)
    assert [
        len(documents) for documents in read_published_datasets(tmp_path).values()
    ] == [1] * 6
    metrics = collect_sorted(
        site.measure(site_datasets()), "dataset", "row_count", "incident_total"
    )
    assert metrics == [
        (name, int(name in ("summary", "digest")), 0)
        for name in sorted(read_published_datasets(tmp_path))
    ]


def test_publish_replaces_previous_release_only_on_success(spark, folder, tmp_path):
    class FailingDataset(Summary):
        name = "failing"

        def documents(self, facts, as_of):
            raise OSError("no space left")

    site = Site(folder)
    site.publish(facts(spark, {}), NOW, [Summary()])
    with pytest.raises(OSError, match="no space"):
        site.publish(facts(spark, {}, {}), NOW, [Summary(), FailingDataset()])
    assert read_published_datasets(tmp_path)["summary"][0]["total_records"] == 1
    site.publish(facts(spark, {}, {}), NOW, [Summary()])
    assert read_published_datasets(tmp_path)["summary"][0]["total_records"] == 2
    assert (
        json.loads((tmp_path / "summary.json").read_text())
        == read_published_datasets(tmp_path)["summary"][0]
    )


def test_failed_manifest_write_leaves_previous_release_readable(
    spark, folder, monkeypatch
):
    site = Site(folder)
    site.publish(facts(spark, {}), NOW, [Summary()])
    monkeypatch.setattr(
        type(folder), "_rename_over", Mock(side_effect=OSError("stopped"))
    )
    with pytest.raises(OSError, match="stopped"):
        site.publish(facts(spark, {}, {}), NOW, [Summary()])
    assert collect_sorted(site.read(Summary()), "total_records") == [(1,)]


def test_large_table_packs_into_ordered_bounded_shards_and_round_trips(
    spark, as_if_large
):
    rows = [(i / 8, f'"{i}"' if i % 5 else None) for i in range(200)]
    packed_df = pack(
        local_frame(spark, "number double, text string", rows),
        [desc("number")],
        {},
        rows_per_file=16,
    )

    documents = [
        json.loads(body) for _, body in collect_sorted(to_shard_files(packed_df))
    ]
    assert max(len(document["rows"]) for document in documents) == 16
    assert [tuple(row) for document in documents for row in document["rows"]] == rows[
        ::-1
    ]
    unpacked_df = unpack(
        to_shard_files(packed_df), {"number": "double", "text": "string"}
    )
    assert collect_sorted(unpacked_df, "number", "text") == rows


def test_pack_preserves_strings_containing_json_syntax(spark):
    texts = [None, "", ",", '"', ',"":', '{"":1}', "}}", "\\", "two\nlines", "café"]
    rows = [[i, *values] for i, values in enumerate(product(texts, (None, 1.5), texts))]
    df = local_frame(spark, "place int, first string, number double, last string", rows)
    bodies = [
        body for _, body in collect_sorted(to_shard_files(pack(df, ["place"], {})))
    ]
    assert [row for body in bodies for row in json.loads(body)["rows"]] == rows


def test_pack_serializes_non_finite_numbers_as_strings(spark):
    df = local_frame(spark, "number double", [[math.nan], [-math.inf]])
    bodies = [
        body for _, body in collect_sorted(to_shard_files(pack(df, ["number"], {})))
    ]
    assert [row for body in bodies for row in json.loads(body)["rows"]] == [
        ["-Infinity"],
        ["NaN"],
    ]


def test_unpack_resolves_columns_from_each_file_header(spark):
    # The last three bodies are deliberately malformed.
    bodies = [
        '{"columns": ["weight", "key", "extra", "key"], "rows": [[7, "first", 0, "last"], [300], null]}',
        '{"rows": [[1.50]], "columns": ["key"]}',
        '{"columns": ["key"], "rows": [["cut off"',
        '{"rows": [["no header"]]}',
        None,
    ]
    files_df = local_frame(spark, "file int, body string", enumerate(bodies))
    unpacked_df = unpack(files_df, {"key": "string", "weight": "tinyint"})
    assert collect_sorted(unpacked_df) == [
        (0, 0, "last", 7),
        (0, 1, None, None),
        (0, 2, None, None),
        (1, 0, "1.50", None),
    ]


def test_unpack_isolates_invalid_values_and_preserves_number_literals(spark):
    body = (
        '{"columns": ["key", "weight"], "rows": [[2.0, {"a": 1, "a": 2}], ["b", 4], 5]}'
    )
    unpacked_df = unpack(
        local_frame(spark, "body string", [[body]]),
        {"key": "string", "weight": "tinyint"},
    )
    assert collect_sorted(unpacked_df) == [
        (0, "2.0", None),
        (1, "b", 4),
        (2, None, None),
    ]


def test_email_includes_site_link_and_unsubscribe_placeholder(spark, folder):
    outbox = Outbox(folder, "https://example.org/daily?a&b")
    outbox.queue(facts(spark, {}), NOW)
    body = outbox.read().first().body_html
    assert 'href="https://example.org/daily?a&amp;b"' in body
    assert 'href="{{ unsubscribe_url }}"' in body


def loaded(folder, incidents_df):
    """Return a warehouse with the given incidents persisted to its storage."""
    warehouse = Warehouse(
        folder / "state",
        InitialState({PWC: raw(folder.spark, PWC)}, facts=incidents_df),
    )
    warehouse.load(NOW)
    return warehouse


def test_publish_scans_historical_data_once(spark, folder):
    warehouse = loaded(
        folder,
        facts(
            spark,
            {},
            *[{"occurred_at": ago(400)}] * 500,
            *[{"occurred_at": ago(800)}] * 500,
        ),
    )
    assert (
        1000
        < sum_stage_metric(
            spark,
            "inputRecords",
            lambda: publish(warehouse, (folder / "site").path, NOW),
        )
        < 1100
    )


@pytest.mark.parametrize(
    "age",
    [0, 20, 400, -9000],
    ids=["current", "stale", "long silent", "only typo years"],
)
def test_digest_from_shared_counts_matches_digest_from_facts(spark, folder, age):
    timestamps = [
        ago(age + days, hours=hours)
        for days in (0, 0, 1, 7, 14, 56, 57)
        for hours in (18, 1, -1)
    ]
    incidents_df = facts(
        spark,
        *(
            {"occurred_at": ts, "offense_raw": None}
            for ts in [*timestamps, None, ago(-2)]
        ),
    )
    publish(loaded(folder, incidents_df), (folder / "shared").path, NOW)
    Site(folder / "alone").publish(incidents_df, NOW, [Digest()])

    digest = (folder / "shared").read_json("digest.json")
    assert digest == (folder / "alone").read_json("digest.json")
    expected = (str(ago(age).date()), 6, 6) if age >= 0 else (None, 0, 0)
    assert (digest["latest_day"], digest["total"], len(digest["notable"])) == expected
