"""Round-trip tests for WARC archives, read with this package and with plain gzip. All pages are synthetic."""

import gzip
import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, sha2

from blotter.llm import warc
from blotter.llm.warc_format import format_record
from blotter.operators.frames import local_frame
from tests.builders import NOW, collect_sorted, values
from tests.llm.corpus import generate_text, with_conflicting_columns

EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def pages(spark, *rows):
    return local_frame(spark, "page_id bigint, url string, html string", rows)


def round_trip(pages_df, tmp_path, **options):
    archives_df = warc.write_archives(pages_df, str(tmp_path / "crawl"), NOW, **options)
    seekable_df = warc.normalize_archives(archives_df, str(tmp_path / "with space"))
    return archives_df, seekable_df, warc.read_records(warc.read_index(seekable_df))


def test_round_trip_preserves_payloads_and_stores_duplicates_as_revisits(
    spark, tmp_path, as_if_large
):
    duplicate_html = "é" * 50
    small_html = "x" * 99
    large_html = generate_text(1, 600_000)
    rows = [
        (9, duplicate_html),
        (4, duplicate_html),
        (4, duplicate_html),
        (None, duplicate_html),
        (2, small_html),
        (1, small_html),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, large_html),
        (8, EMBEDDED_WARC_HEADER),
        *((100 + i, duplicate_html) for i in range(300)),
    ]
    urls = {9: None, 8: "https://example.org/é\r\nContent-Length: 0"}
    pages_df = pages(
        spark,
        *(
            (page_id, urls.get(page_id, "https://example.org/"), html)
            for page_id, html in rows
        ),
    )
    *_, records_df = round_trip(
        with_conflicting_columns(
            pages_df, "digest", "payload", "refers_to"
        ).repartition(3),
        tmp_path,
    )

    def build_expected_row(page_id, html):
        is_revisit = html == duplicate_html and page_id != 4
        digest = hashlib.sha256((html or "").encode()).hexdigest()
        return (
            page_id,
            digest,
            "revisit" if is_revisit else "response",
            4 if is_revisit else None,
        )

    resolved_df = warc.resolve_revisits(records_df, digest=sha2("payload", 256))
    actual = collect_sorted(
        resolved_df, "page_id", "digest", "record_type", "refers_to"
    )
    assert actual == sorted(
        (build_expected_row(*row) for row in rows), key=lambda row: row[0] or 0
    )
    assert values(resolved_df.filter("page_id IN (8, 9)"), "url") == [
        "about:blank",
        "https://example.org/%C3%A9%0D%0AContent-Length:%200",
    ]


def test_sidecar_index_locates_one_gzip_member_per_record(spark, tmp_path):
    pages_df = pages(
        spark,
        *(
            (page_id, f"https://example.org/{page_id}", generate_text(page_id, 200))
            for page_id in range(30)
        ),
    )
    archives_df, seekable_df, _ = round_trip(
        pages_df.coalesce(1), tmp_path, file_bytes=20_000
    )

    assert archives_df.count() > 1
    assert sum(values(seekable_df, "records")) == 30
    assert collect_sorted(
        warc.read_manifest(spark, str(tmp_path / "with space"))
    ) == collect_sorted(seekable_df)
    for uris in collect_sorted(seekable_df, "source", "path"):
        source_path, seekable_path = (uri.removeprefix("file:") for uri in uris)
        content = Path(seekable_path).read_bytes()
        index_entries = map(
            json.loads, Path(seekable_path + warc.INDEX_SUFFIX).read_text().splitlines()
        )
        members = [
            content[entry["offset"] :][: entry["length"]] for entry in index_entries
        ]
        assert b"".join(members) == content
        assert all(
            gzip.decompress(member).count(b"WARC-Record-ID") == 1 for member in members
        )
        assert gzip.decompress(content) == gzip.decompress(
            Path(source_path).read_bytes()
        )

    record_df = warc.read_records(
        warc.read_index(seekable_df).filter("url = 'https://example.org/17'")
    )
    assert collect_sorted(record_df, "page_id", col("payload").cast("string")) == [
        (17, generate_text(17, 200))
    ]


def test_recovers_records_preceding_archive_corruption(spark, tmp_path):
    first_record, second_record = (
        format_record({"WARC-Type": "resource"}, generate_text(seed, 9000).encode())
        for seed in range(2)
    )
    # All but the first two archives are deliberately corrupted.
    archives = {
        "0-whole": gzip.compress(first_record + second_record),
        "1-already-split": gzip.compress(first_record) + gzip.compress(second_record),
        "2-cut-off": gzip.compress(first_record + second_record)[:-100],
        "3-wrong-length": gzip.compress(first_record + second_record[:-10]),
        "4-no-record": gzip.compress(first_record + b"<html>"),
        "5-not-gzip": first_record,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    seekable_df = warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path / "seekable")
    )

    outcomes = [
        (record_count, error is None)
        for _, record_count, error in collect_sorted(
            seekable_df, "source", "records", "error"
        )
    ]
    assert outcomes == [
        (2, True),
        (2, True),
        (1, False),
        (1, False),
        (1, False),
        (0, False),
    ]
    assert warc.read_records(warc.read_index(seekable_df)).count() == 7


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_round_trip_handles_empty_and_all_null_input(spark, tmp_path, rows):
    *_, records_df = round_trip(pages(spark, *rows), tmp_path)
    resolved_df = warc.resolve_revisits(records_df, size=length("payload"))
    assert collect_sorted(resolved_df, "page_id", "size") == [(None, 0)] * len(rows)
