"""Write WARC archives, make them seekable and read them in parallel.

An archive gzipped as a single stream is not splittable: one task must read it from the start. `normalize_archives`
decompresses it once and rewrites each record as its own gzip member, with a sidecar index of offsets. This gives
every task random access to any record.

Tasks open files through `pyarrow.fs`, so a folder must be accessible to all executors and use a scheme that Arrow
supports, such as file, hdfs, s3 or gs. Each step saves and returns a manifest of the files it completed. Use the
manifest instead of listing the folder, which may contain orphan files from failed task attempts.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    equal_null,
    floor,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import warc_format
from blotter.llm.columns import sanitize_text
from blotter.llm.texts import chunks
from blotter.operators.frames import computed_once
from blotter.operators.joins import join_group_attributes
from blotter.storage.files import Folder, unique_name
from blotter.storage.scratch import checkpoint

INDEX_SUFFIX = ".index.jsonl"

# Approximate size, in compressed bytes, of the archive splits assigned to read tasks.
SPLIT_BYTES = 1 << 20

_MANIFEST_FOLDER = "manifests"
_MANIFEST_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_NORMALIZED_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("record_id", "record_type", "url", "page_id", "refers_to_record")
    }
    | {"payload": pa.binary()}
)
_READ_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "page-id",
    "warc-refers-to",
)
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to archives, each gzipped as a single stream.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` is a response,
    and the others are revisits that refer to it and have no payload. Files roll over after `file_bytes` of records.
    A null `html` becomes empty, a null `url` becomes about:blank, and a naive `fetched_at` is treated as UTC. Rows
    tied for the smallest `page_id` are all responses; a null `page_id` sorts last. Returns (`path`, `records`).
    """
    warc_date = f"{fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    uri = Folder(pages.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in chunks(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        records = (_serialize_page(row, warc_date) for row in rows)
        for first_record in records:
            path = _new_archive_path(uri)
            count = _write_stream(path, chain([first_record], records), file_bytes)
            yield pa.record_batch([[path], [count]], schema=_MANIFEST_SCHEMA)

    return _saved(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ),
        uri,
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifests of all completed `write_archives` or `normalize_archives` runs in a folder."""
    return spark.read.parquet(
        (Folder(spark, folder) / _MANIFEST_FOLDER).path, recursiveFileLookup=True
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest (`path`) of the .warc.gz files in a folder written by an external program."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )


def normalize_archives(manifest: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each archive into `folder` with one gzip member per record and a sidecar index.

    Records are preserved byte for byte. Returns one row per archive: `source`, the new `path`, `records` and `error`.
    For a corrupt archive, records before the corruption are kept and `error` holds the message; otherwise it is null.
    """
    uri = Folder(manifest.sparkSession, folder).uri()

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            path = _new_archive_path(uri)
            count, error = _normalize_file(source, path, level)
            yield pa.record_batch(
                [[source], [path], [count], [error]], schema=_NORMALIZED_MANIFEST_SCHEMA
            )

    return _saved(
        _repartition_by_file(manifest).mapInArrow(
            normalize_partition, from_arrow_schema(_NORMALIZED_MANIFEST_SCHEMA)
        ),
        uri,
    )


def read_index(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes of normalized archives.

    Returns one row per record: `path`, `offset`, `length`, `record_type`, `record_id` and `url`.
    """

    def read_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_input(path + INDEX_SUFFIX) as sidecar:
                entries = sidecar.read().decode().splitlines()
            if entries:
                yield pa.record_batch({"path": [path] * len(entries), "entry": entries})

    entries = _repartition_by_file(manifest).mapInArrow(
        read_sidecars, "path string, entry string"
    )
    return entries.select("path", inline(array(from_json("entry", _INDEX_SCHEMA))))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in an optionally filtered index by seeking to their gzip members.

    Returns `record_id`, `record_type`, `url`, `page_id`, `refers_to_record` and `payload` (empty for revisits).
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in zip(*batch.to_pydict().values(), strict=True)
        )
        for (path, _), split in groupby(entries, key=itemgetter(0, 1)):
            yield _read_members(
                path, [(offset, length) for _, _, offset, length in split]
            )

    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select(
            "path",
            floor(col("offset") / SPLIT_BYTES).alias("split"),
            "offset",
            "length",
        )
        .repartition(num_partitions, "path", "split")
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", col("page_id").try_cast("bigint"))
    )


def resolve_revisits(records: DataFrame, **metrics: Column) -> DataFrame:
    """Replace `payload` with `metrics` computed from it. Revisits inherit the metrics of the response they refer to.

    Also adds `refers_to`, that response's `page_id`. All are null for a revisit whose response is not in `records`.
    """
    with_metrics = checkpoint(
        records.withColumn("own", _named_struct(metrics)).drop("payload")
    )
    is_revisit = equal_null("record_type", lit("revisit"))
    revisits = with_metrics.where(is_revisit)
    originals = (
        with_metrics.where(~is_revisit)
        .selectExpr("record_id AS refers_to_record", "page_id AS refers_to", "own")
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = join_group_attributes(
        revisits.drop("own"), originals, ["refers_to_record"], spread_by=["record_id"]
    )
    all_records = with_metrics.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return all_records.select("*", "own.*").drop("own")


def _saved(manifest: DataFrame, folder: str) -> DataFrame:
    """Write a manifest and read it back so its tasks are not recomputed. Spark commits only one attempt per task."""
    target = (
        Folder(manifest.sparkSession, folder) / _MANIFEST_FOLDER / unique_name("run")
    )
    manifest.write.parquet(target.path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(target.path)


def _repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition to one task per row, since each row represents a whole file despite its small size."""
    return manifest.select("path").repartitionByRange(max(manifest.count(), 1), "path")


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's record id and, for revisits, the response's record id. Groups by digest, not by payload."""
    payloads = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary"),
    )
    with_digests = computed_once(
        payloads.toDF("page_id", "url", "payload"), {"digest": sha2("payload", 256)}
    )
    duplicate_digests = (
        with_digests.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1 AND first_page IS NOT NULL")
        .drop("copies")
    )
    is_revisit = col("first_page").isNotNull() & ~equal_null("page_id", "first_page")
    return (
        join_group_attributes(
            with_digests, duplicate_digests, ["digest"], spread_by=["page_id"]
        )
        .withColumns(
            {
                "record_id": _record_id("page_id"),
                "refers_to": when(is_revisit, _record_id("first_page")),
            }
        )
        .drop("first_page")
    )


def _record_id(page_id_column: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id_column, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_page(page: dict, warc_date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": warc_format.REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = warc_format.html_response_head(len(page["payload"]))
    return warc_format.format_record(
        headers, http_head if is_revisit else http_head + page["payload"]
    )


def _write_stream(path: str, records: Iterator[bytes], file_bytes: int) -> int:
    """Write records as one gzip member until they are exhausted or `file_bytes` is reached; return the count."""
    compressor = warc_format.create_gzip_compressor(level=1)
    count = 0
    size = 0
    with _open_atomic_output(path) as output:
        while size < file_bytes and (record := next(records, None)):
            output.write(compressor.compress(record))
            count, size = count + 1, size + len(record)
        output.write(compressor.flush())
    return count


def _normalize_file(source: str, path: str, level: int) -> tuple[int, str | None]:
    count = offset = 0
    with _open_input(source) as archive, _open_atomic_output(
        path
    ) as output, _open_atomic_output(path + INDEX_SUFFIX) as sidecar:
        try:
            for headers, member in warc_format.split_into_members(archive, level):
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                output.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                count, offset = count + 1, offset + len(member)
        except warc_format.CORRUPTION_ERRORS as error:
            return count, str(error)
    return count, None


def _read_members(path: str, members: list[tuple[int, int]]) -> pa.RecordBatch:
    """Fetch and parse nearby gzip members, given as ascending (offset, length) pairs, with a single range read."""
    base_offset = members[0][0]
    with _open_input(path) as archive:
        buffer = archive.read_at(sum(members[-1]) - base_offset, base_offset)
    records = [
        warc_format.parse_member(
            buffer[offset - base_offset : offset - base_offset + size]
        )
        for offset, size in members
    ]
    columns = [[headers.get(name) for headers, _ in records] for name in _READ_HEADERS]
    return pa.record_batch(
        [*columns, [payload for _, payload in records]], schema=_RECORD_SCHEMA
    )


def _new_archive_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path)


def _open_input(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `path` on success."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(posixpath.dirname(fs_path))
    with fs.open_output_stream(f"{fs_path}.open", buffer_size=1 << 20) as output:
        yield output
    fs.move(f"{fs_path}.open", fs_path)
