"""Parquet tables with atomic replace and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, rank

from blotter.operators.frames import local_frame, union_all
from blotter.operators.joins import broadcast_with_stats, semi_join, anti_join
from blotter.storage.files import Document, Folder, Journal, unique_name

Audit = Callable[[DataFrame], None]

# An upsert triggers compaction when the table exceeds this many parts.
MAX_PARTS = 16

# Number of hash buckets used to sort the files of a keyed table.
KEY_BUCKETS = 1024


@dataclass(frozen=True)
class Table:
    """A merge-on-read table on plain Parquet, which does not support MERGE.

    The table consists of a base part plus the delta parts from later upserts, all listed in the latest journal
    entry. An upsert therefore writes only the changed rows. Each entry also stores `notes`, metadata that lets a
    job commit its progress atomically with its rows.

    `key` lists the columns that `upsert` matches on, using null-safe equality. Without a key, it only appends.
    Each file is sorted by key bucket, or by `sort_by` if there is no key, so small key lookups and filters on
    the sort columns skip most pages.
    """

    folder: Folder
    schema: str
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._journal.latest() is not None

    def notes(self) -> Document:
        """Return the metadata published with the current version."""
        return self._version()["notes"]

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the result."""
        return self._combined(self._version()["parts"])

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for distinct `keys`, using bucket pruning. Only large key sets need a shuffle."""
        parts = self._version()["parts"]
        if not parts:
            return self._scan(parts)
        lookup_keys, stats = broadcast_with_stats(
            keys.select(*self.key), buckets=collect_set(self._key_bucket())
        )
        return self._newest(parts, lookup_keys, stats["buckets"])

    def replace(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        notes: Document | None = None,
    ) -> None:
        """Replace the whole table with `rows`. Nothing is published if `audit` raises on the written rows."""
        self._journal.append(
            {"parts": [self._write(rows, audit)], "notes": notes or {}}
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        audit: Audit | None = None,
        notes: Document | None = None,
    ) -> None:
        """Insert `rows`, replacing all existing rows with a matching key."""
        parts = [*self._version()["parts"], self._write(rows, audit)]
        if len(parts) > MAX_PARTS:
            parts = self._compacted(parts)
        self._journal.append({"parts": parts, "notes": notes or {}})

    def compact(self) -> None:
        """Rewrite the table as a single part, so readers no longer have to merge deltas."""
        version = self._version()
        if len(version["parts"]) > 1:
            self.replace(self._combined(version["parts"]), notes=version["notes"])

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_versions")

    def _version(self) -> Document:
        return self._journal.latest() or {"parts": [], "notes": {}}

    def _key_bucket(self) -> Column:
        return pmod(
            F.hash(*(col(name).cast("string") for name in self.key)), lit(KEY_BUCKETS)
        )

    def _scan(
        self, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / part).path for part in parts]
        if not parts or buckets == []:
            return local_frame(spark, self.schema)
        if buckets is None or 2 * len(buckets) > KEY_BUCKETS:
            return spark.read.schema(self.schema).parquet(*paths)
        bucket_filter = f"key_bucket IN ({', '.join(map(str, buckets))})"
        return (
            spark.read.schema(f"{self.schema}, key_bucket int")
            .parquet(*paths)
            .filter(bucket_filter)
            .drop("key_bucket")
        )

    def _combined(self, parts: Sequence[str]) -> DataFrame:
        """Merge the first (base) part with its deltas. The base is not shuffled as long as the deltas are small."""
        if not self.key or len(parts) <= 1:
            return self._scan(parts)
        base, deltas = parts[:1], parts[1:]
        return anti_join(self._scan(base), self._scan(deltas), self.key).unionByName(
            self._newest(deltas)
        )

    def _newest(
        self,
        parts: Sequence[str],
        keys: DataFrame | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return each key's rows from the latest part that contains that key."""
        rows = union_all(
            self._scan([part], buckets).withColumn("part_no", lit(n))
            for n, part in enumerate(parts)
        )
        if keys is not None:
            rows = semi_join(rows, keys, self.key)
        if self.key and len(parts) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(desc("part_no"))
            rows = rows.withColumn("age", rank().over(newest_first)).filter("age = 1")
        return rows.drop("part_no", "age")

    def _write(self, rows: DataFrame, audit: Audit | None = None) -> str:
        part = unique_name("part")
        if self.key:
            rows = rows.withColumn(
                "key_bucket", self._key_bucket()
            ).sortWithinPartitions("key_bucket")
        elif self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows.write.parquet((self.folder / part).path)
        if audit:
            audit(self._scan([part]))
        return part

    def _compacted(self, parts: list[str]) -> list[str]:
        """Compact the deltas into one part, including the base once they reach a quarter of its size."""
        base_bytes, *delta_bytes = ((self.folder / part).byte_count() for part in parts)
        num_retained = 1 if 4 * sum(delta_bytes) < base_bytes else 0
        return [
            *parts[:num_retained],
            self._write(self._combined(parts[num_retained:])),
        ]
