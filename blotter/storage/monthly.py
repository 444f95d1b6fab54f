"""A Parquet table partitioned by month, with support for replacing individual partitions."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    struct,
    to_date,
    unix_date,
    year,
)

from blotter.functions.calendar import timestamp_ntz_literal
from blotter.operators.frames import input_bytes, local_frame
from blotter.storage.files import Document, Folder, Journal, unique_name

# Months are YYYYMM integers. Mistyped years are clamped to this range, and null timestamps map to the first month.
FIRST_MONTH, LAST_MONTH = 201512, 210001

# Writes with less input than this are partitioned by year to avoid small files.
MIN_BYTES_FOR_MONTHS = 256 << 20

# Maps each month in a table version to its partition folder.
PartitionLayout = dict[int, str]

_SET_ASIDE = "_set_aside.json"


def month_partition(time_col: Column | str) -> Column:
    """Return the month partition for a timestamp column."""
    return least(
        greatest(year(time_col) * 100 + F.month(time_col), lit(FIRST_MONTH)),
        lit(LAST_MONTH),
    )


def month_partitions_from(day: date) -> range:
    """Return the month partitions that can contain timestamps on or after `day`."""
    return range(min(day.year * 100 + day.month, LAST_MONTH), LAST_MONTH + 1)


def _epoch_day(time_col: Column | str) -> Column:
    return unix_date(to_date(time_col))


class MonthlyTable:
    """A table stored under ``<part>/period=<month>/`` and sorted by `time_col`.

    The latest journal entry maps each month to exactly one folder, so reads never need to merge updates. Writing
    and publishing are separate steps, so the rows can be audited in between (write-audit-publish).

    Spark does not push TIMESTAMP_NTZ filters down to Parquet, so the files also store a `day_number` column that
    lets queries for recent days skip earlier pages.
    """

    def __init__(self, folder: Folder, schema: str, time_col: str) -> None:
        self._folder = folder
        self._schema = schema
        self._time = time_col
        self._journal = Journal(folder / "_versions")

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._journal.latest() is not None

    def notes(self) -> Document:
        """Return the metadata published with the current version."""
        return (self._journal.latest() or {}).get("notes", {})

    def layout(self, months: Collection[int] | None = None) -> PartitionLayout:
        """Return the current layout, optionally limited to `months` and any months that share a folder with them."""
        full_layout = dict((self._journal.latest() or {"months": []})["months"])
        folders = {
            folder
            for month, folder in full_layout.items()
            if months is None or month in months
        }
        return {
            month: folder for month, folder in full_layout.items() if folder in folders
        }

    def read(
        self, months: Collection[int] | None = None, since: date | None = None
    ) -> DataFrame:
        """Read the current version, optionally pruned to the partitions for `months`; no other file is listed or opened."""
        return self.scan(self.layout(months), since)

    def scan(self, layout: PartitionLayout, since: date | None = None) -> DataFrame:
        """Read the rows of a published or unpublished layout. Later writes do not affect the result.

        With `since`, rows from earlier days and rows with a null timestamp may be skipped.
        """
        partitions = {
            name
            for month, name in layout.items()
            if since is None or month in month_partitions_from(since)
        }
        spark = self._folder.spark
        paths = sorted((self._folder / name).path for name in partitions)
        if not paths:
            return local_frame(spark, self._schema)
        if since is None:
            return spark.read.schema(self._schema).parquet(*paths)
        rows = spark.read.schema(f"{self._schema}, day_number int").parquet(*paths)
        day = col("day_number")
        # Older files have no `day_number` column and are read in full.
        return rows.filter(
            day.isNull() | (day >= _epoch_day(timestamp_ntz_literal(since)))
        ).drop("day_number")

    def write(
        self, rows: DataFrame, size: int | None = None, /, **totals: Column
    ) -> tuple[PartitionLayout, Document]:
        """Write a new part and return its layout and the observed `totals`. Large months are split across files.

        `size` overrides the input size in bytes, for plans that scan some of their input more than once.
        """
        size = input_bytes(rows) if size is None else size
        part = unique_name("part")
        observation = Observation()
        month = month_partition(self._time)
        metric_exprs = (expr.alias(name) for name, expr in totals.items())
        (
            rows.withColumn(
                "period", month if size >= MIN_BYTES_FOR_MONTHS else floor(month / 100)
            )
            .hint("rebalance", "period")
            .observe(
                observation,
                collect_set(struct(month, "period")).alias("months"),
                *metric_exprs,
            )
            .sortWithinPartitions("period", self._time)
            .withColumn("day_number", _epoch_day(self._time))
            .write.parquet((self._folder / part).path, partitionBy="period")
        )
        metrics = observation.get
        return {
            month: f"{part}/period={period}" for month, period in metrics.pop("months")
        }, metrics

    def set_aside(
        self, staged_layout: PartitionLayout, notes: Document, origin: Document
    ) -> None:
        """Record a staged write and its `origin` in case the job stops before publishing. It is not visible to readers."""
        record = {
            "origin": origin,
            "months": sorted(staged_layout.items()),
            "bytes": self._bytes(staged_layout),
            "notes": notes,
        }
        self._folder.write_text(_SET_ASIDE, json.dumps(record), replace=True)

    def written_from(self, origin: Document) -> tuple[PartitionLayout, Document] | None:
        """Return the last staged write's layout and metadata, if it matches `origin` and all its files still exist."""
        if not self._folder.holds(_SET_ASIDE):
            return None
        record = self._folder.read_json(_SET_ASIDE)
        staged_layout = dict(record["months"])
        if record["origin"] != origin or record["bytes"] != self._bytes(staged_layout):
            return None
        return staged_layout, record["notes"]

    def publish(
        self,
        staged_layout: PartitionLayout,
        notes: Document,
        replaced: Collection[int] | None = None,
    ) -> None:
        """Commit `staged_layout`, replacing every partition containing a `replaced` month, or by default the whole table."""
        retained_layout = dict(self.layout().items() - self.layout(replaced).items())
        self._journal.append(
            {
                "months": sorted((retained_layout | staged_layout).items()),
                "notes": notes,
            }
        )

    def _bytes(self, layout: PartitionLayout) -> int:
        folders = (self._folder / name for name in set(layout.values()))
        return sum(folder.byte_count() for folder in folders if folder.exists())
