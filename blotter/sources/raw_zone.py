"""Raw zone storage for all extracted records, with values preserved as their original strings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from blotter.operators.frames import local_frame
from blotter.operators.joins import broadcast_if_small
from blotter.schema import BATCH_COLUMNS, to_ddl
from blotter.sources.feeds import Feed
from blotter.storage.files import Document, Folder, Journal, unique_name

# `restore` runs one job per distinct column set up to this limit, plus one job for all remaining sets.
MAX_LAYOUTS = 8

# Lineage metadata for each extracted record, plus any unexpected fields as JSON.
PROVENANCE_COLUMNS = {
    "run_id": "bigint",
    "endpoint": "string",
    "response_id": "bigint",
    "position": "int",
    "other_fields": "string",
}


def get_landing_schema(feed: Feed) -> dict[str, str]:
    """Return the names and types of the feed's raw and provenance columns."""
    return {**feed.raw_columns, **PROVENANCE_COLUMNS}


@dataclass(frozen=True)
class RawZone:
    """Append-only Parquet storage under ``<source>/extract_date=<date>/landing=<number>/``.

    Each feed's landings are numbered from 1, so a single ID serves as an offset for incremental reads. The feed's
    journal logs each landing before and after the write. Uncommitted landings are abandoned and never read.
    """

    folder: Folder

    def land(
        self,
        feed: Feed,
        records: DataFrame,
        label: str,
        notes: Document | None = None,
        files_per_batch: bool = False,
    ) -> None:
        """Append records as one landing. Rebalancing splits large date partitions and coalesces small ones."""
        state = self._state(feed)
        landing_id = state["started"] + 1
        self._journal(feed).append(state | {"started": landing_id})
        landing_col = lit(str(landing_id))
        if files_per_batch:
            landing_col = concat_ws(
                ".",
                landing_col,
                regexp_replace(col("extracted_at").cast("string"), r"\D", ""),
            )
        (
            records.hint("rebalance", "extract_date")
            .withColumn("landing", landing_col)
            .write.parquet(
                (self.folder / feed.name).path,
                mode="append",
                partitionBy=["extract_date", "landing"],
            )
        )
        abandoned_ids = [*state["abandoned"], *range(state["finished"] + 1, landing_id)]
        self._journal(feed).append(
            {
                "started": landing_id,
                "finished": landing_id,
                "abandoned": abandoned_ids,
                "label": label,
                "notes": notes or {},
            }
        )

    def restore(self, feed: Feed, raw_df: DataFrame) -> None:
        """Restore historical batches from a flat table, writing each batch with only its populated columns.

        Batches whose column set is not among the `MAX_LAYOUTS` most frequent are written together with all columns.
        """
        populated_columns = concat_ws(
            " ", *(when(count(column) > 0, column) for column in feed.columns)
        )
        batches_df = broadcast_if_small(
            raw_df.groupBy("extracted_at").agg(populated_columns.alias("layout"))
        )
        with_layout_df = raw_df.join(batches_df, "extracted_at")
        layout = col("layout")
        layout_counts = (
            batches_df.groupBy(layout)
            .count()
            .orderBy(desc("count"), layout)
            .take(MAX_LAYOUTS + 1)
        )
        top_layouts = [row.layout for row in layout_counts[:MAX_LAYOUTS]]
        groups = [(layout == names, names.split()) for names in top_layouts]
        if len(layout_counts) > MAX_LAYOUTS:
            groups.append((~layout.isin(top_layouts), feed.columns))
        for condition, columns in groups:
            self.land(
                feed,
                with_layout_df.filter(condition).select(*columns, *BATCH_COLUMNS),
                "restore",
                files_per_batch=True,
            )

    def last_landing(self, feed: Feed) -> int:
        """Return the ID of the feed's latest committed landing, or 0 if there is none."""
        return self._state(feed)["finished"]

    def notes(self, feed: Feed, label: str) -> Document | None:
        """Return the latest committed landing's notes if its label matches, so a restarted job can detect its write."""
        state = self._state(feed)
        return state["notes"] if state.get("label") == label else None

    def record_failures(self, feed: Feed, failures: DataFrame, label: str) -> Folder:
        """Write the runs that failed ingestion under `_failures` and return the output folder."""
        folder = self.folder / "_failures" / feed.name / unique_name(label)
        failures.write.json(folder.path)
        return folder

    def read(
        self, feed: Feed, after: int = 0, columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read committed landings with an ID above `after`. Columns resolve by name; missing columns are null."""
        spark = self.folder.spark
        schema = to_ddl(columns or feed.raw_columns)
        state = self._state(feed)
        if state["finished"] <= after:
            return local_frame(spark, schema)
        landing_id = substring_index("landing", ".", 1).try_cast("int")
        return (
            spark.read.schema(f"{schema}, landing string")
            .parquet((self.folder / feed.name).path)
            .filter(
                landing_id.between(after + 1, state["finished"])
                & ~landing_id.isin(state["abandoned"])
            )
            .select(*(columns or feed.raw_columns))
        )

    def _state(self, feed: Feed) -> Document:
        return self._journal(feed).latest() or {
            "started": 0,
            "finished": 0,
            "abandoned": [],
        }

    def _journal(self, feed: Feed) -> Journal:
        return Journal(self.folder / feed.name / "_landings")
