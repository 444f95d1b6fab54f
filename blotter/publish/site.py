"""Atomic publishing of the datasets used by the web pages."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, zeroifnull

from blotter.operators.frames import union_all
from blotter.publish.datasets import Dataset, DatasetSource, site_datasets
from blotter.reports.brief import Brief
from blotter.reports.summary import compute_headline_counts
from blotter.session import run_concurrently
from blotter.spatial.grid import FLAT_GRID, Grid
from blotter.storage.files import Folder, unique_name
from blotter.storage.scratch import checkpoint

MANIFEST_FILE = "manifest.json"

# Reads the facts on or after a start date. The result may also include earlier rows.
Reader = Callable[[date], DataFrame]


@dataclass(frozen=True)
class Site:
    """An output folder. Each export is a new release folder, and ``manifest.json`` names the current one's files.

    A dataset that is always one small document is also served as ``<name>.json``, for pages that need nothing else.
    """

    folder: Folder

    def publish(
        self,
        facts: DataFrame,
        as_of: datetime,
        datasets: Sequence[Dataset],
        recent_reader: Reader | None = None,
    ) -> None:
        """Write the datasets from one snapshot of the facts, switching to the new release once all writes complete.

        `recent_reader` optionally provides cheaper reads of the same facts for datasets that cover only recent days.
        """
        release = unique_name(f"release-{as_of:%Y%m%dT%H%M%S}")
        counts_lock = threading.Lock()

        @cache
        def get_daily_counts() -> DataFrame:
            """Compute the counts once for all datasets. They scale with the number of dates, so one partition is enough."""
            return checkpoint(compute_headline_counts(facts, as_of)).coalesce(1)

        def read_facts_since(start_date: date | None) -> DataFrame:
            return recent_reader(start_date) if recent_reader and start_date else facts

        def build_daily_brief() -> Brief:
            """Build the brief from the daily counts if another dataset needs them; otherwise count only its own weeks."""
            with counts_lock:
                counts = (
                    get_daily_counts()
                    if any(
                        other.source is DatasetSource.DAILY_COUNTS for other in datasets
                    )
                    else None
                )
            brief = Brief.of(facts, as_of, counts=counts)
            return replace(brief, facts=read_facts_since(brief.day))

        def resolve_source(dataset: Dataset) -> DataFrame | Brief:
            if dataset.source is DatasetSource.DAILY_COUNTS:
                with counts_lock:
                    return get_daily_counts()
            return (
                build_daily_brief()
                if dataset.source is DatasetSource.BRIEF
                else read_facts_since(as_of - timedelta(days=dataset.days))
            )

        def write_dataset(dataset: Dataset) -> list[str]:
            file_names = dataset.write(
                resolve_source(dataset), as_of, self.folder / release / dataset.name
            )
            return [f"{release}/{dataset.name}/{name}" for name in file_names]

        files = run_concurrently(
            self.folder.spark,
            {dataset.name: partial(write_dataset, dataset) for dataset in datasets},
        )
        self.folder.write_json(
            MANIFEST_FILE,
            {"release": release, "as_of": as_of.isoformat(), "files": files},
            replace=True,
        )
        for dataset in datasets:
            if dataset.is_one_document:
                (file,) = files[dataset.name]
                self.folder.write_text(
                    f"{dataset.name}.json", self.folder.read_text(file), replace=True
                )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset from the current release as a DataFrame."""
        return dataset.read(self.current_release() / dataset.name)

    def measure(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Read the current release and return each dataset's row count, incident total and size in bytes."""
        release = self.current_release()
        return union_all(
            dataset.read(release / dataset.name).agg(
                lit(dataset.name).alias("dataset"),
                count("*").alias("row_count"),
                zeroifnull(expr(dataset.incident_total)).alias("incident_total"),
                lit((release / dataset.name).byte_count())
                .cast("bigint")
                .alias("byte_count"),
            )
            for dataset in datasets
        )

    def current_release(self) -> Folder:
        """Return the folder of the latest complete export."""
        return self.folder / self.folder.read_json(MANIFEST_FILE)["release"]


def export_site(
    facts: DataFrame,
    output_dir: str,
    as_of: datetime,
    grid: Grid = FLAT_GRID,
    recent_reader: Reader | None = None,
) -> Site:
    """Publish all site datasets from one snapshot of the fact table, superseding any previous export."""
    site = Site(Folder(facts.sparkSession, output_dir))
    site.publish(facts, as_of, site_datasets(grid), recent_reader)
    return site
