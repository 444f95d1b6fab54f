"""Fault injection drill that verifies, on real data and storage, that a refresh recovers from crashes."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from blotter.plans.refresh import update_warehouse
from blotter.sources.feeds import Feed
from blotter.storage.files import Document, Folder
from blotter.warehouse.store import InitialState, Warehouse

log = logging.getLogger(__name__)

# Points at which a crash is injected, keyed by the state subfolder the refresh is about to commit to.
CRASH_POINTS = {
    "watermarks": "after landing, before saving the watermark",
    "offense_map": "after saving the watermark, before loading",
    "facts": "while writing the facts, whose files are left behind unpublished",
}


class SimulatedCrash(BaseException):
    """Simulated process termination. Extends `BaseException` so that job error handlers do not catch it."""


@dataclass(frozen=True)
class FaultInjectingFolder(Folder):
    """A folder that raises `SimulatedCrash` on the first commit under the `stop_at` path."""

    stop_at: str

    def write_json(
        self, name: str, document: Document, *, replace: bool = False
    ) -> None:
        if self.path.startswith(self.stop_at):
            raise SimulatedCrash(self.path)
        super().write_json(name, document, replace=replace)


@dataclass(frozen=True)
class RecoveryDrill:
    """Refresh one feed with injected crashes. Each attempt resumes solely from the warehouse files in `folder`."""

    folder: Folder
    start: InitialState
    responses: DataFrame
    feed: Feed
    as_of: datetime

    def run_until(self, crash_point: str) -> None:
        """Run the refresh and inject a crash at `crash_point`, one of `CRASH_POINTS`."""
        faulty_folder = FaultInjectingFolder(
            self.folder.spark, self.folder.path, (self.folder / crash_point).path
        )
        try:
            update_warehouse(
                Warehouse(faulty_folder, self.start),
                self.responses,
                self.as_of,
                [self.feed],
            )
        except SimulatedCrash:
            log.info("stopped %s", CRASH_POINTS[crash_point])

    def run(self) -> Warehouse:
        """Crash at each of the `CRASH_POINTS`, then complete the refresh. The result matches an uninterrupted run."""
        for crash_point in CRASH_POINTS:
            self.run_until(crash_point)
        warehouse = Warehouse(self.folder, self.start)
        update_warehouse(warehouse, self.responses, self.as_of, [self.feed])
        return warehouse
