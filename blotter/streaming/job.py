"""Base class and helpers for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.schema import STORED_FACT_COLUMNS, to_ddl
from blotter.storage.files import Document, Folder
from blotter.storage.table import Table

Streams = Mapping[str, DataFrame]

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder and resumes from it on restart."""

    # Read schema of each input stream, as {stream name: {column name: type}}.
    inputs: Mapping[str, Mapping[str, str]]

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def writer(self, streams: Streams) -> DataStreamWriter:
        """Build the job's transformations and sink from its named input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def file_streams(
        self, input_dir: Folder, max_files_per_batch: int | None = None
    ) -> Streams:
        """Create a Parquet file stream for each input, reading recursively from ``<input_dir>/<stream name>``."""

        def read_stream(name: str) -> DataFrame:
            (input_dir / name).create()
            reader = input_dir.spark.readStream.schema(
                to_ddl(self.inputs[name])
            ).option("recursiveFileLookup", True)
            if max_files_per_batch:
                reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
            return reader.parquet((input_dir / name).path)

        return {name: read_stream(name) for name in self.inputs}

    def start(
        self, streams: Streams, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as "1 minute". By default, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.folder / "_progress"
        writer = (
            self.writer(streams)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
        )
        with _use_default_settings(self.folder.spark, STATE_SETTINGS):
            return writer.start()


def build_incident_inputs(*columns: str) -> dict[str, dict[str, str]]:
    """Build `inputs` for a job that reads `occurred_at` and `columns` from the "incidents" stream of fact rows."""
    return {
        "incidents": {
            name: STORED_FACT_COLUMNS[name] for name in ("occurred_at", *columns)
        }
    }


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table. Spark may replay the last batch after a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def build_batch_metadata(batch_id: int) -> Document:
    """Build the metadata to commit with a batch's rows, which `is_batch_committed` checks."""
    return {"batch_id": batch_id}


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the caller has not set. A streaming query keeps the settings it starts with."""
    with _start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
