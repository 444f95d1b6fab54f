"""Writers and readers for the six JSON datasets served to the site."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    format_string,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from blotter.functions.arithmetic import round_half_up
from blotter.functions.calendar import iso_seconds
from blotter.functions.conditions import constant_map
from blotter.functions.labels import POPULATIONS
from blotter.publish.packing import (
    build_shard_documents,
    pack,
    collect_row_arrays,
    assign_shards,
)
from blotter.reports.brief import Brief
from blotter.reports.heatmap import count_by_weekday_hour
from blotter.reports.prose import with_bullets
from blotter.reports.summary import summarize_counts
from blotter.reports.windows import RECENT_DAYS, filter_recent
from blotter.schema import HISTORY_START
from blotter.spatial.grid import FLAT_GRID, Grid
from blotter.spatial.hotspots import HOTSPOT_WINDOWS, compute_hotspots
from blotter.storage.files import Folder

# Fact columns published for each incident.
INCIDENT_COLUMNS = {
    "incident_key": "string",
    "jurisdiction": "string",
    "offense_category": "string",
    "severity_weight": "tinyint",
    "offense_raw": "string",
    "occurred_at": "timestamp_ntz",
    "block_address": "string",
    "area_name": "string",
    "city": "string",
    "case_number": "string",
    "latitude": "double",
    "longitude": "double",
}

COORDINATE_PLACES = 6

_SLICE_COUNT_COLUMNS = {
    "jurisdiction": "string",
    "offense_category": "string",
    "incident_count": "bigint",
}


class DatasetSource(Enum):
    """A dataset's input: facts covering at least its last `days`, the daily `Brief`, or `compute_headline_counts`."""

    RECENT_FACTS = auto()
    BRIEF = auto()
    DAILY_COUNTS = auto()


class Dataset(ABC):
    """A JSON dataset partitioned by ``shard``, with one document per file. Only large datasets have multiple shards."""

    name: str

    # DDL schema of the document fields that `rows` requires.
    document_schema: str

    # SQL aggregate that computes the total incident count from the output of `rows`.
    incident_total: str

    # The input to `documents`, and whether it produces a single document regardless of input size.
    source = DatasetSource.RECENT_FACTS
    days = RECENT_DAYS
    is_one_document = False

    @abstractmethod
    def documents(self, source: DataFrame | Brief, as_of: datetime, /) -> DataFrame:
        """Build one row per output file, with its `shard` and a column for each document field."""

    @abstractmethod
    def rows(self, documents: DataFrame) -> DataFrame:
        """Extract table rows from parsed documents."""

    def write(
        self, source: DataFrame | Brief, as_of: datetime, folder: Folder
    ) -> list[str]:
        """Write the dataset to a new folder and return the sorted file paths, relative to that folder."""
        documents = self.documents(source, as_of).withColumn(
            "shard", format_string("%012d", "shard")
        )
        documents.write.partitionBy("shard").json(folder.path, ignoreNullFields=False)
        return sorted(
            path[path.rindex("shard=") :]
            for path in self.read_documents(folder).inputFiles()
        )

    def read(self, folder: Folder) -> DataFrame:
        """Read an exported dataset as a table."""
        return self.rows(self.read_documents(folder))

    def read_documents(self, folder: Folder) -> DataFrame:
        """Read an exported dataset's JSON documents, one row per file."""
        reader = folder.spark.read.schema(self.document_schema)
        return reader.json(folder.path, mode="FAILFAST", recursiveFileLookup=True)


class Summary(Dataset):
    """Headline metrics for the home page."""

    name = "summary"
    source = DatasetSource.DAILY_COUNTS
    is_one_document = True
    incident_total = "sum(total_records)"
    document_schema = """
        total_records bigint, sources_active array<string>, records_by_jurisdiction map<string, bigint>,
        data_start_date date, new_incidents_24h bigint, new_incidents_48h bigint, today_count bigint,
        last_7d_count bigint, prev_7d_count bigint, pct_change_7d double, direction string,
        top_category_7d string, pct_missing_coords double
    """

    def documents(self, daily_counts: DataFrame, as_of: datetime) -> DataFrame:
        summary = summarize_counts(daily_counts).select(
            lit(0).alias("shard"),
            _format_timestamp(as_of).alias("last_updated"),
            "*",
            map_from_arrays("sources_active", "source_records").alias(
                "records_by_jurisdiction"
            ),
            lit(RECENT_DAYS).alias("incident_window_days"),
            constant_map(POPULATIONS).alias("populations"),
            lit("ok").alias("pipeline_status"),
        )
        return summary.drop("source_records")

    def rows(self, documents: DataFrame) -> DataFrame:
        renamed = documents.withColumnRenamed(
            "records_by_jurisdiction", "source_records"
        )
        return renamed.withColumn("source_records", map_values("source_records"))


class PackedTable(Dataset):
    """A table serialized as column names and row arrays."""

    document_schema = "rows array<array<string>>"
    incident_total = "sum(incident_count)"

    # Column names and types returned by `rows`, in serialized order.
    columns: Mapping[str, str]

    def rows(self, documents: DataFrame) -> DataFrame:
        return documents.select(explode("rows").alias("row")).select(
            *_cast_row_values(self.columns)
        )


class Incidents(PackedTable):
    """Recent incidents for the map and the search page, newest first."""

    name = "incidents"
    incident_total = "count(*)"
    columns = {**INCIDENT_COLUMNS, "occurred_at": "string"}

    def documents(self, facts: DataFrame, as_of: datetime) -> DataFrame:
        formatted_columns = {
            "occurred_at": iso_seconds(col("occurred_at")),
            "latitude": round_half_up(col("latitude"), COORDINATE_PLACES),
            "longitude": round_half_up(col("longitude"), COORDINATE_PLACES),
        }
        incidents = (
            filter_recent(facts, as_of)
            .select(*INCIDENT_COLUMNS)
            .withColumns(formatted_columns)
        )
        return pack(
            incidents,
            [desc("occurred_at"), "incident_key"],
            {"window_days": RECENT_DAYS},
        )


class Trends(PackedTable):
    """Daily counts over the full history, so the trends page can show any date range."""

    name = "trends"
    source = DatasetSource.DAILY_COUNTS
    columns = {"occurred_date": "date", **_SLICE_COUNT_COLUMNS}

    def documents(self, daily_counts: DataFrame, as_of: datetime) -> DataFrame:
        key_columns = ["date", "jurisdiction", "offense_category"]
        renamed = daily_counts.withColumnsRenamed(
            {"occurred_date": "date", "total_records": "count"}
        )
        valid_counts = renamed.filter(col("date").between(HISTORY_START, as_of.date()))
        return pack(
            valid_counts.select(*key_columns, "count"),
            key_columns,
            {"populations": constant_map(POPULATIONS)},
        )


class Heatmap(PackedTable):
    """Recent counts by weekday and hour."""

    name = "heatmap"
    columns = {"weekday": "int", "hour": "int", **_SLICE_COUNT_COLUMNS}

    def documents(self, facts: DataFrame, as_of: datetime) -> DataFrame:
        key_columns = ["weekday", "hour", "jurisdiction", "offense_category"]
        return pack(
            count_by_weekday_hour(facts, as_of).toDF(*key_columns, "count"),
            key_columns,
            {"window_days": RECENT_DAYS},
        )


@dataclass(frozen=True)
class Hexes(Dataset):
    """Hotspot cells per window, sorted by descending count, with each cell's boundary stored once."""

    grid: Grid = FLAT_GRID

    name = "hexes"
    days = max(HOTSPOT_WINDOWS)
    incident_total = (
        f"sum(incident_count) FILTER (WHERE window_days = {max(HOTSPOT_WINDOWS)})"
    )
    document_schema = "windows map<string, array<array<string>>>, boundaries map<string, array<array<double>>>"
    columns = {
        "hex": "string",
        "incident_count": "bigint",
        "top_category": "string",
        "intensity": "double",
    }

    def documents(self, facts: DataFrame, as_of: datetime) -> DataFrame:
        window_days = col("window_days")
        output_columns = ["hex", "count", "top_category", "intensity"]
        # Take boundaries from the longest window only, since it contains every cell.
        boundary = when(
            window_days == max(HOTSPOT_WINDOWS), struct("hex", self.grid.outline())
        )
        cells = (
            compute_hotspots(facts, as_of, self.grid)
            .withColumnRenamed("incident_count", "count")
            .withColumn("hex", self.grid.cell_id())
            .withColumn("boundary", boundary)
        )
        fields = {
            **self.grid.description,
            "columns": lit(output_columns),
            "windows": struct(
                *(
                    collect_row_arrays(output_columns, window_days == days).alias(
                        str(days)
                    )
                    for days in HOTSPOT_WINDOWS
                )
            ),
            "boundaries": map_from_entries(sort_array(collect_list("boundary"))),
        }
        return build_shard_documents(
            assign_shards(cells, [window_days, desc("count"), "hex"]), fields
        )

    def rows(self, documents: DataFrame) -> DataFrame:
        return (
            documents.select(explode("windows").alias("days", "rows"))
            .select(
                col("days").cast("int").alias("window_days"),
                explode("rows").alias("row"),
            )
            .select("window_days", *_cast_row_values(self.columns))
        )

    def read_boundaries(self, folder: Folder) -> DataFrame:
        """Read each exported `hex` with its `boundary`."""
        return self.read_documents(folder).select(
            explode("boundaries").alias("hex", "boundary")
        )


class Digest(Dataset):
    """The daily brief as a single nested document."""

    name = "digest"
    source = DatasetSource.BRIEF
    is_one_document = True
    incident_total = "sum(total)"
    document_schema = """
        latest_day date, total bigint, prev_day_total bigint, trailing_avg_same_weekday double,
        by_jurisdiction array<struct<jurisdiction: string, count: bigint>>,
        by_category array<struct<offense_category: string, count: bigint>>,
        notable array<struct<incident_key: string>>,
        last14 array<struct<date: date, count: bigint>>,
        signals array<struct<jurisdiction: string, offense_category: string, count: bigint, direction: string>>
    """
    _figures = ("latest_day", "total", "prev_day_total", "trailing_avg_same_weekday")

    def documents(self, brief: Brief, as_of: datetime) -> DataFrame:
        def format_incident(incident: Column) -> Column:
            return incident.withField(
                "occurred_at", iso_seconds(incident["occurred_at"])
            ).dropFields("position")

        def format_signal(signal: Column) -> Column:
            return signal.withField("count", signal["incident_count"]).dropFields(
                "incident_count", "position"
            )

        return with_bullets(brief.digest()).select(
            lit(0).alias("shard"),
            _format_timestamp(as_of).alias("generated_at"),
            *self._figures,
            _rename_struct_fields(
                "by_jurisdiction", "jurisdiction: string, count: bigint"
            ),
            _rename_struct_fields(
                "by_category", "offense_category: string, count: bigint"
            ),
            transform("notable", format_incident).alias("notable"),
            _rename_struct_fields("last14", "date: date, count: bigint"),
            transform("signals", format_signal).alias("signals"),
            col("bullets.sentence").alias("bullets"),
        )

    def rows(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            *self._figures,
            _rename_struct_fields(
                "by_jurisdiction", "code: string, incident_count: bigint"
            ),
            _rename_struct_fields(
                "by_category", "code: string, incident_count: bigint"
            ),
            col("notable.incident_key").alias("notable"),
            _rename_struct_fields(
                "last14", "occurred_date: date, incident_count: bigint"
            ),
            _rename_struct_fields(
                "signals",
                "jurisdiction: string, offense_category: string, incident_count: bigint, direction: string",
            ),
        )


def site_datasets(grid: Grid = FLAT_GRID) -> list[Dataset]:
    """Return all datasets required by the site."""
    return [Summary(), Incidents(), Trends(), Heatmap(), Hexes(grid), Digest()]


def _format_timestamp(as_of: datetime) -> Column:
    return lit(f"{as_of:%Y-%m-%dT%H:%M:%S}Z")


def _cast_row_values(columns: Mapping[str, str]) -> list[Column]:
    row = col("row")
    return [
        row[index].cast(sql_type).alias(name)
        for index, (name, sql_type) in enumerate(columns.items())
    ]


def _rename_struct_fields(column: str, fields: str) -> Column:
    """Rename the fields in an array of structs by position."""
    return col(column).cast(f"array<struct<{fields}>>")
