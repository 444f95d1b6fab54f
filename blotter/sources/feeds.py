"""Field definitions and pull settings for the five agency feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from blotter.functions.parsing import epoch_time, iso_time
from blotter.schema import BATCH_COLUMNS

# Initial watermark for a feed that has never been pulled.
BACKFILL_START = datetime(2016, 7, 1)


class Protocol(Enum):
    """A feed's API type: Socrata returns record arrays with ISO timestamps, ArcGIS features with epoch timestamps."""

    SOCRATA = "socrata"
    ARCGIS = "arcgis"


@dataclass(frozen=True)
class Feed:
    """Configuration for one agency's feed.

    `fields` are the expected fields, named as in the source. Incremental pulls use the first available field in
    `cursor_fields` and look back `overlap` before the watermark to catch late-arriving reports. A feed with
    `has_geometry` returns a point geometry alongside its fields. A feed with `has_private_fields` also publishes
    victim or officer details, so only `fields` are requested and stored.
    """

    name: str
    protocol: Protocol
    fields: tuple[str, ...]
    cursor_fields: tuple[str, ...]
    page_size: int
    overlap: timedelta = timedelta(hours=24)
    has_geometry: bool = False
    has_private_fields: bool = False

    @property
    def columns(self) -> list[str]:
        """The source columns in the raw zone, all stored as strings."""
        return [field.lower() for field in self.fields] + (
            ["latitude", "longitude"] if self.has_geometry else []
        )

    @property
    def raw_columns(self) -> dict[str, str]:
        """Column names and types of the raw table."""
        return {**dict.fromkeys(self.columns, "string"), **BATCH_COLUMNS}

    @property
    def received_columns(self) -> dict[str, str]:
        """`raw_columns` plus `other_fields`, a JSON string of any additional fields received."""
        return {**self.raw_columns, "other_fields": "string"}

    @property
    def cursor(self) -> Column:
        """The cursor timestamp of a raw row, used for incremental pulls."""
        return self.time(coalesce(*(field.lower() for field in self.cursor_fields)))

    def time(self, text: Column) -> Column:
        """Parse a timestamp in this feed's format."""
        return iso_time(text) if self.protocol is Protocol.SOCRATA else epoch_time(text)


MOCO = Feed(
    name="moco",
    protocol=Protocol.SOCRATA,
    fields=(
        "incident_id",
        "case_number",
        "start_date",
        "end_date",
        "crimename1",
        "crimename2",
        "crimename3",
        "offence_code",
        "location",
        "city",
        "zip_code",
        "district",
        "latitude",
        "longitude",
        "victims",
    ),
    cursor_fields=("start_date",),
    page_size=5000,
)

DC = Feed(
    name="dc",
    protocol=Protocol.ARCGIS,
    fields=(
        "CCN",
        "REPORT_DAT",
        "START_DATE",
        "END_DATE",
        "OFFENSE",
        "METHOD",
        "BLOCK",
        "WARD",
        "SHIFT",
        "LATITUDE",
        "LONGITUDE",
    ),
    cursor_fields=("REPORT_DAT",),
    page_size=1000,
)

PGC = Feed(
    name="pgc",
    protocol=Protocol.SOCRATA,
    fields=(
        "incident_case_id",
        "id",
        "date",
        "clearance_code_inc_type",
        "offense",
        "inc_type",
        "street_address",
        "location",
        "address",
        "city",
        "zip_code",
        "pgpd_sector",
        "sector",
        "pgpd_beat",
        "latitude",
        "longitude",
    ),
    cursor_fields=("date",),
    page_size=5000,
)

FAIRFAX = Feed(
    name="fairfax",
    protocol=Protocol.ARCGIS,
    fields=(
        "IncidentNumber",
        "UniqueID",
        "DateReported",
        "ReportDate",
        "BeginDate",
        "IBRCode",
        "ViolationCodeReference_Descript",
        "IBRDescription",
        "EventDescription",
        "Category",
        "Station",
        "PatrolArea",
        "DISTRICT",
    ),
    cursor_fields=("DateReported", "ReportDate"),
    page_size=2000,
    has_geometry=True,
    has_private_fields=True,
)

# The overlap is long because this feed has no report timestamp and reports are filed days after the offense.
PWC = Feed(
    name="pwc",
    protocol=Protocol.ARCGIS,
    fields=(
        "CaseNo",
        "InstanceID",
        "OccurredOn",
        "OccurredBetween",
        "BlockAddress",
        "City",
        "State",
        "ZipCode",
        "IBRCode",
        "CrimeCategory",
    ),
    cursor_fields=("OccurredOn",),
    page_size=2000,
    overlap=timedelta(days=7),
    has_geometry=True,
    has_private_fields=True,
)

FEEDS = (MOCO, DC, PGC, FAIRFAX, PWC)

# Cutover from pgc's frozen 'historical' dataset to its 'current' dataset.
PGC_HISTORY_END = datetime(2023, 7, 6)

# Fallback year-to-layer mapping for dc, used when the service's layer listing is unusable.
DC_PINNED_LAYERS = {2020: 2, 2021: 3, 2022: 4, 2023: 5, 2024: 6, 2025: 7, 2026: 41}

# ID of the pwc layer that contains the reports.
PWC_LAYER = 0
