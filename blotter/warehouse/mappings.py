"""Mappings from each agency's raw columns to the fact schema. A new feed needs one entry in `MAPPINGS`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, upper

from blotter.functions.parsing import coordinate, epoch_time, iso_time, rounded_count
from blotter.functions.text import sentence_case, unpadded
from blotter.sources.feeds import DC, FAIRFAX, MOCO, PGC, PWC


@dataclass(frozen=True)
class FactMapping:
    """Column mapping and deduplication rules for one feed.

    The incident ID is the first non-null value in `id_columns`. Deduplication keeps the row with the latest
    `newest_by`. Feeds with `row_per_offense` set are ranked by highest severity first.
    """

    id_columns: tuple[str, ...]
    own_columns: Callable[[], dict[str, Column]]
    newest_by: str
    row_per_offense: bool = False
    pads_ids: bool = False
    classified_on: str = "offense_raw"

    @cached_property
    def incident_id(self) -> Column:
        """The incident ID of a raw row. Padding is trimmed only if `pads_ids` is set."""
        primary_id, *fallback_ids = map(col, self.id_columns)
        return coalesce(
            unpadded(primary_id) if self.pads_ids else primary_id, *fallback_ids
        )

    @property
    def has_id(self) -> Column:
        """Whether a raw row has an incident ID. With `pads_ids`, a blank ID counts as missing."""
        return self.incident_id != "" if self.pads_ids else self.incident_id.isNotNull()

    @cached_property
    def columns(self) -> dict[str, Column]:
        """The fact column expressions for this feed, combining shared defaults with feed-specific columns."""
        return {
            "source_incident_id": self.incident_id,
            "case_number": self.incident_id,
            "latitude": coordinate(col("latitude")),
            "longitude": coordinate(col("longitude")),
            **self.own_columns(),
        }


def _moco_columns() -> dict[str, Column]:
    return {
        "case_number": col("case_number"),
        "occurred_at": iso_time(col("start_date")),
        "occurred_end_at": iso_time(col("end_date")),
        "offense_raw": coalesce("crimename2", "crimename3"),
        "block_address": col("location"),
        "city": col("city"),
        "zip_code": col("zip_code"),
        "area_name": col("district"),
        "victims": rounded_count(col("victims")),
    }


def _dc_columns() -> dict[str, Column]:
    return {
        "occurred_at": epoch_time(col("start_date")),
        "occurred_end_at": epoch_time(col("end_date")),
        "reported_at": epoch_time(col("report_dat")),
        "offense_raw": col("offense"),
        "block_address": col("block"),
        "city": lit("WASHINGTON"),
        "area_name": concat(lit("Ward "), "ward"),
        "method": col("method"),
    }


def _pgc_columns() -> dict[str, Column]:
    return {
        "occurred_at": iso_time(col("date")),
        "offense_raw": upper(
            coalesce("clearance_code_inc_type", "offense", "inc_type")
        ),
        "block_address": coalesce("street_address", "location", "address"),
        "city": col("city"),
        "zip_code": col("zip_code"),
        "area_name": coalesce("pgpd_sector", "sector", "pgpd_beat"),
    }


def _fairfax_columns() -> dict[str, Column]:
    reported_at = epoch_time(coalesce("datereported", "reportdate"))
    label = coalesce(
        "violationcodereference_descript",
        "ibrdescription",
        "eventdescription",
        "category",
    )
    return {
        "occurred_at": coalesce(epoch_time(col("begindate")), reported_at),
        "reported_at": reported_at,
        "offense_raw": upper(unpadded(label)),
        "area_name": concat(sentence_case(col("district")), lit(" District")),
    }


def _pwc_columns() -> dict[str, Column]:
    return {
        "occurred_at": epoch_time(col("occurredon")),
        "occurred_end_at": epoch_time(col("occurredbetween")),
        "offense_raw": upper(unpadded(coalesce("ibrcode", "crimecategory"))),
        "block_address": col("blockaddress"),
        "city": col("city"),
        "zip_code": col("zipcode"),
        "area_name": col("city"),
    }


MAPPINGS = {
    MOCO: FactMapping(
        ("incident_id",), _moco_columns, "occurred_at", classified_on="crimename2"
    ),
    DC: FactMapping(("ccn",), _dc_columns, "reported_at"),
    PGC: FactMapping(("incident_case_id", "id"), _pgc_columns, "occurred_at"),
    FAIRFAX: FactMapping(
        ("incidentnumber",),
        _fairfax_columns,
        "reported_at",
        row_per_offense=True,
        pads_ids=True,
    ),
    PWC: FactMapping(
        ("caseno", "instanceid"),
        _pwc_columns,
        "occurred_at",
        row_per_offense=True,
        pads_ids=True,
    ),
}
