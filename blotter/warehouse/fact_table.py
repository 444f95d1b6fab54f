"""Fact table storage with full and incremental loads. Every load is audited before it is published."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from blotter.functions.calendar import timestamp_ntz_literal
from blotter.functions.conditions import all_of, sum_if
from blotter.functions.labels import JURISDICTIONS
from blotter.operators.frames import input_bytes
from blotter.operators.joins import broadcast_if_small, semi_join, anti_join
from blotter.operators.screening import split_by_bloom_filter
from blotter.schema import STORED_FACT_COLUMNS, to_ddl
from blotter.storage.files import Document, Folder
from blotter.storage.monthly import PartitionLayout, MonthlyTable, month_partition
from blotter.storage.scratch import checkpoint_measured, staged
from blotter.storage.table import Table
from blotter.warehouse.constraints import (
    ConstraintViolation,
    count_fact_violations,
    enforce_constraints,
)
from blotter.warehouse.normalize import (
    VERSION_COLUMNS,
    deduplicate_versions,
    precedence,
)

# The last batch number for each series of raw batches, such as a feed's landings.
LandingOffsets = Mapping[str, int]

# Load numbers start at 1. Rows of an adopted table have load 0 and a null `extracted_at` until a load replaces them.
LINEAGE_COLUMNS = {
    "loaded_at": "timestamp_ntz",
    "first_load": "int",
    "last_changed_load": "int",
}

# Columns compared to detect whether an incident has changed.
TRACKED_COLUMNS = ("occurred_at", "offense_raw", "offense_category", "severity_weight")


class FactTable:
    """A table with one row per incident. Reads fall back to the externally built `adopted` table until the first load.

    Facts are partitioned by month of `occurred_at`. A merge rewrites only the affected partitions, which it finds
    through a narrow key-to-month index. The index is derived data: if it is stale after a full load or an
    interrupted run, the next merge rebuilds it.
    """

    def __init__(self, folder: Folder, adopted: DataFrame | None = None) -> None:
        self._table = MonthlyTable(
            folder, to_ddl({**VERSION_COLUMNS, **LINEAGE_COLUMNS}), "occurred_at"
        )
        self._index = Table(
            folder / "key_index", "incident_key string, month int", ["incident_key"]
        )
        self._adopted = adopted

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return the current facts with lineage columns. Rows dated before `since` may be pruned."""
        if self._adopted is None or self._table.exists():
            return self._table.read(since=since)
        return self._adopted.select(*STORED_FACT_COLUMNS).withColumns(
            {
                "extracted_at": lit(None).cast("timestamp_ntz"),
                "first_load": lit(0),
                "last_changed_load": lit(0),
            }
        )

    def reader(self) -> Callable[[date], DataFrame]:
        """Return a function like `read` that is pinned to the current table version and unaffected by later loads."""
        if self._table.exists():
            return partial(self._table.scan, self._table.layout())
        facts = self.read()
        return lambda since: facts

    def load_count(self) -> int:
        """Return the number of published loads."""
        return self._table.notes().get("loads", 0)

    def loaded_marks(self) -> LandingOffsets:
        """Return the offset of the last loaded raw batch in each series."""
        return self._table.notes().get("marks", {})

    def totals(self) -> dict[str, int]:
        """Return total `rows`, ``<jurisdiction>_rows`` and ``<jurisdiction>_severity``. Loads compute these on write."""
        if self._table.exists():
            return self._table.notes()["totals"]
        return (
            self.read()
            .agg(*(total.alias(name) for name, total in _totals().items()))
            .first()
            .asDict()
        )

    def rebuild(
        self,
        versions: DataFrame,
        loaded_at: datetime,
        offsets: LandingOffsets | None = None,
    ) -> None:
        """Overwrite the table with the highest-precedence version of each incident."""
        load_number = lit(self.load_count() + 1)
        lineage = {
            "loaded_at": timestamp_ntz_literal(loaded_at),
            "first_load": load_number,
            "last_changed_load": load_number,
        }
        facts = deduplicate_versions(versions).withColumns(lineage)
        self._replace(
            facts, dict(offsets or {}), self._origin(versions, loaded_at, offsets)
        )

    def reload(
        self,
        versions: DataFrame,
        loaded_at: datetime,
        offsets: LandingOffsets | None = None,
    ) -> None:
        """Deduplicate and upsert the full raw history, overwriting matching stored facts unconditionally.

        Incidents missing from the raw history are retained. A Bloom filter lets nearly all of them skip the join
        and its shuffle.
        """
        stored = self.read()
        candidates, unmatched = split_by_bloom_filter(
            stored, versions, ["incident_key"]
        )
        pairs = _join_versions(
            deduplicate_versions(versions), candidates, "full"
        ).unionByName(
            unmatched.select("incident_key", struct("*").alias("old")),
            allowMissingColumns=True,
        )
        facts = _resolve_versions(pairs, self.load_count() + 1, loaded_at)
        fingerprint = self._origin(versions, loaded_at, offsets)
        size_bytes = input_bytes(versions) + input_bytes(stored)
        self._replace(
            facts, {**self.loaded_marks(), **(offsets or {})}, fingerprint, size_bytes
        )

    def merge(
        self,
        versions: DataFrame,
        loaded_at: datetime,
        offsets: LandingOffsets | None = None,
    ) -> None:
        """Incrementally upsert versions from new batches, with the same result as reloading the full history.

        Incoming and stored versions are compared by precedence, so a late-arriving, less severe offense does not
        overwrite the stored one. This is a no-op if all `offsets` are already loaded. If an initial load with the
        same batches and `loaded_at` was interrupted after writing the whole table, its files are audited and published.
        """
        loaded_offsets = self.loaded_marks()
        pending_offsets = {
            series: offset
            for series, offset in (offsets or {}).items()
            if offset > loaded_offsets.get(series, -1)
        }
        if offsets and not pending_offsets:
            return
        if not self._table.exists():
            run_initial_load = self.rebuild if self._adopted is None else self.reload
            if not (
                offsets and self._resume(self._origin(versions, loaded_at, offsets))
            ):
                run_initial_load(versions, loaded_at, offsets)
            return
        should_upsert = col("old.extracted_at").isNull() | (
            precedence("new.") > precedence("old.")
        )
        with staged(deduplicate_versions(versions)) as incoming:
            upserts = _join_versions(
                incoming, self._stored_for(incoming), "left"
            ).filter(should_upsert)
            self._apply(upserts, loaded_at, {**loaded_offsets, **pending_offsets})

    def compact(self) -> None:
        """Compact the key index to speed up lookups in later merges. The facts are unchanged."""
        self._index.compact()

    def _stored_for(self, incoming: DataFrame) -> DataFrame:
        """Return stored facts matching the `incoming` keys, scanning only the partitions that contain them."""
        if self._index.notes().get("loads") != self.load_count():
            self._index.replace(
                _build_index_rows(self.read()), notes={"loads": self.load_count()}
            )
        keys = broadcast_if_small(incoming.select("incident_key"))
        months = self._index.rows_for(keys).agg(collect_set("month")).first()[0]
        return semi_join(self._table.read(months), keys, ["incident_key"])

    def _apply(
        self, upserts: DataFrame, loaded_at: datetime, offsets: Document
    ) -> None:
        """Apply upserts by rewriting the monthly partitions of both their `new` and `old` versions."""
        new_month, old_month = (
            when(isnotnull(side), month_partition(f"{side}.occurred_at"))
            for side in ("new", "old")
        )
        old_totals = _totals("old.")
        upserts, metrics = checkpoint_measured(
            upserts,
            months=array_union(collect_set(new_month), collect_set(old_month)),
            **{
                name: new_total - old_totals[name]
                for name, new_total in _totals("new.").items()
            },
        )
        load_number = self.load_count() + 1
        months = metrics["months"]
        totals = {name: total + metrics[name] for name, total in self.totals().items()}
        changed_facts = _resolve_versions(upserts, load_number, loaded_at)
        enforce_constraints(count_fact_violations(changed_facts))
        keys = broadcast_if_small(upserts.select("incident_key"))
        layout, _ = self._table.write(
            anti_join(self._table.read(months), keys, keys.columns).unionByName(
                changed_facts
            )
        )
        self._table.publish(
            layout,
            {"loads": load_number, "marks": offsets, "totals": totals},
            replaced=months,
        )
        self._index.upsert(
            _build_index_rows(changed_facts), notes={"loads": load_number}
        )

    def _replace(
        self,
        facts: DataFrame,
        offsets: Document,
        fingerprint: Document,
        size_bytes: int | None = None,
    ) -> None:
        layout, totals = self._table.write(facts, size_bytes, **_totals())
        metadata = {"loads": self.load_count() + 1, "marks": offsets, "totals": totals}
        self._table.set_aside(layout, metadata, fingerprint)
        self._audit_and_publish(layout, metadata)

    def _origin(
        self, versions: DataFrame, loaded_at: datetime, offsets: LandingOffsets | None
    ) -> Document:
        """Build the fingerprint that identifies a load on restart: load time, offsets, and new and stored input sizes."""
        sizes = [input_bytes(versions), input_bytes(self.read())]
        return {
            "loaded_at": loaded_at.isoformat(),
            "marks": dict(offsets or {}),
            "input_bytes": sizes,
        }

    def _resume(self, fingerprint: Document) -> bool:
        """Resume an interrupted initial load and return whether it succeeded. If the audit fails, the caller reruns it."""
        if pending_write := self._table.written_from(fingerprint):
            with suppress(ConstraintViolation):
                self._audit_and_publish(*pending_write)
        return self._table.exists()

    def _audit_and_publish(self, layout: PartitionLayout, metadata: Document) -> None:
        enforce_constraints(count_fact_violations(self._table.scan(layout)))
        self._table.publish(layout, metadata)


def load_action() -> Column:
    """Label each row of `FactTable.read` as kept, replaced or inserted, relative to the adopted table."""
    return (
        when(isnull("extracted_at"), "kept")
        .when(col("first_load") == 0, "replaced")
        .otherwise("inserted")
    )


def _join_versions(new: DataFrame, old: DataFrame, how: str) -> DataFrame:
    return new.select("incident_key", struct("*").alias("new")).join(
        old.select("incident_key", struct("*").alias("old")), "incident_key", how
    )


def _resolve_versions(
    pairs: DataFrame, load_number: int, loaded_at: datetime
) -> DataFrame:
    """Select the new version if present, otherwise the old one, and carry the lineage forward."""
    is_unchanged = isnotnull("old") & all_of(
        equal_null(f"new.{name}", f"old.{name}") for name in TRACKED_COLUMNS
    )
    last_changed = when(
        isnull("new") | is_unchanged, col("old.last_changed_load")
    ).otherwise(load_number)
    return pairs.select(
        coalesce("new", struct(*(f"old.{name}" for name in VERSION_COLUMNS))).alias(
            "version"
        ),
        coalesce("old.loaded_at", timestamp_ntz_literal(loaded_at)).alias("loaded_at"),
        coalesce("old.first_load", lit(load_number)).alias("first_load"),
        last_changed.alias("last_changed_load"),
    ).select("version.*", *LINEAGE_COLUMNS)


def _build_index_rows(facts: DataFrame) -> DataFrame:
    return facts.select("incident_key", month_partition("occurred_at").alias("month"))


def _totals(prefix: str = "") -> dict[str, Column]:
    """Build the aggregate expressions for `FactTable.totals`. A `prefix` such as ``old.`` reads from a struct column."""
    totals = {"rows": count(f"{prefix}incident_key")}
    for code in JURISDICTIONS:
        in_jurisdiction = col(f"{prefix}jurisdiction") == code
        totals |= {
            f"{code}_rows": count_if(in_jurisdiction),
            f"{code}_severity": sum_if(in_jurisdiction, f"{prefix}severity_weight"),
        }
    return totals
