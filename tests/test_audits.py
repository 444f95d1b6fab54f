"""Tests for the audits on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import datetime

import pytest

from blotter.quality import queries
from blotter.quality.raw import QUALITY_FLAGS
from blotter.sources.feeds import DC, MOCO
from blotter.warehouse.queries import check_fact_constraints, unmapped_offense_labels
from tests.builders import NOW, ago, day, facts, epoch_millis, raw, collect_sorted


def test_compaction_keeps_latest_copy_of_each_distinct_raw_record(spark, run_on):
    format_variants = (
        {"incident_id": "1", "victims": victims, "extracted_at": ago(2)}
        for victims in ("2", "2.0")
    )
    raw_df = raw(
        spark,
        MOCO,
        {"incident_id": "1", "extracted_at": ago(3)},
        {"incident_id": "1"},
        *format_variants,
        {},
        {}
    )
    actual = collect_sorted(run_on(queries.compact_raw_zone, raw_moco=raw_df))
    assert actual == [
        ("moco", day(3), 1, 0),
        ("moco", day(2), 2, 2),
        ("moco", day(1), 3, 2),
    ]


def test_validation_flags_invalid_rows_and_accepts_boundary_values(spark, run_on):
    valid_row = {
        "incident_id": "sound",
        "start_date": "2016-01-01",
        "latitude": "38",
        "longitude": "-76",
    }
    overrides = [
        {},
        {"start_date": "2026-06-17T23:59:59", "latitude": "40", "longitude": "-78"},
        {"incident_id": "  "},
        {"incident_id": "a", "start_date": "2024"},
        *[{"incident_id": "b", "start_date": "2026-06-18"}] * 2,
        {"incident_id": "c", "latitude": "0", "longitude": "-10"},
        {"incident_id": "d", "latitude": "40.001"},
    ]
    flagged_df = run_on(
        queries.validate_raw_rows,
        raw_moco=raw(spark, MOCO, *(valid_row | override for override in overrides)),
    )
    assert sorted(
        (row.source_id, *(flag for flag in QUALITY_FLAGS if row[flag]))
        for row in flagged_df.collect()
    ) == [
        ("  ", "no_id"),
        ("a", "no_time"),
        *[("b", "odd_time")] * 2,
        ("c", "no_location"),
        ("d", "outside_region"),
    ]


def test_schema_drift_treats_empty_strings_as_present(spark, run_on):
    second_batch = ({"city": city, "extracted_at": ago(2)} for city in ("", "", None))
    raw_df = raw(
        spark,
        MOCO,
        {"incident_id": "1", "extracted_at": ago(3)},
        *second_batch,
        {"city": "x"}
    )
    assert collect_sorted(run_on(queries.raw_schema_drift, raw_moco=raw_df)) == [
        ("moco", ago(2), "city", "appeared", ago(3), 3, 2),
        ("moco", ago(2), "incident_id", "vanished", ago(3), 3, 0),
    ]


def test_late_record_at_watermark_lookback_boundary_is_missed(spark, run_on):
    second_batch = (
        {"start_date": str(start)}
        for start in (ago(10), ago(11), ago(13, seconds=-1), ago(40), NOW, None)
    )
    raw_df = raw(
        spark, MOCO, {"start_date": str(ago(10)), "extracted_at": ago(5)}, *second_batch
    )
    assert collect_sorted(
        run_on(queries.late_arrival_audit, raw_moco=raw_df).filter(
            "source IN ('dc', 'moco')"
        )
    ) == [
        *(("dc", days, 0, 0, None) for days in (1, 3, 7, 14, 30)),
        ("moco", 1, 3, 3, 1),
        *(("moco", days, 3, 1, pytest.approx(1 / 3)) for days in (3, 7, 14, 30)),
    ]


def test_coverage_gaps_start_after_first_valid_date_and_may_be_ongoing(spark, run_on):
    timestamps = (datetime(1900, 1, 1), ago(32), ago(31), ago(4), ago(2), ago(-1), None)
    gaps_df = run_on(
        queries.source_coverage_gaps,
        fct_incidents=facts(spark, *({"occurred_at": ts} for ts in timestamps)),
    )
    assert collect_sorted(gaps_df) == [
        ("dc", day(30), day(5), 26, False, 2),
        ("dc", day(3), day(3), 1, False, 2),
        ("dc", day(1), day(0), 2, True, 2),
    ]


def test_parity_counts_each_fact_under_its_stored_category(spark, run_on):
    theft = {"jurisdiction": "moco", "offense_raw": "Theft"}
    occurred_at_by_key = {"moco-1": ago(1), "moco-2": None, "moco-3": ago(5)}
    fact_rows = (
        theft | {"incident_key": key, "occurred_at": ts}
        for key, ts in occurred_at_by_key.items()
    )
    source_rows = [
        ("1", "Theft", str(ago(1))),
        ("2", "Robbery", None),
        ("4", "Theft", str(ago(2))),
    ]
    raw_df = raw(
        spark,
        MOCO,
        *(
            {"incident_id": incident_id, "crimename2": label, "start_date": ts}
            for incident_id, label, ts in source_rows
        )
    )
    assert collect_sorted(
        run_on(
            queries.warehouse_parity,
            fct_incidents=facts(spark, *fact_rows),
            raw_moco=raw_df,
        )
    ) == [
        ("moco", "property", 3, 2, ago(5), ago(1), ago(2), ago(1), 1, 1, 1),
        ("moco", "violent", 0, 1, None, None, None, None, 0, 0, 0),
    ]


def test_revision_history_ignores_duplicate_and_stale_rows(spark, run_on):
    batches = [(4, 10, "ARSON"), (3, 10, "ARSON"), (2, 11, "ROBBERY"), (1, 10, None)]
    rows = (
        {
            "ccn": "1",
            "extracted_at": ago(batch_age),
            "report_dat": epoch_millis(ago(report_age)),
            "offense": offense,
        }
        for batch_age, report_age, offense in batches
    )
    history_df = run_on(
        queries.incident_revision_history, raw_dc=raw(spark, DC, *rows, {})
    )
    actual = collect_sorted(
        history_df, "version_no", "offense", "valid_from", "valid_to"
    )
    assert actual == [(1, "ARSON", ago(4), ago(1)), (2, None, ago(1), None)]


def test_count_revisions_distinguish_new_incidents_from_date_changes(spark, run_on):
    versions = [
        ("1", 20, 16),
        ("1", 19, 15),
        ("2", 20, 15),
        ("3", 20, 16),
        ("3", 20, 16),
        ("3", 25, 1),
        (None, 20, 1),
    ]
    rows = (
        {
            "incident_id": incident_id,
            "start_date": str(ago(event_age)),
            "extracted_at": ago(batch_age),
        }
        for incident_id, event_age, batch_age in versions
    )
    actual = collect_sorted(
        run_on(queries.preliminary_count_revisions, raw_moco=raw(spark, MOCO, *rows))
    )
    assert actual == [(day(20), 2, 2, 1, 0, 1), (day(19), 0, 1, 0, 1, 0)]


def test_each_plausibility_rule_counts_its_own_violation(spark, run_on):
    boundary_rows = [
        {
            "severity_weight": 1,
            "occurred_at": datetime(2016, 1, 1),
            "latitude": 38.0,
            "longitude": -78.0,
        },
        {
            "severity_weight": 10,
            "occurred_at": ago(-1),
            "reported_at": ago(-1),
            "latitude": 40.0,
            "longitude": -76.0,
        },
    ]
    violations = {
        "jurisdiction": {"jurisdiction": "DC"},
        "category": {"offense_category": "theft"},
        "severity": {"severity_weight": 0},
        "no_time": {"occurred_at": None, "reported_at": NOW},
        "odd_time": {"occurred_at": datetime(2026, 6, 18)},
        "time_order": {"occurred_end_at": ago(1)},
        "half_location": {"latitude": 39.0},
        "outside_region": {"latitude": 39.0, "longitude": -75.9},
    }
    report_df = run_on(
        check_fact_constraints,
        fct_incidents=facts(spark, *boundary_rows, *violations.values()),
    )
    assert collect_sorted(report_df.filter("violations > 0")) == [
        (rule, False, 1) for rule in sorted(violations)
    ]


def test_unmapped_labels_are_normalized_and_ties_are_ranked_by_label(spark, run_on):
    labels = [(" noise", ago(2)), ("NOISE ", NOW), ("ZZ", NOW), (None, NOW)]
    unmapped_rows = (
        {"offense_raw": label, "offense_category": "other", "loaded_at": ts}
        for label, ts in labels
    )
    incidents_df = facts(
        spark, *unmapped_rows, {"offense_raw": "Noise", "loaded_at": ago(9)}
    )
    assert collect_sorted(
        run_on(unmapped_offense_labels, fct_incidents=incidents_df)
    ) == [
        ("dc", "", 1, 0, 0.25, NOW, 2),
        ("dc", "NOISE", 2, 1, 0.5, ago(2), 1),
        ("dc", "ZZ", 1, 0, 0.25, NOW, 3),
    ]
