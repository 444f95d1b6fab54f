"""Tests for the daily refresh under feed failures and crash recovery."""

from unittest.mock import Mock, patch

import pytest
from blotter.plans.drill import RecoveryDrill, SimulatedCrash
from blotter.plans.refresh import update_warehouse
from blotter.sources.feeds import BACKFILL_START, FAIRFAX, MOCO, PGC
from blotter.storage.monthly import MonthlyTable
from blotter.storage.scratch import get_shared_folder
from blotter.warehouse.constraints import ConstraintViolation
from blotter.warehouse.store import InitialState, Warehouse
from tests.builders import (
    NOW,
    ago,
    facts,
    features,
    epoch_millis,
    raw,
    responses,
    collect_sorted,
    values,
)

MOCO_PAGE = {
    "source": "moco",
    "body": [{"incident_id": "1", "start_date": str(ago(1)), "crimename2": "Arson"}],
}
PGC_PAGE = {"source": "pgc", "body": [{"id": "1", "date": str(ago(2))}]}


def test_landing_failure_does_not_block_other_feeds(spark, folder, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "pgc").write_text("a file where the feed's folder should be")
    warehouse = Warehouse(folder)
    responses_df = responses(spark, MOCO_PAGE, PGC_PAGE)

    for as_of in (NOW, ago(-1)):
        assert update_warehouse(warehouse, responses_df, as_of, [MOCO, PGC]) == 1
        assert collect_sorted(warehouse.facts.read(), "incident_key", "loaded_at") == [
            ("moco-1", NOW)
        ]
        assert warehouse.watermarks.of(PGC) == BACKFILL_START


@pytest.mark.parametrize(
    ("cautious", "expected"),
    [(True, (ago(1), BACKFILL_START)), (False, (ago(-9000), ago(2)))],
)
def test_cautious_mode_lands_all_records_but_holds_back_watermarks(
    spark, folder, cautious, expected
):
    future_page = {
        "source": "moco",
        "page_offset": 10,
        "body": [{"incident_id": "2", "start_date": str(ago(-9000))}],
    }
    person_request = {"source": "fairfax", "endpoint": "person", "layer_no": 0}
    responses_df = responses(
        spark,
        MOCO_PAGE,
        future_page,
        person_request | {"kind": "layers", "body": {"layers": [{"id": 0}]}},
        person_request
        | {
            "kind": "fields",
            "body": {"fields": [{"name": "IncidentNumber"}, {"name": "DateReported"}]},
        },
        person_request
        | {
            "body": features(
                {"IncidentNumber": "1", "DateReported": epoch_millis(ago(2))}
            )
        },
        {"source": "fairfax", "endpoint": "society", "kind": "layers", "body": None},
    )
    warehouse = Warehouse(folder)
    update_warehouse(warehouse, responses_df, NOW, [MOCO, FAIRFAX], cautious=cautious)

    assert values(warehouse.facts.read(), "incident_key") == [
        "fairfax-1",
        "moco-1",
        "moco-2",
    ]
    assert (warehouse.watermarks.of(MOCO), warehouse.watermarks.of(FAIRFAX)) == expected


def test_crash_at_each_step_leaves_consistent_state(spark, folder):
    initial_state = InitialState(facts=facts(spark, {"incident_key": "dc-1"}))
    drill = RecoveryDrill(folder, initial_state, responses(spark, MOCO_PAGE), MOCO, NOW)

    def read_state():
        warehouse = Warehouse(folder, initial_state)
        keys = values(warehouse.facts.read(), "incident_key")
        return warehouse.raw(MOCO).count(), warehouse.watermarks.of(MOCO), keys

    drill.run_until("watermarks")
    assert read_state() == (1, BACKFILL_START, ["dc-1"])
    drill.run_until("offense_map")
    assert read_state() == (1, ago(1), ["dc-1"])
    drill.run_until("facts")
    assert (folder / "facts").names()
    assert read_state() == (1, ago(1), ["dc-1"])
    assert (
        update_warehouse(Warehouse(folder, initial_state), drill.responses, NOW, [MOCO])
        == 0
    )
    assert read_state() == (1, ago(1), ["dc-1", "moco-1"])


@pytest.fixture
def fact_writes():
    with patch.object(
        MonthlyTable, "write", autospec=True, side_effect=MonthlyTable.write
    ) as mock_write:
        yield mock_write


def test_restart_reuses_completed_fact_write(spark, folder, fact_writes):
    dirty_page = {
        "source": "moco",
        "page_offset": 10,
        "body": [*MOCO_PAGE["body"], {"start_date": str(ago(1))}, {}],
    }
    stored_df = facts(
        spark,
        {"incident_key": "moco-1", "loaded_at": ago(9)},
        {"occurred_at": None, "offense_raw": None},
    )
    initial_state = InitialState(facts=stored_df)
    responses_df = responses(spark, MOCO_PAGE, dirty_page)
    restarted = RecoveryDrill(
        folder / "restarted", initial_state, responses_df, MOCO, NOW
    ).run()
    assert fact_writes.call_count == 1

    uninterrupted = Warehouse(folder / "uninterrupted", initial_state)
    update_warehouse(uninterrupted, responses_df, NOW, [MOCO])
    assert collect_sorted(restarted.facts.read()) == collect_sorted(
        uninterrupted.facts.read()
    )
    assert restarted.facts.totals() == uninterrupted.facts.totals()
    assert (restarted.facts.load_count(), restarted.facts.loaded_marks()) == (
        1,
        {"moco": 1},
    )


@pytest.mark.parametrize(
    "reason",
    ["unfinished", "cut short", "another time", "another batch", "other facts"],
)
def test_restart_rewrites_facts_if_prior_write_is_incomplete_or_stale(
    spark, folder, tmp_path, fact_writes, reason
):
    raw_tables = {MOCO: raw(spark, MOCO, {"incident_id": "1"})}
    stored_rows = [{}]
    crashed = Warehouse(
        folder, InitialState(raw_tables, facts=facts(spark, *stored_rows))
    )
    crash_step = "set_aside" if reason == "unfinished" else "publish"
    with patch.object(
        MonthlyTable, crash_step, Mock(side_effect=SimulatedCrash)
    ), pytest.raises(SimulatedCrash):
        crashed.load(NOW)

    as_of = ago(-1) if reason == "another time" else NOW
    expected_keys = ["moco-1"]
    if reason == "cut short":
        # Simulate a truncated Parquet file.
        next((tmp_path / "facts").rglob("*.parquet")).write_bytes(b"PAR1")
    if reason == "another batch":
        crashed.raw_zone.land(MOCO, raw(spark, MOCO, {"incident_id": "2"}), "later")
        expected_keys.append("moco-2")
    if reason == "other facts":
        stored_rows.append({})
    restarted = Warehouse(
        folder, InitialState(raw_tables, facts=facts(spark, *stored_rows))
    )

    assert (restarted.load(as_of)["dc"], fact_writes.call_count) == (
        len(stored_rows),
        2,
    )
    actual = collect_sorted(
        restarted.facts.read().filter("jurisdiction = 'moco'"),
        "incident_key",
        "loaded_at",
    )
    assert actual == [(key, as_of) for key in expected_keys]


def test_restart_never_publishes_facts_that_failed_audit(spark, folder):
    def load(second_key):
        stored_df = facts(spark, {"incident_key": "dc-1"}, {"incident_key": second_key})
        return Warehouse(
            folder, InitialState({MOCO: raw(spark, MOCO)}, facts=stored_df)
        ).load(NOW)

    for _ in range(2):
        with pytest.raises(ConstraintViolation, match="fact_key"):
            load("dc-1")
    assert load("dc-2") == {"dc": 2, "total": 2}


def test_refresh_cleans_up_staging_files(spark, folder):
    def list_staging_dirs():
        return [
            name
            for name in get_shared_folder(spark).names()
            if name.startswith("stage")
        ]

    warehouse = Warehouse(folder)
    dirs_before = list_staging_dirs()
    update_warehouse(warehouse, responses(spark, MOCO_PAGE), NOW, [MOCO])
    update_warehouse(warehouse, responses(spark, PGC_PAGE), NOW, [PGC])

    assert values(warehouse.facts.read(), "incident_key") == ["moco-1", "pgc-1"]
    assert list_staging_dirs() == dirs_before
