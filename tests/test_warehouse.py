"""Tests for incident deduplication rules and their consistency across load modes."""

import pytest

from blotter.plans.drill import SimulatedCrash, FaultInjectingFolder
from blotter.schema import FACT_COLUMNS
from blotter.sources.feeds import DC, FAIRFAX, MOCO, PGC, PWC
from blotter.storage import monthly
from blotter.warehouse.constraints import ConstraintViolation
from blotter.warehouse.fact_table import FactTable, load_action
from blotter.warehouse.normalize import build_facts, normalize_feed
from blotter.warehouse.rollups import (
    DAILY_COUNTS_VIEW,
    FACT_VIEW,
    register_views,
    count_facts_by_source,
)
from blotter.warehouse.store import InitialState, Warehouse
from tests.builders import (
    NOW,
    ago,
    facts,
    epoch_millis,
    raw,
    collect_plan_metrics,
    collect_sorted,
    values,
)


def pwc_offense(case_no, label, days_ago):
    return {
        "caseno": case_no,
        "ibrcode": label,
        "occurredon": epoch_millis(ago(days_ago)),
    }


def test_deduplication_keeps_latest_version_without_merging_columns(spark):
    raw_df = raw(
        spark,
        MOCO,
        {
            "incident_id": "1",
            "start_date": str(ago(3)),
            "crimename2": "Robbery",
            "city": "ALDERBY",
        },
        {
            "incident_id": "1",
            "start_date": str(ago(2)),
            "crimename3": "Murder",
            "extracted_at": ago(2),
        },
        {"incident_id": "1", "start_date": "soon", "crimename2": "Arson"},
        {
            "incident_id": "2",
            "start_date": str(ago(2)),
            "crimename2": "Theft",
            "extracted_at": ago(2),
        },
        {"incident_id": "2", "start_date": str(ago(2)), "crimename2": "Arson"},
    )
    actual = collect_sorted(
        build_facts({MOCO: raw_df}),
        "incident_key",
        "offense_raw",
        "offense_category",
        "city",
    )
    assert actual == [
        ("moco-1", "Murder", "other", None),
        ("moco-2", "Arson", "property", None),
    ]


def test_deduplication_prefers_severity_over_recency(spark):
    raw_df = raw(
        spark,
        FAIRFAX,
        {
            "incidentnumber": " 7 ",
            "reportdate": epoch_millis(ago(3)),
            "category": "aggravated ",
            "district": "OAK HILL",
        },
        {
            "incidentnumber": "7",
            "datereported": epoch_millis(ago(2)),
            "ibrdescription": "SIMPLE ASSAULT",
        },
    )
    actual = collect_sorted(
        build_facts({FAIRFAX: raw_df}),
        "incident_key",
        "offense_raw",
        "occurred_at",
        "area_name",
    )
    assert actual == [("fairfax-7", "AGGRAVATED", ago(3), "Oak hill District")]


def test_incident_key_rules_differ_by_feed(spark):
    raw_tables = {
        MOCO: raw(
            spark,
            MOCO,
            {"incident_id": "1"},
            {"incident_id": " 1"},
            {"incident_id": ""},
            {},
        ),
        DC: raw(spark, DC, {"ccn": "1"}, {}),
        PGC: raw(spark, PGC, {"id": "1"}, {"incident_case_id": "", "id": "2"}, {}),
        FAIRFAX: raw(spark, FAIRFAX, {"incidentnumber": " "}),
        PWC: raw(
            spark,
            PWC,
            {"caseno": " ", "instanceid": "dropped"},
            {"instanceid": " kept"},
        ),
    }
    keys = values(build_facts(raw_tables), "incident_key")
    assert keys == ["dc-1", "moco-", "moco- 1", "moco-1", "pgc-", "pgc-1", "pwc- kept"]


def test_incremental_merges_match_full_rebuild(spark, folder, as_if_large):
    first_df = raw(
        spark, PWC, pwc_offense("a", "MURDER", 9), pwc_offense("b", "LARCENY", 9)
    )
    second_df = raw(
        spark,
        PWC,
        pwc_offense("a", "LARCENY", 5),
        pwc_offense("b", "ARSON", 12),
        pwc_offense("c", "DUI", 5),
    )
    table = FactTable(folder)
    for landing_id, batch_df, loaded_at in [
        (1, first_df, ago(1)),
        (2, second_df, NOW),
        (1, first_df, NOW),
    ]:
        table.merge(normalize_feed(batch_df, PWC), loaded_at, {"pwc": landing_id})

    assert collect_sorted(table.read(), *FACT_COLUMNS) == collect_sorted(
        build_facts({PWC: first_df.union(second_df)})
    )
    lineage = collect_sorted(
        table.read(),
        "incident_key",
        "offense_raw",
        "loaded_at",
        "first_load",
        "last_changed_load",
    )
    assert lineage == [
        ("pwc-a", "MURDER", ago(1), 1, 1),
        ("pwc-b", "ARSON", ago(1), 1, 2),
        ("pwc-c", "DUI", NOW, 2, 2),
    ]
    assert (table.load_count(), table.loaded_marks()) == (2, {"pwc": 2})


@pytest.mark.parametrize("min_bytes", [0, 2**70], ids=["by month", "by year"])
def test_merge_rewrites_only_changed_partitions_and_reads_need_no_join(
    spark, folder, capsys, monkeypatch, min_bytes
):
    monkeypatch.setattr(monthly, "MIN_BYTES_FOR_MONTHS", min_bytes)
    table = FactTable(folder)
    history = [
        pwc_offense("untouched", "DUI", 900),
        pwc_offense("moved", "DUI", 400),
        {"caseno": "timeless"},
    ]
    table.merge(
        normalize_feed(
            raw(spark, PWC, *history, pwc_offense("same year", "DUI", 300)), PWC
        ),
        NOW,
    )
    unchanged_files = {
        path for path in table.read().inputFiles() if "period=2025" not in path
    }
    for days_ago, label in [(200, "LARCENY"), (2, "ARSON"), (600, "DUI")]:
        table.merge(
            normalize_feed(raw(spark, PWC, pwc_offense("moved", label, days_ago)), PWC),
            NOW,
        )

    actual = collect_sorted(table.read(), "incident_key", "occurred_at")
    assert [occurred_at for _, occurred_at in actual] == [
        ago(2),
        ago(300),
        None,
        ago(900),
    ]
    assert (table.totals()["rows"], table.totals()["pwc_severity"]) == (
        4,
        6 + 2 + 1 + 2,
    )
    (recent_file,) = table.read(since=ago(90)).inputFiles()
    assert len(set(table.read().inputFiles()) - {*unchanged_files, recent_file}) == 1
    count_facts_by_source(table.read()).explain()
    assert "Join" not in capsys.readouterr().out


def test_crash_between_fact_and_index_writes_creates_no_duplicates(spark, folder):
    def merge_offense(target_dir, label, days_ago):
        FactTable(target_dir).merge(
            normalize_feed(raw(spark, PWC, pwc_offense("a", label, days_ago)), PWC), NOW
        )

    merge_offense(folder, "DUI", 400)
    merge_offense(folder, "LARCENY", 300)
    with pytest.raises(SimulatedCrash):
        merge_offense(
            FaultInjectingFolder(spark, folder.path, (folder / "key_index").path),
            "ARSON",
            200,
        )
    merge_offense(folder, "MURDER", 100)
    assert collect_sorted(
        FactTable(folder).read(), "occurred_at", "last_changed_load"
    ) == [(ago(100), 4)]


def test_load_replaces_preexisting_facts_and_is_idempotent(spark, folder):
    preliminary = {
        "incident_key": "pwc-a",
        "jurisdiction": "pwc",
        "severity_weight": 10,
        "city": "ALDERBY",
    }
    stored_df = facts(
        spark,
        *(
            row | {"loaded_at": ago(30)}
            for row in ({"incident_key": "dc-old"}, preliminary)
        ),
    )
    raw_df = raw(spark, PWC, pwc_offense("a", "DUI", 40), pwc_offense("b", "DUI", 2))
    warehouse = Warehouse(folder, InitialState({PWC: raw_df}, facts=stored_df))

    for as_of, full_load in [(NOW, False), (ago(-1), False), (ago(-2), True)]:
        assert warehouse.load(as_of, full=full_load) == {"dc": 1, "pwc": 2, "total": 3}
        loaded_df = warehouse.facts.read()
        assert collect_sorted(
            loaded_df,
            "incident_key",
            "severity_weight",
            "city",
            "loaded_at",
            load_action(),
        ) == [
            ("dc-old", 3, None, ago(30), "kept"),
            ("pwc-a", 2, None, ago(30), "replaced"),
            ("pwc-b", 2, None, NOW, "inserted"),
        ]


def test_full_load_does_not_shuffle_retained_facts_by_key(
    spark, folder, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    original_write = monthly.MonthlyTable.write
    shuffle_record_counts = []

    def write_with_metrics(table, df, /, *args, **kwargs):
        shuffle_record_counts.extend(collect_plan_metrics(df, "shuffleRecordsWritten"))
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(monthly.MonthlyTable, "write", write_with_metrics)
    table = FactTable(
        folder, adopted=facts(spark, {"incident_key": "pwc-a"}, *[{}] * 500)
    )
    table.reload(
        normalize_feed(
            raw(spark, PWC, pwc_offense("a", "DUI", 40), pwc_offense("b", "DUI", 2)),
            PWC,
        ),
        NOW,
    )

    assert collect_sorted(table.read().groupBy(load_action()).count()) == [
        ("inserted", 1),
        ("kept", 500),
        ("replaced", 1),
    ]
    assert 0 < sum(shuffle_record_counts) < 20
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "period=2026"
    }


@pytest.mark.parametrize(
    ("flaw", "rule"),
    [
        ({"incident_key": "k0000"}, "fact_key"),
        ({"offense_category": None}, "fact_required"),
    ],
)
def test_blocking_constraint_violation_prevents_publishing(spark, folder, flaw, rule):
    table = FactTable(folder, adopted=facts(spark, {}, flaw))
    with pytest.raises(ConstraintViolation, match=rule):
        table.reload(
            normalize_feed(raw(spark, PWC, pwc_offense("a", "DUI", 2)), PWC), NOW
        )
    assert table.load_count() == 0


def test_rollup_view_reflects_replaced_fact_view(spark):
    register_views(facts(spark, {}))
    facts(
        spark, {}, {}, {"area_name": ""}, {"occurred_at": None}
    ).createOrReplaceTempView(FACT_VIEW)
    assert collect_sorted(
        spark.table(DAILY_COUNTS_VIEW), "area_name", "incident_count"
    ) == [(None, 2), ("", 1)]


def test_source_counts_include_total_even_for_empty_input(spark):
    assert collect_sorted(count_facts_by_source(facts(spark))) == [(None, 0)]
    assert collect_sorted(
        count_facts_by_source(facts(spark, {}, {"jurisdiction": ""}))
    ) == [(None, 2), ("", 1), ("dc", 1)]
