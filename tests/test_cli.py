"""End-to-end tests for the CLI commands, invoked as a scheduler or analyst would run them."""

import json
from datetime import datetime

import pytest

from blotter.cli import main
from blotter.cli.snapshots import discover_queries
from blotter.plans.refresh import get_last_run_report
from blotter.publish.email import Outbox
from blotter.sources.feeds import BACKFILL_START, MOCO
from blotter.storage.files import Folder
from blotter.streaming.alerts import AddressBursts
from blotter.warehouse.store import Warehouse
from tests.builders import NOW, ago, facts, responses, collect_sorted, values

MOCO_PAGE = {
    "source": "moco",
    "body": [{"incident_id": "1", "start_date": str(ago(1)), "crimename2": "Arson"}],
}


@pytest.fixture
def printed(spark, tmp_path, capsys):
    """Seed 65 hourly dc thefts and an older moco robbery, and provide a CLI runner that returns stdout lines."""
    thefts = (
        {"occurred_at": ago(hours=hours), "case_number": f"CR-{hours:02d}"}
        for hours in range(65)
    )
    robbery = {
        "jurisdiction": "moco",
        "offense_raw": "ROBBERY",
        "offense_category": "violent",
        "severity_weight": 7,
    }
    incidents_df = facts(spark, *thefts, robbery | {"occurred_at": ago(20)})
    incidents_df.write.parquet(str(tmp_path / "fct_incidents.parquet"))

    def run_command(*args):
        assert (
            main(
                [
                    *args,
                    "--state",
                    str(tmp_path / "state"),
                    "--input",
                    str(tmp_path),
                    f"--as-of={NOW}",
                ]
            )
            == 0
        )
        return [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_daily_commands_end_to_end(spark, folder, tmp_path):
    snapshot_dir, state_dir, site_dir, outbox_dir = (
        str(tmp_path / name) for name in ("snapshot", "state", "site", "outbox")
    )
    responses(spark, MOCO_PAGE, {"source": "pgc", "body": None}).write.parquet(
        f"{snapshot_dir}/feed_responses.parquet"
    )
    common_args = ["--state", state_dir, "--as-of", "2026-06-16T20:00:00+02:00"]

    assert (
        main(["refresh", *common_args, "--input", snapshot_dir, "--output", site_dir])
        == 1
    )
    report_df = get_last_run_report(Warehouse.open(spark, state_dir)).filter(
        "source IN ('moco', 'pgc')"
    )
    assert collect_sorted(report_df) == [
        ("moco", 1, 1, ago(1), 1, 6, 0, 1),
        ("pgc", 0, 0, BACKFILL_START, 0, 0, 1, 1),
    ]
    manifest = json.loads((tmp_path / "site" / "manifest.json").read_text())
    assert (manifest["as_of"], len(manifest["files"])) == (NOW.isoformat(), 6)

    assert main(["status", *common_args]) == 1
    assert main(["compact", *common_args]) == 0
    assert main(["check", *common_args]) == 0
    assert main(["email", *common_args, "--output", outbox_dir]) == 0
    assert main(["card", *common_args, "--output", site_dir]) == 0
    assert values(Outbox(folder / "outbox").read(), "latest_day") == [ago(1).date()]
    assert "1 incident" in (tmp_path / "site" / "share-card.svg").read_text()

    assert main(["snapshot", *common_args, "--output", str(tmp_path / "copy")]) == 0
    restored_warehouse = Warehouse.open(
        spark, str(tmp_path / "new state"), str(tmp_path / "copy")
    )
    assert collect_sorted(
        restored_warehouse.facts.read(), "incident_key", "loaded_at"
    ) == [("moco-1", NOW)]
    assert (
        restored_warehouse.raw(MOCO).count(),
        restored_warehouse.watermarks.of(MOCO),
    ) == (1, ago(1))


def test_check_command_fails_on_blocking_violation(spark, tmp_path):
    facts(spark, {}, {"incident_key": "k0000"}).write.parquet(
        str(tmp_path / "fct_incidents.parquet")
    )
    assert (
        main(["check", "--state", str(tmp_path / "state"), "--input", str(tmp_path)])
        == 1
    )


def test_rewind_resets_future_watermark_but_never_advances_it(spark, tmp_path):
    watermarks = Warehouse.open(spark, str(tmp_path)).watermarks
    watermarks.advance(MOCO, datetime(2216, 6, 1))
    for target_date in ("2026-06-01", "2026-06-10"):
        assert main(["rewind", "moco", target_date, "--state", str(tmp_path)]) == 0
        assert watermarks.of(MOCO) == datetime(2026, 6, 1)


def test_search_filters_sorts_and_paginates(printed):
    rows = [
        line
        for line in printed(
            "search", "THEFT", "washington", "--sort=oldest", "--page=2"
        )
        if "|CR-" in line
    ]
    assert [row.split("|")[1:4] for row in rows] == [
        [str(position), "65", f"CR-0{5 - position}"] for position in range(1, 6)
    ]
    assert (
        sum("|Robbery|" in line for line in printed("search", "--min-severity=7")) == 1
    )


def test_cases_and_brief_commands(printed):
    assert sum("|#CR-6" in line for line in printed("cases", "#cr 6")) == 5
    assert "19incidents" in printed("brief")[0]


def test_trends_command_applies_period_and_filters(printed):
    lines = printed(
        "trends", "--months", "2026-06", "2026-05", "--by=month", "--jurisdiction=moco"
    )
    assert "|2026-05-01|count|0.0|1.0|0.0|0.0|0.0|1.0|" in lines
    assert "|2026-06-01|count|0.0|0.0|0.0|0.0|0.0|0.0|" in lines
    assert not any("property" in line for line in lines)


def test_stream_processes_new_files_after_restart(spark, tmp_path):
    state_dir = str(tmp_path / "state")
    inbox_dir = tmp_path / "inbox"
    for day_offsets in ([1, 5], [3, None]):
        new_rows = (
            {"block_address": "1 MAIN ST", "occurred_at": offset and ago(offset)}
            for offset in day_offsets
        )
        facts(spark, *new_rows).write.parquet(
            str(inbox_dir / "incidents"), mode="append"
        )
        assert (
            main(
                [
                    "stream",
                    "address-bursts",
                    "--state",
                    state_dir,
                    "--inbox",
                    str(inbox_dir),
                ]
            )
            == 0
        )
    assert collect_sorted(
        AddressBursts(Folder(spark, state_dir)).read(), "first_at", "incident_count"
    ) == [(ago(5), 3)]


def test_query_command(spark, tmp_path):
    facts(spark, {}, {"occurred_at": ago(3)}).write.parquet(
        str(tmp_path / "fct_incidents.parquet")
    )
    args = [
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
        f"--as-of={ago(1)}",
    ]
    assert main(["query", "fortnight_series", *args]) == 0
    assert values(spark.read.parquet(str(tmp_path / "out")), "occurred_date") == [
        ago(3).date()
    ]
    with pytest.raises(SystemExit):
        main(["query", "unknown", *args])


def test_help_lists_every_query_with_its_description(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )
