"""Tests for atomic table commits and scratch storage shared by all executors."""

from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from blotter.functions.calendar import timestamp_ntz_literal
from blotter.operators.frames import local_frame
from blotter.storage import table as tables
from blotter.storage.files import Journal
from blotter.storage.monthly import MonthlyTable
from blotter.storage.scratch import get_shared_folder
from blotter.storage.table import Table
from tests.builders import NOW, sum_stage_metric, collect_sorted

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return partial(local_frame, spark, SCHEMA)


def test_upsert_replaces_by_key_with_snapshot_isolation(folder, rows):
    table = Table(folder, SCHEMA, ["key"])
    assert collect_sorted(table.read()) == []
    table.replace(rows([("a", 1), ("b", 1), (None, 1)]))
    snapshot_df = table.read()
    table.upsert(rows([("a", 2), (None, 2), ("c", 2)]))
    table.upsert(rows([("a", 3)]), notes={"step": 3})

    assert collect_sorted(table.read()) == [(None, 2), ("a", 3), ("b", 1), ("c", 2)]
    assert collect_sorted(table.rows_for(rows([("a", 0), (None, 0), ("z", 0)]))) == [
        (None, 2),
        ("a", 3),
    ]
    assert collect_sorted(snapshot_df) == [(None, 1), ("a", 1), ("b", 1)]
    assert Table(folder, SCHEMA).notes() == {"step": 3}


def test_merging_parts_preserves_rows(folder, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = Table(folder, SCHEMA, ["key"])
    for value in range(5):
        table.upsert(rows([("always", value), (f"only {value}", value)]))
    assert collect_sorted(table.read()) == [
        ("always", 4),
        *((f"only {value}", value) for value in range(5)),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2


def test_compaction_preserves_rows_and_metadata(folder, rows):
    table = Table(folder, SCHEMA, ["key"])
    table.replace(rows([("a", 1), (None, 1)]))
    table.upsert(rows([(None, 2), ("b", 2)]), notes={"step": 2})
    table.compact()
    assert (collect_sorted(table.read()), table.notes()) == (
        [(None, 2), ("a", 1), ("b", 2)],
        {"step": 2},
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1


def test_rows_that_fail_audit_are_not_committed(folder, rows):
    table = Table(folder, SCHEMA)
    table.replace(rows([("a", 1)]))
    with pytest.raises(ValueError, match="refused"):
        table.replace(rows([("b", 2)]), audit=Mock(side_effect=ValueError("refused")))
    assert collect_sorted(table.read()) == [("a", 1)]


def test_journal_ignores_uncommitted_entries_and_rejects_duplicate_names(
    folder, tmp_path
):
    journal = Journal(folder)
    journal.append({"step": 1})
    (tmp_path / "draft-of-a-stopped-run").write_text('{"step"')
    assert journal.latest() == {"step": 1}
    with pytest.raises(FileExistsError):
        journal.add(journal.names()[0], {"step": 2})


def test_journal_returns_latest_entry_at_any_length(folder):
    journal = Journal(folder / "with space")
    assert (journal.latest(), journal.names()) == (None, [])
    for step in range(1, 19):
        journal.append({"step": step})
        assert (journal.latest(), len(journal.names())) == ({"step": step}, step)


def cluster_session(shared_path):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = shared_path
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")
    assert get_shared_folder(session).path == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_session(None))


def test_read_since_skips_earlier_parquet_pages(spark, folder):
    table = MonthlyTable(folder, "time timestamp_ntz", "time")
    two_weeks_df = spark.range(120_000).select(
        (timestamp_ntz_literal(NOW) - col("id") * timedelta(seconds=10)).alias("time")
    )
    table.publish(table.write(two_weeks_df)[0], {})
    today_df = table.read(since=NOW)

    assert (len(table.read().inputFiles()), today_df.count()) == (1, 18 * 360 + 1)
    assert sum_stage_metric(spark, "inputRecords", today_df.collect) <= 40_000


def test_read_since_includes_rows_from_files_without_day_column(spark, folder):
    table = MonthlyTable(folder, "time timestamp_ntz", "time")
    local_frame(spark, "time timestamp_ntz", [[NOW]]).write.parquet(
        (folder / "older").path
    )
    table.publish({202606: "older"}, {})
    assert collect_sorted(table.read(since=NOW)) == [(NOW,)]
