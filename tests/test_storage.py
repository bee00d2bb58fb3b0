from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import crash_before_commit, get_final_plan, collect_rows
from vitrine.operators.frames import literal_rows
from vitrine.storage.journal import CommitLog
from vitrine.storage.scratch import materialize, get_checkpoint_folder
from vitrine.storage.warehouse import MissingTableError

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("marts", "nothing").read()


def test_overwrite_can_read_from_target_table(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    previous_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_rows(table.read()) == [(10,), (11,)]
    assert collect_rows(previous_df) == [(0,), (1,)]
    assert len(table.superseded()) == 1


def test_failed_write_or_commit_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made-up failure'), id) AS id"
            )
        )
    with crash_before_commit("numbers"), pytest.raises(OSError):
        table.replace(spark.range(5), batch="next")
    assert collect_rows(table.read()) == [(0,), (1,)] and not table.has_applied("next")


def test_append_with_same_batch_id_overwrites_batch(spark, warehouse):
    table = warehouse.table("raw", "log")
    for batch_id, start in (("a", 0), ("b", 10), ("a", 20)):
        table.append(spark.range(start, start + 1), batch_id)
    assert collect_rows(table.read()) == [(10,), (20,)]


def test_micro_batch_replay_after_compaction_is_idempotent(spark, warehouse):
    table = warehouse.table("live", "alerts")
    for batch_id in range(2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    for batch_id in range(1, 3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_rows(table.read()) == [(0,), (1,), (2,)]


def test_streaming_appends_are_auto_compacted_only_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr("vitrine.storage.warehouse.MOST_LOOSE_BATCHES", 2)
    table = warehouse.table("live", "alerts")
    for batch_id in (0, 1, 2, 3, 4, 4):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        collect_rows(table.read()) == list(zip(range(5)))
        and len(table.superseded()) == 6
    )


def test_commit_log_returns_latest_entry(warehouse):
    commit_log = CommitLog(warehouse.root / "journal")
    assert commit_log.latest() is None
    for number in range(18):
        commit_log.add({"number": number})
        assert commit_log.latest() == {"number": number}
    assert [entry["number"] for entry in commit_log.entries()] == list(range(18))


def test_dynamic_partition_overwrite_and_pruning(spark, warehouse):
    table = warehouse.table("marts", "months")
    table.replace_partitions(
        literal_rows(spark, [(JANUARY, 1), (FEBRUARY, 2)], "month date, n int"), "month"
    )
    table.replace_partitions(
        literal_rows(spark, [(FEBRUARY, 3)], "month date, n int"), "month"
    )
    assert collect_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 3)]
    assert "PartitionFilters: [isnotnull(month" in get_final_plan(
        table.read().filter("month = '2023-01-01'")
    )

    warehouse.publish("marts", "published_marts")
    assert collect_rows(spark.table("published_marts.months")) == collect_rows(
        table.read()
    )


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_folder(spark).path.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_local_session_sets_default_checkpoint_folder_once():
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert [
        get_checkpoint_folder(local_session).path,
        get_checkpoint_folder(local_session).path,
    ] == [folders[1]] * 2
