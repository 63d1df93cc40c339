from datetime import timedelta
from functools import partial
from threading import Barrier

import pytest

from tests.support import land, create_bigint_df, settings, collect_sorted
from touchline.schemas import define_table
from touchline.session import run_concurrently
from touchline.sources.folder import TableFolder
from touchline.sources.warehouse import (
    Warehouse,
    WriteConflict,
    get_weeks_between_horizons,
    collect_week_partitions,
)

SCORES = define_table("scores", "gameweek bigint, points bigint", key="gameweek")
OTHER_TABLE = define_table("other", SCORES.ddl)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def scores(spark):
    return lambda *rows: create_bigint_df(spark, "gameweek points", rows)


def test_transaction_commits_tables_atomically(warehouse, scores):
    with warehouse.change() as txn:
        txn.replace(SCORES, scores((1, 10)))
        txn.append(OTHER_TABLE, txn.read(SCORES))
        assert collect_sorted(warehouse.read(SCORES)) == []
    assert (
        collect_sorted(warehouse.read(SCORES))
        == collect_sorted(warehouse.read(OTHER_TABLE))
        == [(1, 10)]
    )


def test_snapshot_is_isolated_from_later_commits(warehouse, scores):
    with warehouse.change() as txn:
        txn.replace(SCORES, scores((1, 10)))
    snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace(SCORES, scores((2, 20)))
    assert collect_sorted(snapshot.read(SCORES)) == [(1, 10)]
    assert collect_sorted(warehouse.read(SCORES)) == [(2, 20)]


def test_failed_transaction_is_not_committed(warehouse, scores):
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.replace(SCORES, scores((1, 10)))
        raise InterruptedError
    assert warehouse.snapshot().version == 0


def test_write_conflict_aborts_entire_transaction(warehouse, scores):
    with pytest.raises(WriteConflict), warehouse.change() as txn:
        txn.replace(SCORES, scores((1, 10)))
        txn.replace(OTHER_TABLE, scores((1, 10)))
        with warehouse.change() as concurrent_txn:
            concurrent_txn.replace(SCORES, scores((2, 20)))
    assert collect_sorted(warehouse.read(SCORES)) == [(2, 20)]
    assert collect_sorted(warehouse.read(OTHER_TABLE)) == []


def test_concurrent_writes_to_different_tables_all_commit(spark, warehouse, scores):
    tables = [define_table(f"table_{i}", SCORES.ddl) for i in range(8)]
    commit_barrier = Barrier(len(tables), timeout=300)

    def write_table(table):
        with warehouse.change() as txn:
            txn.replace(table, scores((1, 10)))
            commit_barrier.wait()

    run_concurrently(spark, *(partial(write_table, table) for table in tables))
    snapshot = warehouse.snapshot()
    assert snapshot.version == len(tables)
    assert all(collect_sorted(snapshot.read(table)) == [(1, 10)] for table in tables)


def test_append_to_adopted_table_leaves_source_unchanged(
    spark, tmp_path, warehouse, scores
):
    land(tmp_path, SCORES, [{"gameweek": 1, "points": 10}])
    source = TableFolder(spark, str(tmp_path))
    warehouse.adopt(source, [SCORES, OTHER_TABLE])
    with warehouse.change() as txn:
        txn.append_missing(SCORES, scores((1, 11), (2, 20)))
    warehouse.adopt(source, [SCORES])
    assert collect_sorted(warehouse.read(SCORES)) == [(1, 10), (2, 20)]
    assert collect_sorted(warehouse.read(OTHER_TABLE)) == []
    assert collect_sorted(source.read(SCORES)) == [(1, 10)]


def test_adopt_fails_for_invalid_source_path(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match="no stored tables"):
        warehouse.adopt(TableFolder(spark, str(tmp_path / "mistyped")))


def test_append_compacts_table_at_folder_limit(warehouse, scores, monkeypatch):
    monkeypatch.setattr("touchline.sources.warehouse.MAX_FOLDERS", 3)
    rows = [(week, 0) for week in range(6)]
    with warehouse.change() as txn:
        for row in rows:
            assert collect_sorted(txn.append(SCORES, scores(row))) == [row]
    assert len(txn.folders[SCORES.name]) == 3
    assert collect_sorted(warehouse.read(SCORES)) == rows


def test_reads_latest_record_per_key_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("touchline.sources.warehouse.MAX_FOLDERS", 3)
    table = define_table(
        "last", "id bigint, fetched_at bigint, seq bigint", "id", newest_wins=True
    )
    observed = []
    with warehouse.change() as txn:
        for row in [(1, 5, 1), (1, 4, 2), (1, 5, 3), (2, 1, 4)]:
            txn.append(table, create_bigint_df(spark, "id fetched_at seq", [row]))
            observed.append([seq for (seq,) in collect_sorted(txn.read(table), "seq")])
    assert observed == [[1], [1], [3], [3, 4]]
    assert spark.read.parquet(*txn.folders[table.name]).count() == 2


def test_horizon_change_returns_affected_week_partitions():
    expected = {
        (3, 3): set(),
        (5, 3): {4, 5},
        (-1, 1): {1},
        (37, 40): {38, 0},
        (40, 40): set(),
    }
    assert {
        horizons: get_weeks_between_horizons(*horizons) for horizons in expected
    } == expected


def test_rewrites_only_changed_gameweek_partitions(warehouse, scores):
    initial_df = scores((-1, 0), (1, 10), (2, 20), (3, 30), (99, 0))
    with warehouse.change() as txn:
        txn.replace(SCORES, initial_df)
        txn.replace_gameweeks(SCORES, initial_df, weeks=[2])
    folders_before = set(txn.folders[SCORES.name])

    updated_rows = [(-1, 0), (1, 10), (2, 21), (4, 40), (99, 1)]
    with warehouse.change() as txn:
        changed_partitions = collect_week_partitions(
            scores((2, 0), (3, 0), (4, 0), (99, 0))
        )
        txn.replace_gameweeks(SCORES, scores(*updated_rows), changed_partitions)
    assert collect_sorted(warehouse.read(SCORES)) == updated_rows
    unchanged_folders = folders_before.intersection(txn.folders[SCORES.name])
    assert [folder.rpartition("/")[2] for folder in unchanged_folders] == ["week=1"]


def test_unreferenced_folders_expire_after_retention_period(warehouse, scores):
    written_folders = []
    for week in (1, 2, 3):
        with warehouse.change() as txn:
            txn.replace(OTHER_TABLE, scores((week, 0)))
            txn.replace_gameweeks(SCORES, scores((week, 0)), weeks=[week])
        written_folders += txn.folders[OTHER_TABLE.name]
    assert warehouse.expired_folders(keep=timedelta(0)) == sorted(written_folders[:2])
    with warehouse.change() as open_txn:
        open_txn.replace(OTHER_TABLE, scores())
        assert warehouse.expired_folders(keep=timedelta(hours=1)) == []


def test_timestamps_are_preserved_across_session_time_zones(spark, warehouse):
    table = define_table("times", "moment timestamp")
    time_zone_conf = {"spark.sql.session.timeZone": "Asia/Kolkata"}
    with settings(spark, time_zone_conf), warehouse.change() as txn:
        txn.replace(table, spark.sql("SELECT timestamp_micros(1234567) AS moment"))
    assert collect_sorted(warehouse.read(table).selectExpr("unix_micros(moment)")) == [
        (1234567,)
    ]
