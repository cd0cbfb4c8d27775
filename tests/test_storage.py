"""Tests for warehouse tables and scratch folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stayledger.runtime.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    scratch_scope,
    write_scratch,
)
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import LONG, TEXT, build_schema
from stayledger.sources import warehouse as storage
from stayledger.sources.warehouse import Table
from tests.hotel import create_df, values

KEYED_TABLE = Table("keyed", build_schema(id=LONG, note=TEXT), key=("id",))
LOG_TABLE = Table("log", KEYED_TABLE.schema)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, KEYED_TABLE.schema, rows)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(KEYED_TABLE).schema == KEYED_TABLE.schema
    assert warehouse.read(KEYED_TABLE).isEmpty()


def test_writes_become_visible_atomically_on_commit(warehouse, notes):
    with warehouse.transaction() as transaction:
        transaction.upsert(KEYED_TABLE, notes((1, "a")))
        transaction.append(LOG_TABLE, notes((1, "a")))
        assert values(transaction.read(KEYED_TABLE)) == [(1, "a")]
        assert (
            values(warehouse.read(KEYED_TABLE))
            == values(warehouse.read(LOG_TABLE))
            == []
        )
    assert (
        values(warehouse.read("keyed")) == values(warehouse.read("log")) == [(1, "a")]
    )


def test_failed_transaction_rolls_back_and_old_versions_remain_readable(
    warehouse, notes
):
    for note in "ab":
        with warehouse.transaction() as transaction:
            transaction.replace(LOG_TABLE, notes((1, note)))
    with pytest.raises(InterruptedError), warehouse.transaction() as transaction:
        transaction.replace(LOG_TABLE, notes((1, "c")))
        transaction.bookmarks["seen"] = True
        raise InterruptedError
    assert [
        values(warehouse.snapshot(version).read(LOG_TABLE)) for version in (0, 1, None)
    ] == [[], [(1, "a")], [(1, "b")]]
    assert warehouse.snapshot().bookmarks == {}
    old_version_file, *folders = warehouse.unused_paths()
    assert old_version_file == str(warehouse.version_file(1))
    assert sorted(values(warehouse.spark.read.parquet(*folders))) == [
        (1, "a"),
        (1, "c"),
    ]
    assert warehouse.unused_paths(keep_versions=5) == folders[1:]


def test_second_concurrent_transaction_fails_to_commit(warehouse):
    first = warehouse.begin()
    second = warehouse.begin()
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_exactly_one_concurrent_commit_succeeds(warehouse):
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(transaction.commit)
            for transaction in [warehouse.begin() for _ in range(8)]
        ]
    assert sorted(type(future.exception()).__name__ for future in futures) == [
        "FileExistsError"
    ] * 7 + ["NoneType"]


def test_latest_version_is_found_after_each_commit_and_after_cleanup(warehouse):
    for commit_count in range(20):
        assert warehouse.latest_version() == commit_count
        warehouse.begin().commit()
    for path in warehouse.unused_paths():
        Path(path).unlink()
    assert (warehouse.latest_version(), warehouse.unused_paths(keep_versions=3)) == (
        20,
        [],
    )


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_upserts_keep_latest_value_per_key_across_compactions(
    warehouse, notes, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng, expected = Random(5), {}
    for batch_index, batch_size in enumerate([30, 4, 0, 3, 2, 9, 25, 1]):
        batch = {
            key: rng.choice([None, str(batch_index)])
            for key in rng.sample(range(40), batch_size)
        }
        expected |= batch
        with warehouse.transaction() as transaction:
            transaction.upsert(KEYED_TABLE, notes(*batch.items()))
        assert sorted(values(warehouse.read(KEYED_TABLE))) == sorted(expected.items())
        assert (
            set(values(transaction.read_for(KEYED_TABLE, notes(*batch.items()))))
            >= batch.items()
        )
        assert len(transaction.folders[KEYED_TABLE.name]) <= 2


def test_bucket_count_is_preserved_until_compaction(spark, warehouse, notes, configure):
    for num_partitions, keys in ((3, range(20)), (5, range(10, 30))):
        configure("spark.sql.shuffle.partitions", num_partitions)
        with warehouse.transaction() as transaction:
            transaction.upsert(KEYED_TABLE, notes(*((key, None) for key in keys)))
    assert [folder["buckets"] for folder in transaction.folders[KEYED_TABLE.name]] == [
        3,
        3,
    ]
    with warehouse.transaction() as transaction:
        transaction.compact(KEYED_TABLE)
    assert [
        (folder["buckets"], folder["rows"])
        for folder in transaction.folders[KEYED_TABLE.name]
    ] == [(5, 30)]
    assert not [
        table for table in spark.catalog.listTables("default") if not table.isTemporary
    ]


def test_append_compacts_only_small_folders(warehouse, notes, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    monkeypatch.setattr(storage, "SMALL_FOLDER_ROWS", 5)
    for batch_size in (6, 7, 1, 1, 2, 1):
        with warehouse.transaction() as transaction:
            transaction.append(LOG_TABLE, notes(*[(1, "copy")] * batch_size))
    assert [folder["rows"] for folder in transaction.folders[LOG_TABLE.name]] == [
        6,
        7,
        4,
        1,
    ]
    assert warehouse.read(LOG_TABLE).count() == 18


def test_upsert_writes_only_incoming_rows(warehouse, notes):
    for batch_df in (notes(*((key, "old") for key in range(50))), notes((1, "new"))):
        with warehouse.transaction() as transaction:
            transaction.upsert(KEYED_TABLE, batch_df)
    assert [
        folder["rows"] for folder in warehouse.snapshot().folders[KEYED_TABLE.name]
    ] == [50, 1]


def test_rejects_schema_mismatch_and_unsupported_write_modes(warehouse, notes):
    transaction = warehouse.begin()
    transaction.create(KEYED_TABLE)
    with pytest.raises(ValueError, match="other columns"):
        transaction.create(
            Table(KEYED_TABLE.name, build_schema(id=LONG), KEYED_TABLE.key)
        )
    with pytest.raises(ValueError, match="has a key"):
        transaction.append(KEYED_TABLE, notes())
    with pytest.raises(ValueError, match="has no key"):
        transaction.upsert(LOG_TABLE, notes())


def test_task_retries_do_not_double_count_rows_or_metrics(spark):
    @F.udf("long")
    def fail_on_first_attempt(value):
        if value % 50 == 40 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return value

    result = write_scratch(
        spark.range(100, numPartitions=2).select(
            fail_on_first_attempt("id").alias("id")
        ),
        sum=F.sum("id"),
    )
    assert (result.row_count, result.figures, result.rows.count()) == (
        100,
        {"sum": 4_950},
        100,
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = Path(create_scratch_folder(spark, "outside"))
    with scratch_scope():
        scoped_folders = [
            Path(folder)
            for folder in run_concurrently(
                spark, *[lambda: create_scratch_folder(spark, "inside")] * 2
            )
        ]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and unscoped_folder.parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    assert not any(folder.exists() for folder in scoped_folders)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "step"
        )
