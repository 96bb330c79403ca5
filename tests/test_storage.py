"""Tests for the warehouse, CSV exports and the shared scratch directory."""

import shutil
from itertools import product
from unittest.mock import Mock

import pytest
from rankcast.schemas import DOUBLE, INT, STRING, schema
from rankcast.sources.retention import find_unreferenced_folders
from rankcast.sources.scratch import new_scratch_path, get_scratch_dir
from rankcast.sources.tables import create_local_df
from rankcast.sources.warehouse import Table, Warehouse
from tests.compare import assert_same_rows, to_sorted_tuples

NOTES_TABLE = Table(
    "notes", schema(name=STRING, year=INT, value=INT), ("year",), bucket_by="name"
)
STORED_ROWS = [("a", 2023, 1), ("a", 2024, 2), ("b", 2024, 3), (None, 2024, 4)]


@pytest.fixture
def notes(spark, warehouse):
    """Seed the notes table and return a factory for DataFrames with its schema."""
    with warehouse.begin() as transaction:
        transaction.append(
            NOTES_TABLE, create_local_df(spark, STORED_ROWS, NOTES_TABLE.schema)
        )
    return lambda *rows: create_local_df(spark, rows, NOTES_TABLE.schema)


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(NOTES_TABLE).schema == NOTES_TABLE.schema
    assert warehouse.read(NOTES_TABLE).isEmpty()


def test_failed_transaction_rolls_back(warehouse, notes):
    with pytest.raises(ConnectionError), warehouse.begin() as transaction:
        transaction.replace(NOTES_TABLE, notes(("c", 2024, 5)))
        transaction.marks["done"] = True
        raise ConnectionError
    assert_same_rows(warehouse.read(NOTES_TABLE), STORED_ROWS)
    assert warehouse.mark("done") is None
    assert len(find_unreferenced_folders(warehouse)) == 1


def test_reader_has_snapshot_isolation_during_partition_overwrite(warehouse, notes):
    before_df = warehouse.read(NOTES_TABLE)
    with warehouse.begin() as transaction:
        transaction.replace_partitions(NOTES_TABLE, notes(("a", 2023, 9)))
    assert_same_rows(before_df, STORED_ROWS)
    assert_same_rows(warehouse.read(NOTES_TABLE), [("a", 2023, 9), *STORED_ROWS[1:]])


def test_merge_updates_and_deletes_keys_and_preserves_bucket_count(
    spark, warehouse, notes
):
    untouched_files = {
        file for file in warehouse.read(NOTES_TABLE).inputFiles() if "year=2023" in file
    }
    changed_keys_df = notes(("a", 2024, 0), (None, 2024, 0)).drop("value")
    with Warehouse(spark, warehouse.location, buckets=97).begin() as transaction:
        transaction.merge(NOTES_TABLE, notes((None, 2024, 7)), changed_keys_df)
    assert to_sorted_tuples(warehouse.read(NOTES_TABLE)) == [
        (None, 2024, 7),
        ("a", 2023, 1),
        ("b", 2024, 3),
    ]
    assert untouched_files < set(warehouse.read(NOTES_TABLE).inputFiles())


def test_compaction_preserves_rows_and_reduces_file_count(warehouse, notes):
    with warehouse.begin() as transaction:
        transaction.append(NOTES_TABLE, notes(*STORED_ROWS))
        uncompacted_df = transaction.read(NOTES_TABLE)
        transaction.compact(NOTES_TABLE, max_folders=1)
    assert_same_rows(warehouse.read(NOTES_TABLE), STORED_ROWS * 2)
    assert len(warehouse.read(NOTES_TABLE).inputFiles()) < len(
        uncompacted_df.inputFiles()
    )


def test_only_replaced_partitions_are_unreferenced(warehouse, notes):
    with warehouse.begin() as transaction:
        transaction.replace_partitions(NOTES_TABLE, notes(("a", 2023, 9)))
    (replaced_folder,) = find_unreferenced_folders(warehouse)
    assert replaced_folder.endswith("year=2023")
    shutil.rmtree(replaced_folder)
    assert find_unreferenced_folders(warehouse) == []
    assert_same_rows(warehouse.read(NOTES_TABLE), [("a", 2023, 9), *STORED_ROWS[1:]])


def test_second_concurrent_commit_is_rejected(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_read_rejects_schema_mismatch(warehouse, notes):
    with pytest.raises(ValueError, match="other columns"):
        warehouse.read(Table(NOTES_TABLE.name, schema(name=STRING)))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
