"""Tests for warehouse table operations and their atomic, exactly-once write guarantees."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, expr, raise_error, when

from spinmart.maintenance.deletion import delete_matching_rows, delete_where
from spinmart.sources.filesystem import StoragePath
from spinmart.sources.warehouse import MergedBatchError, Warehouse
from tests.support import columns, cut_off, list_data_files, collect_sorted_rows


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


def inject_failure(df):
    return df.select(
        when(col("id") == 2, raise_error("no such luck"))
        .otherwise(col("id"))
        .alias("id")
    )


def ids(warehouse, table_name="numbers"):
    return [
        row_id
        for (row_id,) in collect_sorted_rows(warehouse.read(table_name).select("id"))
    ]


def test_create_fails_if_table_exists_and_drop_is_idempotent(
    spark, warehouse, tmp_path
):
    warehouse.append("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        warehouse.create("numbers", spark.range(3).schema)
    warehouse.drop("numbers")
    warehouse.drop("numbers")
    assert not warehouse.exists("numbers")
    assert not list(tmp_path.rglob("*.parquet"))


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id, batch_df in [
        ("a", spark.range(2)),
        ("a", spark.range(9)),
        ("b", spark.range(5, 6)),
    ]:
        warehouse.append("numbers", batch_df, batch_id)
    assert ids(warehouse) == [0, 1, 5]
    assert (
        collect_sorted_rows(warehouse.read_batch("numbers", "b"))
        == collect_sorted_rows(warehouse.read_batches("numbers", ["b"]))
        == [(5,)]
    )


def test_failed_append_is_rolled_back(spark, warehouse, tmp_path):
    with pytest.raises(SparkRuntimeException, match="no such luck"):
        warehouse.append(
            "numbers", inject_failure(spark.range(0, 4, numPartitions=1)), "a"
        )
    assert (
        ids(warehouse)
        == warehouse.batches("numbers")
        == list(tmp_path.rglob("*.parquet"))
        == []
    )


def test_uncommitted_rows_are_not_visible(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    with warehouse.pending("numbers", spark.range(5, 9), "b"):
        spark.catalog.refreshTable(warehouse.qualified("numbers"))
        assert ids(warehouse) == [0]


def test_replace_from_same_table_preserves_committed_batch_ids(spark, warehouse):
    warehouse.append("numbers", spark.range(4), "a")
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 1"))
    warehouse.append("numbers", spark.range(4), "a")
    assert ids(warehouse) == [2, 3]
    assert warehouse.root.names() == ["numbers"]
    with pytest.raises(MergedBatchError):
        warehouse.read_batch("numbers", "a")


def test_append_retry_overwrites_orphan_files_from_crashed_attempt(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, cut_off(warehouse, "commit", "numbers"):
        patch.setattr(StoragePath, "remove", lambda path: None)
        warehouse.append("numbers", spark.range(0, 3, numPartitions=3), "a")
    assert len(list_data_files(warehouse)) == 3
    warehouse.append("numbers", spark.range(0, 3, numPartitions=1), "a")
    assert (ids(warehouse), len(list_data_files(warehouse))) == ([0, 1, 2], 1)


def test_delete_rewrites_only_affected_files_and_preserves_batch_membership(
    spark, warehouse
):
    for batch_id, start in (("a", 0), ("b", 4)):
        warehouse.append(
            "numbers", spark.range(start, start + 4, numPartitions=2), batch_id
        )
    files_before = list_data_files(warehouse)
    delete_where(warehouse, "numbers", expr("id = 2 OR id > 3"))
    assert (
        len(files_before & list_data_files(warehouse)),
        len(list_data_files(warehouse)),
    ) == (1, 2)
    assert collect_sorted_rows(warehouse.read_batch("numbers", "a")) == [
        (0,),
        (1,),
        (3,),
    ]
    assert warehouse.batches("numbers") == ["a", "b"]


@pytest.mark.parametrize(
    ("method", "table"),
    [("mark", "numbers__patch"), ("_add_partitions", "numbers"), ("mark", "numbers")],
)
def test_interrupted_delete_with_idempotency_key_is_applied_exactly_once(
    spark, warehouse, method, table
):
    warehouse.append(
        "numbers", spark.range(0, 8, numPartitions=4).selectExpr("id % 2 AS id")
    )
    delete_counts_df = columns(spark, "id count", [(1, 3), (7, 1)])
    with cut_off(warehouse, method, table):
        delete_matching_rows(warehouse, "numbers", delete_counts_df, "once")
    reopened = Warehouse(spark, f"{warehouse.database}_again", str(warehouse.root))
    assert ids(reopened) == [0, 0, 0, 0, 1]
    delete_matching_rows(reopened, "numbers", delete_counts_df, "once")
    assert ids(reopened) == [0, 0, 0, 0, 1]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.append("numbers", spark.range(0, 4, numPartitions=1))
    with pytest.raises(SparkRuntimeException, match="no such luck"):
        warehouse.replace("numbers", inject_failure(warehouse.read("numbers")))
    assert ids(warehouse) == [0, 1, 2, 3]


def test_interrupted_table_swap_is_rolled_back_on_reopen(spark, warehouse, monkeypatch):
    original_rename = warehouse._rename

    def rename_then_crash(name, new_name):
        original_rename(name, new_name)
        raise SimulatedCrash

    warehouse.append("numbers", spark.range(2))
    monkeypatch.setattr(warehouse, "_rename", rename_then_crash)
    monkeypatch.setattr(warehouse, "_settle_replacement", lambda name: None)
    with pytest.raises(SimulatedCrash):
        warehouse.replace("numbers", spark.range(7, 9))
    assert ids(Warehouse(spark, warehouse.database)) == [0, 1]


def test_overwrite_replaces_only_partitions_present_in_input(spark, warehouse):
    first_day = date(2020, 1, 1)
    second_day = date(2020, 2, 1)
    for rows in ([(1, first_day), (2, second_day), (3, None)], [(4, second_day)]):
        warehouse.write_partitions(
            "numbers", columns(spark, "id day", rows), ["day"], overwrite=True
        )
    assert ids(warehouse) == [1, 3, 4]


def test_reopen_recovers_tables_missing_from_catalog_and_ignores_unrelated_directories(
    spark, warehouse
):
    warehouse.append("numbers", spark.range(2), "a")
    warehouse.write_partitions(
        "dated",
        columns(spark, "id day", [(7, date(2020, 1, 1))]),
        ["day"],
        overwrite=False,
    )
    spark.range(1).write.parquet(str(warehouse.root / "foreign"))

    reopened = Warehouse(spark, f"{warehouse.database}_again", str(warehouse.root))
    assert (ids(reopened), ids(reopened, "dated"), reopened.batches("numbers")) == (
        [0, 1],
        [7],
        ["a"],
    )
    reopened.replace("numbers", spark.range(5, 6))
    for name in ("dated", "foreign"):
        reopened.drop(name)
    assert reopened.root.names() == ["foreign", "numbers"]


@pytest.mark.parametrize("name", ["../up", "a.b", "a`b", "_hidden"])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="form"):
        warehouse.drop(name)
