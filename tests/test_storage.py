"""Tests for scratch storage, versioned tables, partition layouts and the warehouse."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.schemas import TRANSACTIONS
from riskloom.sources import layouts, versioned
from riskloom.sources.scratch import materialize, get_shared_root
from riskloom.sources.tables import read_transactions
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    payment,
    make_transactions_df,
    count_scanned_rows,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def corrupt_other_partitions(path, should_keep):
    """Corrupt the Parquet files rejected by `should_keep`, so that reading one fails the test."""
    files_to_corrupt = [
        file for file in Path(path).glob("*/*.parquet") if not should_keep(file)
    ]
    assert files_to_corrupt
    for file in files_to_corrupt:
        file.write_bytes(b"not parquet")


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_upsert_replaces_by_key_and_preserves_earlier_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 1)), step=1, source="start")
    snapshot_df = table.read()
    table.upsert(make_key_value_df(spark, ("b", 2), ("c", 2)), step=2)
    table.upsert(make_key_value_df(spark, ("c", None)))

    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert_rows_equal(reopened.read(), [("a", 1), ("b", 2), ("c", None)])
    assert_rows_equal(reopened.last_written(), [("c", None)])
    assert reopened.current.progress == {"step": 2, "source": "start"}
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2), step=1)
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, step=2)
    assert (table.read().count(), table.current.progress) == (2, {"step": 1})


def test_incremental_and_full_compaction_preserve_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_FOLD", 2)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for step in range(7):
        table.upsert(make_key_value_df(spark, (str(step % 4), step)))
    expected = [("0", 4), ("1", 5), ("2", 6), ("3", 3)]
    assert list(table.current.folders.values()) == [4, 2, 1]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert len(table.current.folders) == 1
    assert table.expire() == [] and len(list(tmp_path.glob("rows-*"))) == 1
    assert_rows_equal(table.read(), expected)


def test_customer_lookup_reads_single_partition(spark, odd_dir, tmp_path):
    df = read_transactions(spark, odd_dir)
    path = str(tmp_path / "facts")
    layouts.write_hash_partitioned(df, "customer_id", path)
    corrupt_other_partitions(
        path, lambda file: "C1" in pq.read_table(file)["customer_id"].to_pylist()
    )
    expected = df.filter("customer_id = 'C1'").collect()
    keys_df = make_df(spark, "customer_id string", ["C1", "C1", None])
    assert_rows_equal(layouts.read_by_values(spark, path, ["C1"]), expected)
    assert_rows_equal(layouts.read_matching_rows(path, keys_df), expected)


def test_lookup_across_all_partitions_skips_most_rows(spark, tmp_path):
    df = spark.range(400_000).selectExpr("md5(string(id % 20000)) AS customer_id")
    keys_df = spark.range(150).selectExpr("md5(string(id)) AS customer_id")
    layouts.write_hash_partitioned(
        df, "customer_id", str(tmp_path / "facts"), buckets=2
    )
    matched_df = layouts.read_matching_rows(str(tmp_path / "facts"), keys_df)
    assert matched_df.count() == 3000 and count_scanned_rows(matched_df) < 100_000


def test_date_range_read_prunes_month_partitions(spark, odd_dir, tmp_path):
    df = read_transactions(spark, odd_dir)
    path = str(tmp_path / "facts")
    layouts.write_date_partitioned(df, "transaction_date", path)
    assert spark.read.parquet(path).count() == df.count()
    corrupt_other_partitions(path, lambda file: file.parent.name == "month=2024-03-01")
    result_df = layouts.read_date_range(
        spark, path, date(2024, 3, 2), date(2024, 3, 10)
    ).drop("day")
    in_range = "to_date(transaction_date) BETWEEN '2024-03-02' AND '2024-03-10'"
    assert_rows_equal(result_df, df.filter(in_range).collect())


def test_warehouse_facts_are_partitioned_by_month_and_sorted_by_customer(
    spark, tmp_path
):
    rows = [
        payment(n, f"2024-0{1 + n % 2}-05", customer_id=f"C{n * 7 % 30}")
        for n in range(90)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_tables()
    warehouse.append(
        TRANSACTIONS, make_transactions_df(spark, rows), datetime(2024, 8, 1)
    )
    files = list(tmp_path.glob("fact_transactions/*/*/*.parquet"))
    assert {file.parent.name for file in files} == {
        "month=2024-01-01",
        "month=2024-02-01",
    }
    for file in files:
        customer_ids = pq.read_table(file)["customer_id"].to_pylist()
        assert customer_ids == sorted(customer_ids)


def test_reopened_warehouse_reads_current_rows(spark, tmp_path):
    location = str(tmp_path / "the bank's data")
    now = datetime(2024, 8, 1)
    warehouse = Warehouse(spark, location)
    for rows in ([payment(1, "2024-01-01")], [payment(2, "2024-02-01"), payment(3)]):
        warehouse.drop_tables()
        warehouse.create_tables()
        warehouse.append(TRANSACTIONS, make_transactions_df(spark, rows), now)
    stored_df = Warehouse(spark, location).read(TRANSACTIONS)
    assert_rows_equal(
        stored_df.select("transaction_id", "created_at"), [("2", now), ("3", now)]
    )
