"""Tests comparing loads with a row-by-row Python reference implementation."""

from datetime import datetime

import pytest
from riskloom.jobs.history_load import load_history, load_strict
from riskloom.plans.delivery import type_violations
from riskloom.schemas import BUREAU, DATASETS, PREDICTIONS, PROFILES
from riskloom.sources.tables import read_raw_datasets, read_table
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_rows_equal, collect_column, payment, source_rows

JULY = datetime(2024, 7, 1)
AUGUST = datetime(2024, 8, 1)


def count_verdicts(records, *verdicts):
    return [
        sum(record.verdict in verdict.split("+") for record in records)
        for verdict in verdicts
    ]


def count_distinct_customers(rows_by_key):
    return len({row["customer_id"] for row in rows_by_key.values()} - {None})


def make_history_tables(spark, **rows_by_dataset):
    return {
        d: source_rows(spark, d.name, rows_by_dataset.get(d.name, [])) for d in DATASETS
    }


def test_type_violations_match_python_reference(spark, folder):
    expected = [
        (record.record_id, dataset.name, *violation)
        for dataset, records in brute_force.read_delivery(folder).items()
        for record in records
        for violation in record.violations
    ]
    assert_rows_equal(type_violations(spark, folder), expected)


def test_resumed_load_skips_completed_tables_and_quarantines_once(
    spark, odd_dir, tmp_path
):
    written_datasets = []

    def interrupt_on_first_bureau_write(dataset):
        written_datasets.append(dataset)
        if written_datasets == [PROFILES, BUREAU]:
            raise KeyboardInterrupt

    def run_load():
        history = read_raw_datasets(spark, odd_dir)
        warehouse = Warehouse(spark, str(tmp_path))
        return load_history(
            history,
            warehouse,
            f"{tmp_path}/load",
            on_written=interrupt_on_first_bureau_write,
        )

    with pytest.raises(KeyboardInterrupt):
        run_load()
    for report_row in run_load().collect():
        quarantine = VersionedTable(
            spark, f"{tmp_path}/load/quarantine/{report_row.table_name}"
        )
        assert quarantine.read().count() == report_row.rejected
    assert written_datasets == [PROFILES, BUREAU, *DATASETS[1:]]


def test_strict_load_publishes_valid_data_and_preserves_it_after_invalid_load(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    valid_tables = make_history_tables(
        spark,
        customer_profiles=[{"customer_id": "C1"}],
        model_predictions=[{"prediction_id": "P1", "model_features": "{'a': None}"}],
        transaction_data=[payment(1, "2024-01-01"), payment(2, customer_id=None)],
    )
    invalid_tables = make_history_tables(spark, transaction_data=[payment(3)])
    for tables, should_publish in ((valid_tables, True), (invalid_tables, False)):
        report_df = load_strict(tables, warehouse, f"{tmp_path}/{should_publish}")
        assert collect_column(report_df, "published") == [should_publish] * 5
        assert collect_column(report_df, "stored_rows") == [1, 0, 0, 1, 2]
    assert collect_column(warehouse.read(PREDICTIONS), "model_features") == [
        '{"a": null}'
    ]
    invalid_row = spark.read.parquet(f"{tmp_path}/False/fact_transactions").first()
    assert (invalid_row.transaction_id, invalid_row.breaks_reference) == ("3", True)
