"""Tests for the writes performed by a historical warehouse load."""

import pytest

from riskloom.jobs.history_load import load_history
from riskloom.schemas import DATASETS, PROFILES, TRANSACTIONS
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, payment, make_transactions_df, source_rows


@pytest.fixture(autouse=True)
def every_export_is_large(monkeypatch):
    monkeypatch.setattr("riskloom.jobs.history_load.SMALL_EXPORT_ROWS", 0)


def test_valid_rows_are_written_only_once(spark, tmp_path, writes):
    dirty_rows = [
        payment(0),
        payment(1, amount=5),
        payment("x", customer_id="C9"),
        payment(None),
    ]
    history = {
        dataset: source_rows(spark, dataset.name, []) for dataset in DATASETS
    } | {
        PROFILES: source_rows(spark, PROFILES.name, [{"customer_id": "C1"}]),
        TRANSACTIONS: make_transactions_df(
            spark, [*map(payment, range(1000)), *dirty_rows, payment(None)]
        ),
    }
    report_df = load_history(
        history, Warehouse(spark, str(tmp_path)), f"{tmp_path}/load"
    )
    assert [w.rows for w in writes if "device_info" in w.columns and w.rows > 5] == [
        7,
        999,
    ]

    transactions_report_df = report_df.filter(
        report_df.table_name == TRANSACTIONS.table
    )
    assert_rows_equal(
        transactions_report_df, [(TRANSACTIONS.table, 1005, 2, 4, 999, 1)]
    )
    quarantine_df = VersionedTable(
        spark, f"{tmp_path}/load/quarantine/{TRANSACTIONS.table}"
    ).read()
    assert_rows_equal(
        quarantine_df.select("transaction_id", "occurrences", "reason"),
        [*[("1", 1, "conflicting_key")] * 2, ("x", 1, "orphan"), (None, 2, "null_key")],
    )
