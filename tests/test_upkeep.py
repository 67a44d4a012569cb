from datetime import datetime
from riskloom.jobs.merges import CurrentTransactions, HourlyVelocity, ProfileDimension
from tests.support import (
    assert_rows_equal,
    collect_column,
    payment,
    make_transactions_df,
    get_physical_plan,
    source_rows,
)

JULY, AUGUST, SEPTEMBER = (datetime(2024, month, 1) for month in (7, 8, 9))


def test_profile_merge_ignores_duplicate_and_stale_updates(spark, tmp_path):
    def make_update_df(update_id, day, city):
        update = {
            "update_id": update_id,
            "changed_at": datetime(2024, 7, day),
            "city": city,
        }
        return source_rows(spark, "profile_updates", [{**update, "customer_id": "C1"}])

    dimension = ProfileDimension(spark, str(tmp_path))
    dimension.initialize(
        source_rows(spark, "customer_profiles", [{"customer_id": "C1"}]), JULY
    )
    dimension.merge(make_update_df(1, 20, "New"), AUGUST)
    dimension.merge(make_update_df(1, 20, "New"), SEPTEMBER)
    dimension.merge(make_update_df(2, 10, "Old"), SEPTEMBER)
    stored_df = dimension.read().select("city", "created_at", "updated_at")
    assert_rows_equal(stored_df, [("New", JULY, AUGUST)])


def test_transaction_merge_is_idempotent(spark, tmp_path):
    table = CurrentTransactions(spark, str(tmp_path))
    updates = [
        payment(1, received_at=AUGUST, fraud_flag=1),
        payment(None),
        payment(None),
    ]
    for rows in (updates, updates, [payment(1, received_at=JULY, fraud_flag=0)]):
        table.merge(make_transactions_df(spark, rows))
    assert collect_column(table.read(), "fraud_flag") == [1]
    assert collect_column(table.quarantine.read(), "occurrences") == [2]


def test_merged_transactions_are_written_once_and_read_without_shuffle(
    spark, tmp_path, writes
):
    table = CurrentTransactions(spark, str(tmp_path))
    for batch_id, (ids, ts) in enumerate(
        [("123", JULY), ("234", SEPTEMBER), ("1345", AUGUST)]
    ):
        table.apply(
            make_transactions_df(spark, [payment(key, received_at=ts) for key in ids]),
            batch_id,
        )
    assert [write.rows for write in writes if "device_info" in write.columns] == [
        3,
        3,
        2,
    ]
    stored_df = table.read()
    assert "Exchange hashpartitioning" not in get_physical_plan(stored_df)
    timestamps = [AUGUST, SEPTEMBER, SEPTEMBER, SEPTEMBER, AUGUST]
    assert_rows_equal(
        stored_df.select("transaction_id", "received_at"), zip("12345", timestamps)
    )


def test_retried_merge_reports_every_id_in_batch(spark, tmp_path):
    table = CurrentTransactions(spark, str(tmp_path))
    unchanged_row = payment(2, fraud_flag=0)
    table.merge(
        make_transactions_df(
            spark, [payment(1, fraud_flag=0), unchanged_row, payment(4)]
        )
    )
    batch_df = make_transactions_df(
        spark, [payment(1, received_at=JULY, fraud_flag=1), unchanged_row, payment(3)]
    )
    for _ in range(2):
        report_df = table.merge(batch_df, batch_id=1)
        assert_rows_equal(
            report_df.select(
                "transaction_id", "action", "previous_fraud_flag", "fraud_flag"
            ),
            [
                ("1", "updated", 0, 1),
                ("2", "updated", 0, 0),
                ("3", "inserted", None, None),
            ],
        )


def test_velocity_refresh_processes_only_newly_received_rows(spark, tmp_path):
    initial_rows = [
        payment(1, "2024-01-01 10:00", 1),
        payment(2, "2024-03-10 02:30", 2),
    ]
    all_rows = [
        *initial_rows,
        payment(3, "2024-01-01 10:30", 4, received_at=datetime(2024, 3, 10, 3)),
    ]
    actions = [
        collect_column(
            HourlyVelocity(spark, str(tmp_path)).refresh(
                make_transactions_df(spark, rows)
            ),
            "action",
        )
        for rows in (initial_rows, all_rows, all_rows)
    ]
    assert actions == [["inserted", "inserted"], ["updated"], []]
    hourly_df = HourlyVelocity(spark, str(tmp_path)).read()
    assert_rows_equal(
        hourly_df.select("txn_count", "amount_mean", "late_count"),
        [(2, 2.5, 1), (1, 2.0, 0)],
    )
