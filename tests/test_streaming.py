"""Tests for streaming jobs, including out-of-order arrival and crash recovery."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.catalog import discover_queries, get_reference_sql
from riskloom.functions.times import epoch_micros
from riskloom.plans import streams
from riskloom.sources import folders
from riskloom.sources.tables import read_transactions
from riskloom.streaming.bursts import BurstDetector
from riskloom.streaming.ingest import TransactionUpsert
from riskloom.streaming.job import StreamJob
from riskloom.streaming.monitors import MerchantRisk
from riskloom.streaming.replay import replay
from riskloom.streaming.velocity import VelocityAlerts, VelocityMetrics
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    ingest_and_process,
    payment,
    make_transactions_df,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_") and get_reference_sql(query)
}
ORDER_DEPENDENT_QUERIES = {"stream_file_ingest", "stream_velocity_alerts"}


@pytest.mark.parametrize(
    "name", sorted(STREAMING_QUERIES.keys() - ORDER_DEPENDENT_QUERIES)
)
def test_result_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    def replay_shuffled(job, history_df, _arrival_order):
        return replay(
            job,
            history_df,
            F.xxhash64(*history_df.columns, "_metadata.row_index"),
            batches=4,
        )

    monkeypatch.setattr(streams, "replay", replay_shuffled)
    result_df = STREAMING_QUERIES[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df, get_reference_sql(STREAMING_QUERIES[name]), odd_dir)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_crash_after_any_table_commit_preserves_exactly_once_results(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    original_publish = folders.publish_text
    original_catch_up = StreamJob.catch_up
    crash_paths = []

    def publish_then_crash(session, path, text):
        original_publish(session, path, text)
        if int(Path(path).stem) == 2:
            crash_paths.append(path)
            raise ConnectionError("power cut")

    def catch_up_with_restarts(job, source):
        try:
            original_catch_up(job, source)
        except StreamingQueryException as exc:
            assert "power cut" in str(exc)
            catch_up_with_restarts(type(job)(spark, job.folder), source)

    monkeypatch.setattr(folders, "publish_text", publish_then_crash)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restarts)
    result_df = STREAMING_QUERIES[name](spark, odd_dir, str(tmp_path))
    assert crash_paths
    assert_matches_sql(result_df, get_reference_sql(STREAMING_QUERIES[name]), odd_dir)


def test_replay_rejects_job_that_has_already_run(spark, tmp_path):
    job = VelocityMetrics(spark, str(tmp_path))
    rows = [payment(1, "2024-01-01")]
    ingest_and_process(job, rows)
    with pytest.raises(FileExistsError, match="count twice"):
        replay(job, make_transactions_df(spark, rows), epoch_micros("received_at"))


def test_running_job_processes_consecutive_micro_batches(spark, tmp_path):
    for minute in range(3):
        batch_df = make_transactions_df(
            spark, [payment(minute, f"2024-01-01 10:0{minute}")]
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/landing")
    reader = spark.readStream.schema(batch_df.schema).option("maxFilesPerTrigger", 1)
    job = VelocityMetrics(spark, str(tmp_path))
    (query,) = job.start(reader.parquet(f"{tmp_path}/landing"))
    query.processAllAvailable()
    query.stop()
    assert collect_column(job.result(), "txn_count") == [3]
    assert job.hours.table.current.progress == {"batch_id": 2}


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    job = BurstDetector(spark, str(tmp_path))
    timestamps = ["2024-01-01 23:53", "2024-01-02 00:03", "2024-01-02 00:08"]
    ingest_and_process(job, [payment(n, ts) for n, ts in enumerate(timestamps)])
    assert job.result().isEmpty()
    ingest_and_process(
        job, [payment(0, timestamps[0]), payment(9, "2024-01-01 23:58", 7)]
    )
    expected_burst = (
        "C1",
        datetime(2024, 1, 1, 23, 53),
        datetime(2024, 1, 2, 0, 8),
        4,
        7,
    )
    assert_rows_equal(job.result(), [expected_burst])


def test_update_moves_transaction_to_new_category(spark, tmp_path):
    job = MerchantRisk(spark, str(tmp_path))
    ingest_and_process(
        job, [payment(1, "2024-01-01", merchant_category="fuel", fraud_flag=0)]
    )
    assert_rows_equal(job.result(), [("fuel", 1, 0.0, False)])
    ingest_and_process(
        job, [payment(1, "2024-02-01", merchant_category="gambling", fraud_flag=1)]
    )
    assert_rows_equal(job.result(), [("gambling", 1, 1.0, False)])


def test_rows_with_null_id_accumulate_in_quarantine(spark, tmp_path):
    job = TransactionUpsert(spark, str(tmp_path))
    ingest_and_process(job, [payment(None, amount=1), payment(None, amount=2)])
    ingest_and_process(job, [payment(None, amount=1), payment(None, amount=1)])
    quarantine_df = job.current.quarantine.read().select(
        "batch_id", "row.amount", "occurrences"
    )
    assert_rows_equal(quarantine_df, [(0, 1, 1), (0, 2, 1), (1, 1, 2)])


def test_batch_writes_only_changed_hourly_windows(spark, tmp_path):
    job = VelocityMetrics(spark, str(tmp_path))
    ingest_and_process(
        job, [payment(1, "2024-01-01 10:00", 1), payment(2, "2024-01-01 11:00", 2)]
    )
    ingest_and_process(job, [payment(3, "2024-01-01 10:59", 4)])
    assert collect_column(job.hours.table.last_written(), "amount_sum") == [5]


def test_alert_is_written_once_while_metrics_keep_updating(spark, tmp_path):
    for minutes in range(5), [5], [6]:
        job = VelocityAlerts(spark, str(tmp_path))
        job.expire_each_batch = True
        ingest_and_process(
            job, [payment(minute, f"2024-01-01 10:0{minute}") for minute in minutes]
        )
        assert collect_column(job.alerts.last_written(), "txn_count") == [5] * 4
    stored_alerts_df = spark.read.parquet(
        f"{tmp_path}/alerts", recursiveFileLookup=True
    )
    assert collect_column(stored_alerts_df, "txn_count") == [5] * 4
    assert collect_column(job.result(), "txn_count") == [7] * 4


def test_stale_and_null_timestamp_rows_go_to_side_output(spark, odd_dir, tmp_path):
    job = VelocityAlerts(spark, str(tmp_path))
    replay(job, read_transactions(spark, odd_dir), epoch_micros("received_at"))
    reference_sql = """SELECT * FROM transaction_data WHERE transaction_date IS NULL
                   OR abs(epoch_us(received_at) - epoch_us(transaction_date)) > 3600000000"""
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/stale"), reference_sql, odd_dir)


def test_state_retains_only_open_windows_after_multi_day_batch(spark, tmp_path):
    timestamps = [datetime(2024, 1, 1) + timedelta(minutes=15 * n) for n in range(960)]
    df = make_transactions_df(
        spark, [payment(n, str(ts)) for n, ts in enumerate(timestamps)]
    )
    df.write.parquet(f"{tmp_path}/landing")
    job = VelocityAlerts(spark, str(tmp_path))
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/landing")
    for query in job.start(stream_df, availableNow=True):
        query.awaitTermination()
        assert not any(progress.stateOperators for progress in query.recentProgress)
    assert job.recent.read().count() == 13 and job.result().isEmpty()

    late_row = payment("late", "2024-01-10 22:45", received_at=timestamps[-1])
    ingest_and_process(job, [late_row, payment(959, str(timestamps[-1]))])
    expected_windows = [
        (datetime(2024, 1, 10, 22, minute), 5) for minute in (0, 15, 30, 45)
    ]
    assert_rows_equal(
        job.result().select("window_start", "txn_count"), expected_windows
    )
