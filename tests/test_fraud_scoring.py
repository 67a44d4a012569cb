"""Tests for streaming fraud scoring."""

from bisect import bisect_left
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans.streams import MODEL_TRAINED_UNTIL, stream_fraud_scoring
from riskloom.streaming.scoring import FraudScoring, with_recent_count
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    ingest_and_process,
    payment,
    make_transactions_df,
    get_physical_plan,
)


def test_new_transactions_are_scored_using_prior_history(
    spark, folder, sample_dir, tmp_path
):
    rows = sorted(
        brute_force.table(folder, "transaction_data"),
        key=lambda row: row["received_at"],
    )
    rows_with_id = [row for row in rows if row["transaction_id"] is not None]
    arrivals_by_customer = defaultdict(list)
    seen_ids = set()
    expected = []
    for row in rows_with_id:
        txn_id = row["transaction_id"]
        received_at = row["received_at"]
        prior_arrivals = arrivals_by_customer[row["customer_id"]]
        if txn_id not in seen_ids and received_at >= MODEL_TRAINED_UNTIL:
            expired_count = bisect_left(
                prior_arrivals, received_at - timedelta(hours=1)
            )
            expected.append(
                (
                    txn_id,
                    received_at,
                    bisect_left(prior_arrivals, received_at) - expired_count,
                )
            )
        if txn_id not in seen_ids and row["customer_id"] is not None:
            prior_arrivals.append(received_at)
        seen_ids.add(txn_id)

    scores_df = stream_fraud_scoring(spark, folder, str(tmp_path))
    assert_rows_equal(scores_df.drop("fraud_probability"), expected)
    probabilities = scores_df.toPandas().set_index("transaction_id")[
        "fraud_probability"
    ]
    assert probabilities.between(0, 1).all()
    if folder == sample_dir:
        labels = probabilities.index.map(
            {row["transaction_id"]: row["fraud_flag"] for row in rows_with_id}
        )
        ranks = probabilities[labels.notna()].rank()
        labels = labels.dropna()
        positives = (labels == 1).sum()
        negatives = (labels == 0).sum()
        assert (ranks[labels == 1].mean() - (positives + 1) / 2) / negatives >= 0.8


def test_scoring_is_idempotent_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_, **__):
        raise ConnectionError("power cut")

    job = FraudScoring(spark, str(tmp_path))
    job.learn(make_transactions_df(spark, [payment(0, "2024-01-01 10:00")]))
    batches = [
        (
            job.recent,
            "replace",
            [payment(1, "2024-01-01 11:00"), payment(0, "2024-01-01 11:00")],
        ),
        (
            job.seen,
            "upsert",
            [payment(2, "2024-01-01 11:00"), payment(3, "2024-01-01 11:00:01")],
        ),
    ]
    for table, write_method, rows in batches:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(table, write_method, fail_write)
            ingest_and_process(job, rows)
        ingest_and_process(FraudScoring(spark, str(tmp_path)), rows)
    ingest_and_process(job, [payment(4, "2024-01-01 12:00")])
    counts_df = job.result().select("transaction_id", "recent_count")
    assert_rows_equal(counts_df, [("1", 1), ("2", 1), ("3", 2), ("4", 3)])


def test_recent_count_uses_single_shuffle_by_customer(spark):
    midnight = datetime(2024, 1, 2)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        midnight + n * hour / 2 + offset * microsecond
        for n in range(-4, 5)
        for offset in (-1, 0, 0, 1)
    ]
    rows = [payment(n, received_at=timestamp) for n, timestamp in enumerate(timestamps)]
    null_customer_rows = [
        payment(f"a{n}", received_at=timestamps[n], customer_id=None) for n in range(2)
    ]
    transactions_df = make_transactions_df(spark, rows + null_customer_rows)
    counts_df = with_recent_count(transactions_df, transactions_df).select(
        "transaction_id", "recent_count"
    )
    assert (
        get_physical_plan(counts_df).count("Exchange hashpartitioning(customer_id") == 1
    )
    expected = [
        (str(n), sum(end - hour <= t < end for t in timestamps))
        for n, end in enumerate(timestamps)
    ]
    assert_rows_equal(counts_df, [*expected, ("a0", 0), ("a1", 0)])
