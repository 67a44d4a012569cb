import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from riskloom.operators.velocity import compute_rolling_velocity, velocity
from tests.support import assert_rows_equal, payment, make_transactions_df


def test_velocity_omits_empty_windows_and_sums_null_amounts_to_zero(spark):
    rows = [
        payment(1, "2024-01-01 10:00:00", 10),
        payment(2, "2024-01-01 10:59:59"),
        payment(None, "2024-01-01 11:00:00", -5),
        payment(4, "2024-01-01 13:30:00"),
        payment(5, None, 1),
        payment(6, "2024-01-01 10:00:00", 1, customer_id=None),
    ]
    expected = [(10, 2, 1, 10, 10.0), (11, 0, 1, -5, -5.0), (13, 1, 0, 0, None)]
    assert_rows_equal(
        velocity(make_transactions_df(spark, rows)),
        [("C1", datetime(2024, 1, 1, hour), *metrics) for hour, *metrics in expected],
    )


@pytest.mark.parametrize(
    ("window", "frequency"),
    [
        ("1H", "1h"),
        ("30min", "30min"),
        ("7 hours", "7h"),
        (timedelta(days=3), "3D"),
        ("week", "W"),
        ("month", "ME"),
        ("1M", "ME"),
        ("1W", "W"),
        ("D", "D"),
        ("quarter", "QE"),
        ("year", "YE"),
    ],
)
def test_windows_match_pandas_grouper(spark, window, frequency):
    rng = random.Random(5)
    timestamps = [
        datetime(2023, 11, 2) + timedelta(minutes=rng.randrange(300_000))
        for _ in range(300)
    ]
    rows = [
        payment(n, str(ts), 1, customer_id=rng.choice("AB"))
        for n, ts in enumerate(timestamps)
    ]
    grouper = pd.Grouper(key="transaction_date", freq=frequency)
    expected = pd.DataFrame(rows).groupby(["customer_id", grouper]).size().to_dict()
    actual = velocity(make_transactions_df(spark, rows), window).collect()
    assert {(row[0], pd.Timestamp(row[1])): row.txn_count for row in actual} == expected


@pytest.mark.parametrize("window", ["0h", "-1h", "fortnight", "2M", timedelta(0)])
def test_velocity_rejects_invalid_or_ambiguous_window(spark, window):
    with pytest.raises(ValueError):
        velocity(make_transactions_df(spark, []), window)


def test_rolling_window_excludes_start_and_includes_timestamp_ties(spark):
    times = ["10:20:00", "10:20:00.000001", "10:30:00", "10:30:00", "10:45:00"]
    rows = [payment(n, f"2024-01-01 {time}", 2**n) for n, time in enumerate(times)]
    rolling_df = compute_rolling_velocity(
        make_transactions_df(spark, rows), timedelta(minutes=10)
    )
    totals = rolling_df.orderBy("transaction_date").collect()
    assert [(row.txn_count, row.amount_sum) for row in totals] == [
        (1, 1),
        (2, 3),
        (3, 14),
        (1, 16),
    ]
