import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from riskloom.operators.anomalies import (
    amount_anomalies,
    find_customer_amount_anomalies,
    feature_anomalies,
)
from riskloom.operators.clipping import clip_amounts
from riskloom.plans import anomalies as plans
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    make_df,
    payment,
    make_transactions_df,
)


def test_zscores_use_sample_standard_deviation(spark):
    assert_rows_equal(
        amount_anomalies(make_df(spark, "amount int", [0] * 9 + [100])), []
    )
    amounts_df = make_df(spark, "amount int", [0] * 10 + [100])
    assert_rows_equal(amount_anomalies(amounts_df), [(100, 10 / 11**0.5)])


def test_constant_and_missing_features_are_not_flagged(spark):
    rows = [(amount, 0.1, float("nan")) for amount in [0] * 10 + [100]]
    features_df = make_df(
        spark, "amount int, constant double, missing double", rows
    ).repartition(3)
    flagged_df = feature_anomalies(features_df, features_df.columns, threshold=0.5)
    assert flagged_df.columns == features_df.columns
    assert collect_column(flagged_df, "amount") == [100]


def make_payment_history(amounts):
    return [
        payment(n, f"2024-01-{n + 1:02} 10:00", amount)
        for n, amount in enumerate(amounts)
    ]


def test_zero_variance_history_produces_no_anomalies(spark):
    rows = make_payment_history(["9999999999999.99"] * 12 + ["0.01"])
    assert find_customer_amount_anomalies(make_transactions_df(spark, rows)).isEmpty()


def test_zscore_is_numerically_stable_for_small_variance_and_large_mean(spark):
    rows = make_payment_history(
        ["9000000000000.00", "9000000000000.01"] * 5 + ["9000000000000.05"]
    )
    zscores = collect_column(
        find_customer_amount_anomalies(make_transactions_df(spark, rows)),
        "amount_zscore",
    )
    assert zscores == [pytest.approx(4.5 / statistics.stdev([0, 1] * 5), rel=1e-12)]


def test_history_excludes_transactions_with_same_timestamp(spark):
    rows = make_payment_history([1, 2] * 5) + [
        payment(key, "2024-02-01", 900) for key in "abc"
    ]
    flagged_df = find_customer_amount_anomalies(make_transactions_df(spark, rows))
    assert_rows_equal(
        flagged_df.select("transaction_id", "prior_count"), [(key, 10) for key in "abc"]
    )


def test_chunked_histories_match_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("riskloom.operators.anomalies.MAX_UNCUT_HISTORY", 15)
    flagged_df = plans.customer_amount_anomalies(spark, odd_dir)
    assert_matches_sql(flagged_df, plans.CUSTOMER_AMOUNT_ANOMALIES_SQL, odd_dir)


def reference_sigma_clipping(source_dir):
    amounts_by_category = defaultdict(list)
    for row in brute_force.table(source_dir, "transaction_data"):
        if row["merchant_category"] is not None and row["amount"] is not None:
            amounts_by_category[row["merchant_category"]].append(row["amount"])
    for category, amounts in amounts_by_category.items():
        retained, rounds = amounts, 0
        while True:
            mean, std = statistics.mean(retained), (
                statistics.stdev(retained) if retained[1:] else 0
            )
            inliers = [amount for amount in retained if abs(amount - mean) <= 3 * std]
            if inliers == retained:
                break
            retained, rounds = inliers, rounds + 1
        stats = (
            min(retained),
            max(retained),
            float(mean),
            float(std) if retained[1:] else None,
        )
        yield category, rounds, len(retained), len(amounts) - len(retained), *stats


def test_sigma_clipping_matches_reference(spark, folder):
    assert_rows_equal(
        plans.iterative_amount_anomalies(spark, folder),
        reference_sigma_clipping(folder),
    )


@pytest.mark.parametrize("centre", ["0", "9999999999999.00", "-9999999999999.00"])
def test_keeps_amounts_exactly_at_threshold(spark, centre):
    def make_category_rows(category, upper_offset):
        amounts = [
            Decimal(centre) + Decimal(offset)
            for offset in ("-0.31", upper_offset, *"0" * 17)
        ]
        return [
            payment(1, amount=amount, merchant_category=category) for amount in amounts
        ]

    clipped_df = clip_amounts(
        make_transactions_df(
            spark,
            make_category_rows("at", "0.31") + make_category_rows("beyond", "0.32"),
        )
    )
    stats_df = clipped_df.select(
        "merchant_category", "rounds", "kept_count", "kept_std"
    )
    assert_rows_equal(stats_df, [("at", 0, 19, 0.31 / 3), ("beyond", 2, 17, 0.0)])
