import pytest

from riskloom.operators.fraud import (
    find_high_risk_merchants,
    filter_high_value,
    location_risk,
    get_top_risk_locations,
)
from riskloom.schemas import TransactionColumns
from tests.support import (
    assert_rows_equal,
    collect_column,
    make_df,
    payment,
    make_transactions_df,
)


@pytest.mark.parametrize(
    ("threshold", "kept"), [(None, 4), (0, 4), (10, 0), (9.99, 1), (-6, 2)]
)
def test_filter_high_value_applies_threshold_unless_none_or_zero(
    spark, threshold, kept
):
    df = make_df(spark, "amount double", [10.0, None, -5.0, float("nan")])
    assert filter_high_value(df, threshold).count() == kept


def test_location_risk_supports_custom_column_names(spark):
    df = make_df(
        spark,
        "transaction_id string, merchant_location string, amount double, is_fraud boolean",
        [
            ("1", "A", 1.0, True),
            (None, "A", 2.0, None),
            ("3", "B", 4.0, None),
            ("4", None, 1.0, True),
        ],
    )
    columns = TransactionColumns(location="merchant_location", flag="is_fraud")
    locations_df = location_risk(df, columns=columns)
    assert_rows_equal(
        locations_df, [("A", 1, 1.5, 0.707, 1.0), ("B", 1, 4.0, None, None)]
    )
    assert collect_column(get_top_risk_locations(locations_df), "location") == [
        "A",
        "B",
    ]


def test_merchant_thresholds_are_inclusive_and_ties_break_by_name(spark):
    categories = {
        "E": (100, 10),
        "A": (200, 20),
        "B": (99, 99),
        "C": (100, 9),
        "D": (100, 50),
    }
    rows = [
        payment(n, merchant_category=category, fraud_flag=int(n < fraud_count))
        for category, (txn_count, fraud_count) in categories.items()
        for n in range(txn_count)
    ]
    assert_rows_equal(
        find_high_risk_merchants(make_transactions_df(spark, rows)),
        [("D", 100, 0.5, 1), ("A", 200, 0.1, 2), ("E", 100, 0.1, 3)],
    )
