from decimal import Decimal

import numpy as np
import pandas as pd

from riskloom.operators.correlation import (
    pivot_correlation_matrix,
    compute_correlation_matrix,
)
from riskloom.operators.credit import compute_risk_metrics, segment_risk
from riskloom.schemas import ApplicationColumns
from tests.support import assert_rows_equal, collect_column, make_df, collect_rows


def test_high_risk_denominator_includes_unscored_applications(spark):
    rows = [(599.0, True), (600.0, False), (float("nan"), False), (700.0, None)]
    applications_df = make_df(spark, "credit_score double, default boolean", rows)
    metrics_df = compute_risk_metrics(
        applications_df, columns=ApplicationColumns(flag="default")
    )
    assert_rows_equal(metrics_df, [(1 / 3, 633.0, 0.25)])


def test_segment_mean_rounding_matches_numpy(spark):
    amounts = ["0.125", "2.675", "1.015", "0.545", "0.575"]
    rows = [(n, Decimal(amount), 700, 0) for n, amount in enumerate(amounts)] + [
        (None, 1, 700, 0)
    ]
    schema = "band int, loan_amount decimal(9,3), credit_score int, default_flag int"
    segments_df = segment_risk(make_df(spark, schema, rows), "band").orderBy("band")
    assert collect_column(segments_df, "avg_loan_amount") == [
        0.12,
        2.68,
        1.01,
        0.55,
        0.57,
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    pdf = pd.DataFrame(
        {
            "a": [1, 2, 4, np.nan, 70],
            "b": [2, 3, 9, 50, np.nan],
            "c": [5, 5, 5, 6, 5.0],
            "d": [np.nan, np.nan, np.nan, np.nan, 1],
        }
    )
    pivoted_df = pivot_correlation_matrix(
        compute_correlation_matrix(spark.createDataFrame(pdf), list(pdf)), list(pdf)
    )
    actual = np.array(
        collect_rows(pivoted_df.orderBy("feature").drop("feature")), dtype=float
    )
    np.testing.assert_allclose(actual, pdf.corr())


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("id", "0.1D AS constant")
    matrix_df = compute_correlation_matrix(df, ["id", "constant"]).where(
        "corr IS NOT NULL"
    )
    assert collect_rows(matrix_df) == [("id", "id", 1000, 1.0)]


def test_correlation_is_numerically_stable_with_large_mean_and_small_variance(spark):
    offsets_df = spark.range(50_000, numPartitions=3).selectExpr(
        "id % 7 AS a", "id % 7 + id % 3 AS b"
    )
    shifted_df = offsets_df.selectExpr("1e12 + a / 64 AS a", "b / 64 - 1e12 AS b")
    pair_df = compute_correlation_matrix(shifted_df, ["a", "b"]).where(
        "feature_a < feature_b"
    )
    assert_rows_equal(
        pair_df, [("a", "b", 50_000, float(offsets_df.toPandas().corr().iat[0, 1]))]
    )
