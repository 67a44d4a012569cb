"""Tests that approximate queries stay within their error bounds."""

import numpy as np
import pytest

from riskloom.plans.cleaning import approx_clean_numeric
from riskloom.plans.fraud import approx_location_customers
from riskloom.plans.profiling import approx_column_cardinality
from riskloom.plans.velocity import (
    SPEND_PERCENTILES,
    VELOCITY_TOTALS_SQL,
    approx_velocity_quantiles,
)
from tests import brute_force
from tests.support import connect_duckdb


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def assert_quantile(estimate, values, probability, slack):
    values = np.array(values, dtype=float)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + slack) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - slack) * len(values) - 1


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    report = approx_column_cardinality(spark, folder).collect()
    assert len({row[:2] for row in report}) == len(report) == 53
    with connect_duckdb(folder) as connection:
        for table, column, *stats in report:
            row_count, null_count, distinct_count = connection.execute(
                f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) "
                f"FROM {table}"
            ).fetchone()
            assert stats == [row_count, null_count, approx_count(distinct_count)]


def test_approx_location_customer_counts_are_within_tolerance(spark, folder):
    with connect_duckdb(folder) as connection:
        exact_counts = connection.execute(
            """SELECT location, period, count(*), count(DISTINCT customer_id),
                      count(DISTINCT customer_id) FILTER (fraud_flag = 1)
               FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), 'all']) AS period
                     FROM transaction_data WHERE transaction_date IS NOT NULL)
               WHERE location IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    assert {
        row[:2]: row[2:] for row in approx_location_customers(spark, folder).collect()
    } == {
        (location, period): (
            row_count,
            approx_count(customer_count),
            approx_count(fraud_customer_count),
        )
        for location, period, row_count, customer_count, fraud_customer_count in exact_counts
    }


def test_approx_velocity_quantiles_are_within_tolerance(spark, folder):
    with connect_duckdb(folder) as connection:
        reference_sql = f"""SELECT date_trunc('month', window_start)::DATE, list(amount_sum)
                        FROM ({VELOCITY_TOTALS_SQL}) GROUP BY ALL"""
        totals_by_month = dict(connection.execute(reference_sql).fetchall())
    report = sorted(approx_velocity_quantiles(spark, folder).collect())
    assert [row[:2] for row in report] == [
        (m, p) for m in sorted(totals_by_month) for p in SPEND_PERCENTILES
    ]
    assert report == sorted(report, key=lambda row: (row.month, row.estimate))
    for month, percentile, count, estimate in report:
        assert count == len(totals_by_month[month])
        assert_quantile(estimate, totals_by_month[month], percentile / 100, slack=0.002)


def test_approx_clean_numeric_report_matches_written_output(spark, folder, tmp_path):
    def read_column_values(source_dir, stats):
        rows = brute_force.table(source_dir, stats.table_name)
        return np.array([row[stats.column_name] for row in rows], dtype=float)

    report = approx_clean_numeric(spark, folder, str(tmp_path)).collect()
    assert len(report) == 5
    for stats in report:
        raw = read_column_values(folder, stats)
        if not len(raw):
            assert stats[2:] == (0, 0, None, None, 0)
            continue
        imputed = np.nan_to_num(raw, nan=stats.fill_value)
        assert_quantile(stats.fill_value, raw[~np.isnan(raw)], 0.5, slack=0.001)
        assert_quantile(stats.cap_value, imputed, 0.99, slack=0.001)
        assert (stats.row_count, stats.filled_count) == (len(raw), np.isnan(raw).sum())
        assert stats.capped_count == (imputed > stats.cap_value).sum()
        assert sorted(read_column_values(str(tmp_path), stats)) == sorted(
            np.minimum(imputed, stats.cap_value)
        )
