"""Queries that measure drift in transaction distributions over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift
from riskloom.sources.tables import read_transactions


def amount_pattern_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of amounts per category."""
    return drift.compute_amount_psi(read_transactions(spark, data_dir))


AMOUNT_PATTERN_DRIFT_SQL = """
WITH amounts AS (
    SELECT merchant_category, date_trunc('month', transaction_date)::DATE AS month, amount,
           count(*) OVER (PARTITION BY merchant_category ORDER BY amount) AS at_or_below,
           count(*) OVER (PARTITION BY merchant_category) AS n
    FROM transaction_data
    WHERE merchant_category IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
),
edges AS (
    SELECT merchant_category, list(edge) AS edges
    FROM (
        SELECT merchant_category, k, min(amount) AS edge FROM amounts, range(1, 10) tenths(k)
        WHERE at_or_below * 10 >= k * n GROUP BY ALL
    ) GROUP BY ALL
),
shares AS (
    SELECT merchant_category, month, bin, count(*) AS n,
           (count(*) FILTER (len([e FOR e IN edges IF e < amount]) = bin) + 0.5) / (count(*) + 5)
               AS share
    FROM amounts JOIN edges USING (merchant_category), range(10) bins(bin)
    GROUP BY merchant_category, month, bin
)
SELECT a.merchant_category, a.month, a.n AS txn_count, b.n AS previous_count,
       sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (merchant_category, bin)
WHERE b.month = a.month - INTERVAL 1 MONTH GROUP BY ALL
"""


def behaviour_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week total variation distance for category, type, location and hour."""
    return drift.compute_weekly_distribution_drift(read_transactions(spark, data_dir))


BEHAVIOUR_MIX_DRIFT_SQL = """
WITH shares AS (
    SELECT dimension, week_start, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY dimension, week_start) AS share
    FROM (
        SELECT date_trunc('week', transaction_date)::DATE AS week_start, merchant_category,
               transaction_type, location, hour(transaction_date)::VARCHAR AS hour
        FROM transaction_data WHERE transaction_date IS NOT NULL
    ) UNPIVOT (value FOR dimension IN (merchant_category, transaction_type, location, hour))
    GROUP BY dimension, week_start, value
)
SELECT dimension, week_start, sum(a.n)::BIGINT AS txn_count,
       sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS distance,
       count(*) FILTER (b.n IS NULL) AS new_values
FROM shares a
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM shares) b
    USING (dimension, week_start, value)
GROUP BY ALL HAVING count(a.n) > 0 AND count(b.n) > 0
"""
