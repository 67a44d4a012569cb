"""Queries that analyse fraud by location, merchant category and time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import fraud
from riskloom.plans import sql_parts as sql
from riskloom.sources.tables import read_transactions

HIGH_VALUE_THRESHOLD = 500
NEW_PATTERNS_SINCE = datetime(2024, 6, 1)


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with an amount above 500."""
    return fraud.filter_high_value(
        read_transactions(spark, data_dir), HIGH_VALUE_THRESHOLD
    )


HIGH_VALUE_TRANSACTIONS_SQL = (
    f"SELECT * FROM transaction_data WHERE amount > {HIGH_VALUE_THRESHOLD}"
)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day."""
    return fraud.hourly_counts(read_transactions(spark, data_dir))


HOURLY_COUNTS_SQL = """
SELECT hour(transaction_date)::INT AS hour, count(*) AS txn_count
FROM transaction_data WHERE transaction_date IS NOT NULL GROUP BY ALL
"""


def location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, amount mean and standard deviation, and fraud rate by location."""
    return fraud.location_risk(read_transactions(spark, data_dir))


LOCATION_RISK_SQL = f"""
SELECT location, count(transaction_id) AS txn_count,
       {sql.round_half_even(sql.mean("amount"), 3)} AS amount_mean,
       {sql.round_half_even("stddev_samp(amount)", 3)} AS amount_std,
       {sql.round_half_even(sql.mean("fraud_flag"), 3)} AS fraud_rate
FROM transaction_data WHERE location IS NOT NULL GROUP BY location
"""


def top_risk_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the highest fraud rate."""
    return fraud.get_top_risk_locations(location_risk(spark, data_dir))


TOP_RISK_LOCATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, location))::INT AS position, *
FROM ({LOCATION_RISK_SQL}) QUALIFY position <= 5
"""


def high_risk_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant categories with at least 100 transactions and a fraud rate of 10% or more."""
    return fraud.find_high_risk_merchants(read_transactions(spark, data_dir))


HIGH_RISK_MERCHANTS_SQL = f"""
SELECT merchant_category, count(transaction_id) AS txn_count,
       {sql.mean("fraud_flag")} AS fraud_rate,
       (row_number() OVER (ORDER BY fraud_rate DESC, merchant_category))::INT AS position
FROM transaction_data WHERE merchant_category IS NOT NULL
GROUP BY merchant_category HAVING txn_count >= 100 AND fraud_rate >= 0.1
"""


def merchant_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily category metrics with the previous day's count and 7-day rolling fraud rate."""
    return fraud.compute_category_trends(read_transactions(spark, data_dir))


MERCHANT_CATEGORY_TRENDS_SQL = f"""
WITH days AS (
    SELECT merchant_category, transaction_date::DATE AS day, count(*) AS txn_count,
           {sql.total("amount")} AS amount_sum, {sql.mean("fraud_flag")} AS fraud_rate,
           sum(fraud_flag) AS frauds, count(fraud_flag) AS labelled
    FROM transaction_data GROUP BY ALL
)
SELECT d.merchant_category, d.day, d.txn_count, d.amount_sum, d.fraud_rate,
       coalesce(max(w.txn_count) FILTER (w.day = d.day - 1), 0) AS previous_day_count,
       sum(w.frauds) / nullif(sum(w.labelled), 0) AS fraud_rate_7d
FROM days d
JOIN days w ON w.merchant_category = d.merchant_category AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""


def geographic_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a customer transacted in three or more locations."""
    return fraud.find_multi_location_days(read_transactions(spark, data_dir))


GEOGRAPHIC_DISPERSION_SQL = """
SELECT customer_id, day, sum(n)::BIGINT AS txn_count, count(*) AS location_count,
       first(location ORDER BY n DESC, location) AS main_location,
       (sum(n) - max(n)) / sum(n) AS away_share
FROM (
    SELECT customer_id, transaction_date::DATE AS day, location, count(*) AS n
    FROM transaction_data GROUP BY ALL
)
WHERE customer_id IS NOT NULL AND day IS NOT NULL AND location IS NOT NULL
GROUP BY customer_id, day HAVING location_count >= 3
"""


def new_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category, type and location combinations whose first fraud was in June 2024 or later."""
    return fraud.find_new_fraud_patterns(
        read_transactions(spark, data_dir), NEW_PATTERNS_SINCE
    )


NEW_FRAUD_PATTERNS_SQL = f"""
SELECT merchant_category, transaction_type, location, count(*) AS fraud_count,
       count(DISTINCT customer_id) AS customer_count, {sql.total("amount")} AS amount_sum,
       min(transaction_date) AS first_seen
FROM transaction_data
WHERE fraud_flag = 1 AND transaction_date IS NOT NULL AND merchant_category IS NOT NULL
  AND transaction_type IS NOT NULL AND location IS NOT NULL
GROUP BY ALL HAVING first_seen >= TIMESTAMP '{NEW_PATTERNS_SINCE}'
"""


def approx_location_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and fraud victim counts per location, by month and overall."""
    return fraud.estimate_location_customers(read_transactions(spark, data_dir))
