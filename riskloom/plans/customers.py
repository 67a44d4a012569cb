"""Queries for customer risk profiles and shared-device graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import customers, devices
from riskloom.plans import sql_parts as sql
from riskloom.sources.tables import (
    read_applications,
    read_raw_datasets,
    read_transactions,
)

_DEVICE_LINK_CTES = """
uses AS (
    SELECT device_info, customer_id FROM transaction_data
    WHERE customer_id IS NOT NULL AND device_info <> '' GROUP BY device_info, customer_id
    QUALIFY count(*) OVER (PARTITION BY device_info) <= 20
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
    FROM uses a JOIN uses b ON a.device_info = b.device_info AND a.customer_id <> b.customer_id
)"""


def _mode_sql(expression: str, alias: str) -> str:
    return f"""(
        SELECT customer_id, first(value ORDER BY n DESC, value) AS {alias}
        FROM (SELECT customer_id, {expression} AS value, count(*) n FROM transaction_data GROUP BY ALL)
        WHERE value IS NOT NULL GROUP BY customer_id
    )"""


def customer_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend, fraud rate and most frequent location, category and hour."""
    return customers.build_risk_profiles(read_transactions(spark, data_dir))


CUSTOMER_RISK_PROFILES_SQL = f"""
SELECT customer_id, count(*) AS txn_count, {sql.total("amount")} AS amount_sum,
       {sql.mean("amount")} AS amount_mean, {sql.mean("fraud_flag")} AS fraud_rate,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at,
       count(DISTINCT location) AS location_count, top_location, top_category, top_hour,
       avg((hour(transaction_date) <= 5)::INT) AS night_share
FROM transaction_data
LEFT JOIN {_mode_sql("location", "top_location")} USING (customer_id)
LEFT JOIN {_mode_sql("merchant_category", "top_category")} USING (customer_id)
LEFT JOIN {_mode_sql("hour(transaction_date)::INT", "top_hour")} USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def customer_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's credit and fraud exposure across all five source tables."""
    return customers.build_risk_overview(*read_raw_datasets(spark, data_dir).values())


CUSTOMER_RISK_OVERVIEW_SQL = f"""
SELECT p.customer_id, p.risk_segment, b.credit_score AS bureau_score, loans.*, payments.*,
       (SELECT risk_score FROM model_predictions
        WHERE customer_id = p.customer_id AND prediction_date IS NOT NULL AND risk_score IS NOT NULL
        ORDER BY prediction_date DESC, risk_score DESC LIMIT 1) AS latest_risk_score
FROM {sql.drop_conflicting_keys("customer_profiles")} p
LEFT JOIN {sql.drop_conflicting_keys("credit_bureau_data")} b USING (customer_id),
LATERAL (
    SELECT count(*) AS application_count, {sql.total("loan_amount")} AS loan_sum,
           {sql.count_if("default_flag = 1")} AS default_count
    FROM credit_applications a WHERE a.customer_id = p.customer_id
) loans,
LATERAL (
    SELECT count(*) AS txn_count, {sql.total("amount")} AS amount_sum,
           {sql.count_if("fraud_flag = 1")} AS fraud_count
    FROM transaction_data t WHERE t.customer_id = p.customer_id
) payments
"""


def application_prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the applicant's last 90 days of transactions as of the day before applying."""
    return customers.compute_prior_activity(
        read_applications(spark, data_dir), read_transactions(spark, data_dir)
    )


APPLICATION_PRIOR_ACTIVITY_SQL = f"""
SELECT application_id, a.customer_id, application_date, count(received_at) AS txn_count,
       {sql.total("amount")} AS amount_sum, {sql.count_if("fraud_flag = 1")} AS fraud_count,
       max(transaction_date) AS last_transaction_at
FROM (SELECT DISTINCT application_id, customer_id, application_date FROM credit_applications) a
LEFT JOIN transaction_data t
    ON t.customer_id = a.customer_id AND received_at < application_date
   AND transaction_date::DATE BETWEEN application_date - 90 AND application_date - 1
WHERE application_id IS NOT NULL AND a.customer_id IS NOT NULL AND application_date IS NOT NULL
GROUP BY ALL
"""


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared devices (possible fraud rings)."""
    return devices.find_device_groups(read_transactions(spark, data_dir))


SHARED_DEVICE_GROUPS_SQL = f"""
WITH RECURSIVE {_DEVICE_LINK_CTES},
reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT r.customer_id, l.neighbour FROM reach r JOIN links l ON l.customer_id = r.member
),
victims AS (SELECT DISTINCT customer_id AS victim FROM transaction_data WHERE fraud_flag = 1)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size, count(victim) AS group_victims
FROM reach LEFT JOIN victims ON victim = member GROUP BY customer_id
"""


def device_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by propagating fraud rates through the shared-device graph."""
    return devices.propagate_risk(read_transactions(spark, data_dir))


DEVICE_RISK_PROPAGATION_SQL = f"""
WITH RECURSIVE {_DEVICE_LINK_CTES},
own AS MATERIALIZED (
    SELECT customer_id, coalesce(avg(fraud_flag), 0) AS own_rate
    FROM transaction_data WHERE customer_id IS NOT NULL GROUP BY ALL
),
scores(step, customer_id, neighbour_count, risk) AS (
    SELECT 0, customer_id, 0::BIGINT, own_rate FROM own
    UNION ALL
    SELECT step + 1, o.customer_id, count(*), own_rate / 2 + avg(risk) / 2
    FROM own o JOIN links l USING (customer_id) JOIN scores s ON s.customer_id = l.neighbour
    WHERE step < 10 GROUP BY step, o.customer_id, own_rate
)
SELECT customer_id, own_rate, neighbour_count, risk FROM own JOIN scores USING (customer_id)
QUALIFY step = max(step) OVER (PARTITION BY customer_id)
"""
