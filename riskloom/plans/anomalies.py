"""Transaction anomaly detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import seconds_between
from riskloom.operators import anomalies
from riskloom.operators.clipping import clip_amounts
from riskloom.operators.screening import get_current_transactions
from riskloom.plans import sql_parts as sql
from riskloom.sources.tables import read_transactions


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose absolute amount z-score exceeds 3, along with that z-score."""
    return anomalies.amount_anomalies(read_transactions(spark, data_dir))


AMOUNT_ANOMALIES_SQL = f"""
SELECT *, {sql.zscore("amount")} AS amount_zscore FROM transaction_data QUALIFY amount_zscore > 3
"""


def feature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are outliers in amount, hour of day or ingestion delay."""
    ingestion_delay = seconds_between("transaction_date", "received_at")
    features = ["amount", F.hour("transaction_date"), ingestion_delay]
    return anomalies.feature_anomalies(read_transactions(spark, data_dir), features)


FEATURE_ANOMALIES_SQL = f"""
SELECT * FROM transaction_data
QUALIFY {sql.zscore("amount")} > 3 OR {sql.zscore("hour(transaction_date)")} > 3
     OR {sql.zscore("epoch(received_at - transaction_date)")} > 3
"""


def customer_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions over three standard deviations from the customer's prior mean amount."""
    required_columns = ["customer_id", "transaction_date", "amount"]
    transactions = get_current_transactions(
        read_transactions(spark, data_dir), required_columns
    )
    return anomalies.find_customer_amount_anomalies(transactions)


CUSTOMER_AMOUNT_ANOMALIES_SQL = f"""
SELECT transaction_id, customer_id, amount, count(*) OVER earlier AS prior_count,
       avg(amount) OVER earlier AS prior_mean,
       abs(amount - prior_mean) / stddev_samp(amount) OVER earlier AS amount_zscore
FROM {sql.CURRENT_TRANSACTIONS}
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY prior_count >= 10 AND min(amount) OVER earlier < max(amount) OVER earlier
    AND amount_zscore > 3
"""


def iterative_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's amount baseline by iteratively removing outliers until none remain."""
    return clip_amounts(read_transactions(spark, data_dir))
