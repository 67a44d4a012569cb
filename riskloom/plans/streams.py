"""Queries that replay a source table through a streaming job and return the job's final tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import epoch_micros, timestamp_ntz_literal
from riskloom.plans import sql_parts as sql
from riskloom.plans.delivery import CONFORMING_TRANSACTIONS
from riskloom.plans.velocity import HOURLY_ROWS, VELOCITY_AGGS
from riskloom.schemas import TRANSACTIONS
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import (
    read_predictions,
    read_profiles,
    read_table,
    read_transactions,
)
from riskloom.streaming.alerts import (
    DispersionAlerts,
    NewCategoryAlerts,
    SegmentAmountAlerts,
)
from riskloom.streaming.bursts import BurstDetector
from riskloom.streaming.ingest import FileIngest, TransactionUpsert
from riskloom.streaming.job import StreamJob
from riskloom.streaming.monitors import FalsePositiveMonitor, MerchantRisk
from riskloom.streaming.replay import replay
from riskloom.streaming.scoring import FraudScoring
from riskloom.streaming.velocity import VelocityAlerts, VelocityMetrics

CATEGORIES_KNOWN_UNTIL = datetime(2024, 6, 1)
LIMITS_LEARNED_UNTIL = datetime(2024, 4, 1)
MODEL_TRAINED_UNTIL = datetime(2024, 5, 1)


def _replay_in_arrival_order(job: StreamJob, transactions: DataFrame) -> DataFrame:
    return replay(job, transactions, epoch_micros("received_at"))


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and ingest transactions, counting rejected, duplicate and stored rows per file."""
    job = FileIngest(spark, resolve_output_folder(spark, output_dir, "file-ingest"))
    landing = read_table(spark, data_dir, "landing_records")
    return replay(
        job, landing.filter(F.col("dataset") == TRANSACTIONS.name), F.col("record_id")
    )


STREAM_FILE_INGEST_SQL = f"""
WITH usable AS (
    SELECT record_id, amount, record_id = min(record_id) OVER (PARTITION BY transaction_id) AS kept
    FROM {CONFORMING_TRANSACTIONS} WHERE transaction_id IS NOT NULL
)
SELECT file_name, count(*) AS record_count, count(*) - count(kept) AS rejected,
       count(*) FILTER (NOT kept) AS duplicates, count(*) FILTER (kept) AS stored,
       {sql.total("if(kept, amount, 0)")} AS amount_sum
FROM landing_records LEFT JOIN usable USING (record_id)
WHERE dataset = 'transaction_data' GROUP BY file_name
"""


def stream_transaction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each streamed transaction, including label revisions."""
    job = TransactionUpsert(
        spark, resolve_output_folder(spark, output_dir, "transaction-upsert")
    )
    return _replay_in_arrival_order(job, read_transactions(spark, data_dir))


STREAM_TRANSACTION_UPSERT_SQL = f"SELECT * FROM {sql.CURRENT_TRANSACTIONS}"


def stream_velocity_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts and totals per customer, including late-arriving rows."""
    job = VelocityMetrics(
        spark, resolve_output_folder(spark, output_dir, "velocity-metrics")
    )
    return _replay_in_arrival_order(job, read_transactions(spark, data_dir))


STREAM_VELOCITY_METRICS_SQL = f"""
SELECT customer_id, window_start, {VELOCITY_AGGS},
       count(*) FILTER (received_at > transaction_date + INTERVAL 1 HOUR) AS late_count
FROM {HOURLY_ROWS} GROUP BY ALL
"""


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a customer makes five or more transactions in a one-hour sliding window."""
    job = VelocityAlerts(
        spark, resolve_output_folder(spark, output_dir, "velocity-alerts")
    )
    return _replay_in_arrival_order(job, read_transactions(spark, data_dir))


STREAM_VELOCITY_ALERTS_SQL = """
SELECT customer_id,
       time_bucket(INTERVAL 15 MINUTES, transaction_date) - to_minutes(back) AS window_start,
       count(*) AS txn_count, min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM (
    SELECT DISTINCT transaction_id, customer_id, transaction_date FROM transaction_data
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
      AND abs(epoch_us(received_at) - epoch_us(transaction_date)) <= 3600000000
), range(0, 60, 15) offsets(back)
GROUP BY ALL HAVING txn_count >= 5
"""


def stream_transaction_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect per-customer bursts of four or more transactions at most five minutes apart."""
    job = BurstDetector(spark, resolve_output_folder(spark, output_dir, "bursts"))
    return _replay_in_arrival_order(job, read_transactions(spark, data_dir))


STREAM_TRANSACTION_BURSTS_SQL = f"""
WITH payments AS (
    SELECT *, lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date)
               AS previous
    FROM (SELECT DISTINCT transaction_id, customer_id, transaction_date, amount FROM {HOURLY_ROWS})
    WHERE transaction_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (transaction_date > previous + INTERVAL 5 MINUTES)
                  OVER (PARTITION BY customer_id ORDER BY transaction_date) AS burst
    FROM payments
)
SELECT customer_id, min(transaction_date) AS first_at, max(transaction_date) AS last_at,
       count(*) AS txn_count, {sql.total("amount")} AS amount_sum
FROM numbered GROUP BY customer_id, burst HAVING txn_count >= 4
"""


def stream_geographic_dispersion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a customer transacts in three or more locations in a one-hour tumbling window."""
    job = DispersionAlerts(
        spark, resolve_output_folder(spark, output_dir, "dispersion-alerts")
    )
    return _replay_in_arrival_order(job, read_transactions(spark, data_dir))


STREAM_GEOGRAPHIC_DISPERSION_SQL = f"""
SELECT customer_id, window_start, count(DISTINCT location) AS location_count,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM {HOURLY_ROWS} WHERE location IS NOT NULL GROUP BY ALL HAVING location_count >= 3
"""


def stream_new_category_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on a customer's first transaction in a merchant category, from June 2024 onward."""
    job = NewCategoryAlerts(
        spark, resolve_output_folder(spark, output_dir, "new-category-alerts")
    )
    transactions = read_transactions(spark, data_dir)
    is_history = F.col("received_at") < timestamp_ntz_literal(CATEGORIES_KNOWN_UNTIL)
    job.learn(transactions.filter(is_history))
    return _replay_in_arrival_order(job, transactions.filter(~is_history))


STREAM_NEW_CATEGORY_ALERTS_SQL = f"""
SELECT customer_id, merchant_category, transaction_id, received_at, amount FROM transaction_data
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_category IS NOT NULL
WINDOW pair AS (PARTITION BY customer_id, merchant_category ORDER BY received_at, transaction_id)
QUALIFY row_number() OVER pair = 1 AND received_at >= TIMESTAMP '{CATEGORIES_KNOWN_UNTIL}'
"""


def stream_segment_amount_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on amounts above the customer segment's learned threshold, from April 2024 onward."""
    job = SegmentAmountAlerts(
        spark, resolve_output_folder(spark, output_dir, "segment-amount-alerts")
    )
    transactions = read_transactions(spark, data_dir)
    is_history = F.col("received_at") < timestamp_ntz_literal(LIMITS_LEARNED_UNTIL)
    job.learn(transactions.filter(is_history), read_profiles(spark, data_dir))
    return _replay_in_arrival_order(job, transactions.filter(~is_history))


STREAM_SEGMENT_AMOUNT_ALERTS_SQL = f"""
WITH segmented AS (
    SELECT transaction_id, customer_id, risk_segment, received_at, amount
    FROM transaction_data JOIN {sql.drop_conflicting_keys("customer_profiles")} USING (customer_id)
),
limits AS (
    SELECT risk_segment, avg(amount) + 3 * stddev_samp(amount) AS threshold FROM segmented
    WHERE received_at < TIMESTAMP '{LIMITS_LEARNED_UNTIL}' GROUP BY risk_segment
)
SELECT * FROM segmented JOIN limits USING (risk_segment)
WHERE received_at >= TIMESTAMP '{LIMITS_LEARNED_UNTIL}' AND transaction_id IS NOT NULL
  AND amount > threshold
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1
"""


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: datetime = MODEL_TRAINED_UNTIL,
) -> DataFrame:
    """Train on transactions received before ``trained_until`` and score the rest on arrival."""
    job = FraudScoring(spark, resolve_output_folder(spark, output_dir, "fraud-scoring"))
    transactions = read_transactions(spark, data_dir)
    is_history = F.col("received_at") < timestamp_ntz_literal(trained_until)
    job.learn(transactions.filter(is_history))
    return _replay_in_arrival_order(job, transactions.filter(~is_history))


def stream_merchant_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the fraud rate per merchant category, applying label revisions."""
    job = MerchantRisk(spark, resolve_output_folder(spark, output_dir, "merchant-risk"))
    return _replay_in_arrival_order(job, read_transactions(spark, data_dir))


STREAM_MERCHANT_RISK_SQL = f"""
SELECT merchant_category, count(*) AS txn_count, {sql.mean("fraud_flag")} AS fraud_rate,
       coalesce(txn_count >= 100 AND fraud_rate >= 0.1, false) AS high_risk
FROM {sql.CURRENT_TRANSACTIONS} WHERE merchant_category IS NOT NULL GROUP BY merchant_category
"""


def stream_false_positive_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the weekly false-positive rate per model version as predictions arrive."""
    job = FalsePositiveMonitor(
        spark, resolve_output_folder(spark, output_dir, "false-positive-monitor")
    )
    return replay(
        job, read_predictions(spark, data_dir), F.unix_date("prediction_date")
    )


STREAM_FALSE_POSITIVE_MONITOR_SQL = """
SELECT model_version, date_trunc('week', prediction_date)::DATE AS week_start,
       count(*) AS judged_count, count(*) FILTER (actual_outcome = 'good') AS good_count,
       count(*) FILTER (actual_outcome = 'good' AND business_decision <> 'approve')
           AS false_positives,
       false_positives / nullif(good_count, 0) AS false_positive_rate
FROM model_predictions
WHERE model_version IS NOT NULL AND prediction_date IS NOT NULL
  AND business_decision IN ('approve', 'review', 'decline') AND actual_outcome IN ('good', 'bad')
GROUP BY model_version, week_start
"""
