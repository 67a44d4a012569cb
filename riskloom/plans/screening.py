"""Queries that screen transactions using fraud rules and risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.fraud_study import run_fraud_screening
from riskloom.operators import screening
from riskloom.operators.credit import with_customer_columns
from riskloom.operators.keys import get_latest_transactions
from riskloom.plans import sql_parts as sql
from riskloom.plans.fraud import HIGH_RISK_MERCHANTS_SQL
from riskloom.sources.scratch import materialize, resolve_output_folder, write_and_read
from riskloom.sources.tables import read_profiles, read_transactions

_HOUR_COUNT_SQL = """if(
    customer_id IS NULL OR transaction_date IS NULL, 0,
    count(*) OVER (PARTITION BY customer_id, date_trunc('hour', transaction_date))
)"""
_AMOUNT_ANOMALY_PREDICATE = f"coalesce({sql.zscore('amount')} > 3, false)"


def _high_risk_sql(column: str) -> str:
    window = f"OVER (PARTITION BY {column})"
    return f"coalesce(count({column}) {window} >= 100 AND avg(fraud_flag) {window} >= 0.1, false)"


def _prior_fraud_rate_sql(column: str) -> str:
    return f"""if({column} IS NULL OR transaction_date IS NULL, 0, coalesce(avg(fraud_flag) OVER (
        PARTITION BY {column} ORDER BY epoch(transaction_date::DATE) NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0))"""


def _read_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.get_current_transactions(read_transactions(spark, data_dir))


def segment_amount_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each risk segment's 99th percentile amount and return the transactions above it."""
    folder = resolve_output_folder(spark, output_dir, "segment-thresholds")
    transactions = materialize(
        get_latest_transactions(read_transactions(spark, data_dir))
        .transform(
            with_customer_columns, read_profiles(spark, data_dir), ["risk_segment"]
        )
        .select("transaction_id", "customer_id", "risk_segment", "amount")
    )
    thresholds = write_and_read(
        screening.segment_thresholds(transactions), f"{folder}/thresholds"
    )
    return screening.filter_above_segment_threshold(transactions, thresholds)


SEGMENT_AMOUNT_THRESHOLDS_SQL = f"""
SELECT transaction_id, customer_id, risk_segment, amount,
       quantile_cont(amount::DOUBLE, 0.99) OVER (PARTITION BY risk_segment) AS threshold
FROM {sql.CURRENT_TRANSACTIONS} LEFT JOIN {sql.drop_conflicting_keys("customer_profiles")} USING (customer_id)
QUALIFY amount > threshold
"""


def composite_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's risk score from its amount, velocity, location and category."""
    return screening.compute_composite_risk_scores(
        _read_current_transactions(spark, data_dir)
    )


COMPOSITE_RISK_SCORE_SQL = f"""
SELECT *,
       (amount_zscore / (amount_zscore + 3) + hour_count / (hour_count + 5)
        + location_rate / (location_rate + 0.1) + category_rate / (category_rate + 0.1)) / 4
           AS risk_score
FROM (
    SELECT transaction_id, coalesce({sql.zscore("amount")}, 0) AS amount_zscore,
           {_HOUR_COUNT_SQL} AS hour_count, {_prior_fraud_rate_sql("location")} AS location_rate,
           {_prior_fraud_rate_sql("merchant_category")} AS category_rate
    FROM {sql.CURRENT_TRANSACTIONS}
)
"""


def step_up_authentication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that require step-up authentication, with the rules they triggered."""
    return screening.flag_step_up_transactions(
        _read_current_transactions(spark, data_dir)
    )


STEP_UP_AUTHENTICATION_SQL = f"""
SELECT transaction_id, customer_id, {_high_risk_sql("location")} AS risky_location,
       {_AMOUNT_ANOMALY_PREDICATE} AS unusual_amount,
       placed AND count(*) OVER past_hour >= 5 AS velocity_breach,
       placed AND merchant_category IS NOT NULL
           AND rank() OVER in_all > 1 AND rank() OVER in_category = 1 AS new_category
FROM (
    SELECT *, customer_id IS NOT NULL AND transaction_date IS NOT NULL AS placed
    FROM {sql.CURRENT_TRANSACTIONS}
)
WINDOW in_all AS (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST),
       in_category AS (
           PARTITION BY customer_id, merchant_category ORDER BY transaction_date NULLS LAST
       ),
       past_hour AS (
           PARTITION BY customer_id ORDER BY epoch_us(transaction_date)
           RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
       )
QUALIFY risky_location OR unusual_amount OR velocity_breach OR new_category
"""


def screening_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each screening rule against fraud labels and return its confusion matrix."""
    return screening.backtest_rules(_read_current_transactions(spark, data_dir))


_RULE_COUNTS_SQL = sql.union_all(f"""SELECT '{rule}' AS rule,
               count(*) FILTER (by_{rule} AND fraud_flag = 1) AS true_positives,
               count(*) FILTER (by_{rule} AND fraud_flag = 0) AS false_positives,
               count(*) FILTER (NOT by_{rule} AND fraud_flag = 1) AS false_negatives,
               count(*) FILTER (NOT by_{rule} AND fraud_flag = 0) AS true_negatives
        FROM fired""" for rule in ("amount", "velocity", "location", "merchant", "any"))
SCREENING_RULE_BACKTEST_SQL = f"""
WITH fired AS MATERIALIZED (
    SELECT fraud_flag, {_AMOUNT_ANOMALY_PREDICATE} AS by_amount, {_HOUR_COUNT_SQL} >= 5 AS by_velocity,
           {_high_risk_sql("location")} AS by_location,
           {_high_risk_sql("merchant_category")} AS by_merchant,
           by_amount OR by_velocity OR by_location OR by_merchant AS by_any
    FROM {sql.CURRENT_TRANSACTIONS}
)
{_RULE_COUNTS_SQL}
"""


def fraud_screening_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and cap amounts, then report on velocity, anomalies, locations and risky merchants."""
    folder = resolve_output_folder(spark, output_dir, "fraud-screening")
    return run_fraud_screening(read_transactions(spark, data_dir), folder)


FRAUD_SCREENING_REPORT_SQL = f"""
WITH cleaned AS MATERIALIZED {sql.impute_and_cap("transaction_data", ["amount"])}
SELECT 'velocity' AS section, 'all' AS item, coalesce(sum(n), 0)::BIGINT AS txn_count,
       max(spent) AS value
FROM (
    SELECT count(transaction_id) AS n, sum(amount) AS spent FROM cleaned
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_id, date_trunc('hour', transaction_date)
)
UNION ALL SELECT 'anomalies', 'all', count(transaction_id), avg(amount)
FROM (SELECT * FROM cleaned QUALIFY {sql.zscore("amount")} > 3)
UNION ALL SELECT 'location', location, count(transaction_id), avg(amount)
FROM cleaned WHERE location IS NOT NULL GROUP BY location
UNION ALL SELECT 'merchant', merchant_category, txn_count, fraud_rate
FROM ({HIGH_RISK_MERCHANTS_SQL})
"""
