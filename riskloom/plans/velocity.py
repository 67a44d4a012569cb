"""Queries on customer transaction velocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import velocity
from riskloom.operators.keys import get_latest_transactions
from riskloom.operators.profiling import describe
from riskloom.plans import sql_parts as sql
from riskloom.plans.fraud import HIGH_VALUE_THRESHOLD
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_transactions

SPEND_PERCENTILES = (25, 50, 75, 95, 99)

VELOCITY_AGGS = f"""
    count(transaction_id) AS txn_count, {sql.total("amount")} AS amount_sum,
    {sql.mean("amount")} AS amount_mean
"""
HOURLY_ROWS = """(
    SELECT *, date_trunc('hour', transaction_date) AS window_start FROM transaction_data
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)"""


def velocity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and amount count, sum and mean per customer and hour."""
    return velocity.velocity(read_transactions(spark, data_dir))


VELOCITY_METRICS_SQL = f"""
SELECT customer_id, window_start, count(transaction_id) AS txn_count, count(amount) AS amount_count,
       {sql.total("amount")} AS amount_sum, {sql.mean("amount")} AS amount_mean
FROM {HOURLY_ROWS} GROUP BY ALL
"""


def velocity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum amounts per customer and hour without reading transaction IDs."""
    return velocity.compute_velocity_totals(read_transactions(spark, data_dir))


VELOCITY_TOTALS_SQL = (
    f"SELECT * EXCLUDE (txn_count, amount_mean) FROM ({VELOCITY_METRICS_SQL})"
)


def high_value_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions with amounts above 500 per customer in seven-hour tumbling windows."""
    velocity_df = velocity.velocity(
        read_transactions(spark, data_dir), "7 hours", HIGH_VALUE_THRESHOLD
    )
    return velocity_df.drop("amount_count")


HIGH_VALUE_VELOCITY_SQL = f"""
SELECT customer_id, time_bucket(INTERVAL 7 HOURS, transaction_date, origin) AS window_start,
       {VELOCITY_AGGS}
FROM (
    SELECT *, (min(transaction_date) OVER ())::DATE::TIMESTAMP AS origin
    FROM transaction_data WHERE amount > {HIGH_VALUE_THRESHOLD} AND transaction_date IS NOT NULL
)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def calendar_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's transactions by calendar week and by calendar month."""
    velocity_df = velocity.calendar_velocity(
        read_transactions(spark, data_dir), ["week", "month"]
    )
    return velocity_df.drop("amount_count")


CALENDAR_VELOCITY_SQL = sql.union_all(f"""SELECT '{period}' AS period, customer_id,
               (date_trunc('{period}', window_start) + INTERVAL 1 {period})::DATE - 1 AS period_end,
               {VELOCITY_AGGS}
        FROM {HOURLY_ROWS} GROUP BY ALL""" for period in ("week", "month"))


def velocity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of customers' hourly counts and sums."""
    hourly_totals = velocity_totals(spark, data_dir).select(
        "amount_count", "amount_sum"
    )
    return describe(materialize(hourly_totals))


VELOCITY_SUMMARY_SQL = sql.union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {column}::DOUBLE AS x FROM ({VELOCITY_TOTALS_SQL}))"""
    for column in ("amount_count", "amount_sum")
)


def rolling_velocity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a customer has five or more transactions in the trailing hour."""
    return velocity.find_velocity_breaches(
        get_latest_transactions(read_transactions(spark, data_dir))
    )


ROLLING_VELOCITY_BREACHES_SQL = f"""
SELECT DISTINCT customer_id, transaction_date, count(*) OVER past_hour AS txn_count,
       coalesce(sum(amount) OVER past_hour, 0)::DECIMAL(25, 2) AS amount_sum
FROM {sql.CURRENT_TRANSACTIONS}
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW past_hour AS (
    PARTITION BY customer_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
QUALIFY txn_count >= 5
"""


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of hourly customer spend for setting limits."""
    return velocity.estimate_spend_quantiles(
        read_transactions(spark, data_dir), SPEND_PERCENTILES
    )
