"""Credit risk queries for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import credit
from riskloom.operators.correlation import compute_correlation_matrix
from riskloom.plans import sql_parts as sql
from riskloom.sources.tables import read_applications, read_bureau, read_profiles

APPLICATION_SEGMENTS = ("loan_purpose", "employment_status", "application_status")
PROFILE_SEGMENTS = ("risk_segment", "city")
CORRELATION_COLUMNS = (*credit.RISK_FACTORS, "default_flag")
APPLICATION_FACTORS = (
    "default_flag",
    "loan_amount",
    "debt_to_income_ratio",
    "credit_score",
)
PROFILE_FACTORS = ("customer_age", "account_tenure", "behavioral_score")
BUREAU_FACTORS = (
    "credit_history_length",
    "total_credit_limit",
    "credit_utilization",
    "payment_history",
    "public_records",
)

PORTFOLIO_AGGS = f"""
    {sql.mean("default_flag")} AS default_rate, {sql.mean("credit_score")} AS avg_credit_score,
    {sql.count_if("credit_score < 600")} / nullif(count(*), 0) AS high_risk_proportion
"""
SEGMENT_AGGS = f"""
    {sql.round_half_even(sql.mean("default_flag"), 2)} AS default_rate,
    {sql.round_half_even(sql.mean("credit_score"), 2)} AS avg_credit_score,
    {sql.round_half_even(sql.mean("loan_amount"), 2)} AS avg_loan_amount
"""


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio default rate, mean credit score and proportion of scores below 600."""
    return credit.compute_risk_metrics(read_applications(spark, data_dir))


RISK_METRICS_SQL = f"SELECT {PORTFOLIO_AGGS} FROM credit_applications"


def monthly_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio risk metrics and the cumulative default rate per application month."""
    return credit.compute_monthly_risk_metrics(read_applications(spark, data_dir))


MONTHLY_RISK_METRICS_SQL = f"""
SELECT month, count(*) AS application_count, {sql.total("loan_amount")} AS loan_sum,
       {PORTFOLIO_AGGS},
       sum(sum(default_flag)) OVER so_far / nullif(sum(count(default_flag)) OVER so_far, 0)
           AS default_rate_to_date
FROM (SELECT *, date_trunc('month', application_date)::DATE AS month FROM credit_applications)
WHERE month IS NOT NULL
GROUP BY month
WINDOW so_far AS (ORDER BY month)
"""


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, mean score and mean loan amount by purpose, employment and status."""
    return credit.compute_risk_by_segments(
        read_applications(spark, data_dir), APPLICATION_SEGMENTS
    )


SEGMENT_RISK_SQL = sql.union_all(
    f"""SELECT '{column}' AS segment_column, {column} AS segment, {SEGMENT_AGGS}
        FROM credit_applications WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in APPLICATION_SEGMENTS
)


def customer_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, mean score and mean loan amount by applicant risk segment and city."""
    return credit.compute_risk_by_profile_segments(
        read_applications(spark, data_dir),
        read_profiles(spark, data_dir),
        PROFILE_SEGMENTS,
    )


CUSTOMER_SEGMENT_RISK_SQL = sql.union_all(
    f"""SELECT '{column}' AS segment_column, segment, count(*) AS application_count,
               count(DISTINCT customer_id) AS customer_count, {SEGMENT_AGGS}
        FROM credit_applications
        JOIN (SELECT customer_id, {column} AS segment FROM {sql.drop_conflicting_keys("customer_profiles")})
            USING (customer_id)
        WHERE segment IS NOT NULL GROUP BY segment""" for column in PROFILE_SEGMENTS
)


def risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of application risk factors and the default flag."""
    return compute_correlation_matrix(
        read_applications(spark, data_dir), CORRELATION_COLUMNS
    )


RISK_CORRELATION_SQL = sql.correlations("credit_applications", CORRELATION_COLUMNS)


def bureau_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of application, profile and bureau factors and defaults."""
    enriched = (
        read_applications(spark, data_dir)
        .transform(
            credit.with_customer_columns,
            read_profiles(spark, data_dir),
            PROFILE_FACTORS,
        )
        .transform(
            credit.with_customer_columns, read_bureau(spark, data_dir), BUREAU_FACTORS
        )
    )
    return compute_correlation_matrix(
        enriched, APPLICATION_FACTORS + PROFILE_FACTORS + BUREAU_FACTORS
    )


BUREAU_RISK_CORRELATION_SQL = f"""
WITH extended AS MATERIALIZED (
    SELECT a.*, {", ".join(PROFILE_FACTORS + BUREAU_FACTORS)}
    FROM credit_applications a
    LEFT JOIN {sql.drop_conflicting_keys("customer_profiles")} p USING (customer_id)
    LEFT JOIN {sql.drop_conflicting_keys("credit_bureau_data")} b USING (customer_id)
)
{sql.correlations("extended", APPLICATION_FACTORS + PROFILE_FACTORS + BUREAU_FACTORS)}
"""
