"""Queries that impute missing values, cap outliers and normalize feature strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_in_parallel
from riskloom.jobs.data_quality import impute_and_cap_approx
from riskloom.operators import cleaning
from riskloom.operators.credit import RISK_FACTORS
from riskloom.operators.frames import spread, union_by_name
from riskloom.plans import sql_parts as sql
from riskloom.schemas import APPLICATIONS, TRANSACTIONS
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import (
    read_applications,
    read_predictions,
    read_profiles,
    read_table,
    read_transactions,
)

PROFILE_NUMERIC_COLUMNS = (
    "customer_age",
    "annual_income",
    "behavioral_score",
    "credit_score",
)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing profile ages, incomes and scores with the exact median."""
    profiles = read_profiles(spark, data_dir).select(
        "customer_id", *PROFILE_NUMERIC_COLUMNS
    )
    return cleaning.impute_median(profiles, PROFILE_NUMERIC_COLUMNS)


IMPUTE_MEDIAN_SQL = f"""
SELECT customer_id, {", ".join(PROFILE_NUMERIC_COLUMNS)}
FROM {sql.filled("customer_profiles", PROFILE_NUMERIC_COLUMNS)}
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's original amount and its amount capped at the exact p99."""
    amounts = read_transactions(spark, data_dir).select(
        "transaction_id",
        "received_at",
        "amount",
        F.col("amount").alias("capped_amount"),
    )
    return cleaning.cap_outliers(amounts, ["capped_amount"])


CAP_OUTLIERS_SQL = """
SELECT transaction_id, received_at, amount, if(amount > cap, cap, amount::DOUBLE) AS capped_amount
FROM (SELECT *, quantile_cont(amount::DOUBLE, 0.99) OVER () AS cap FROM transaction_data)
"""


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute application risk factors with the median and cap them at the 99th percentile."""
    applications = read_applications(spark, data_dir).select(
        "application_id", *RISK_FACTORS
    )
    return cleaning.clean_numeric(applications, RISK_FACTORS)


CLEAN_NUMERIC_SQL = f"""
SELECT application_id, {", ".join(RISK_FACTORS)}
FROM {sql.impute_and_cap("credit_applications", RISK_FACTORS)}
"""


def approx_clean_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transactions and applications cleaned with approximate quantiles; return the limits."""
    output_path = resolve_output_folder(spark, output_dir, "cleaned-tables")
    columns_by_table = {TRANSACTIONS.name: ["amount"], APPLICATIONS.name: RISK_FACTORS}

    def clean_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        report = impute_and_cap_approx(
            df, columns_by_table[name], f"{output_path}/{name}.parquet"
        )
        return report.select(F.lit(name).alias("table_name"), "*")

    return union_by_name(run_in_parallel(spark, clean_table, columns_by_table).values())


def normalize_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each prediction's feature string to valid JSON and report its parse status."""
    normalized = cleaning.normalize_features(spread(read_predictions(spark, data_dir)))
    return normalized.select("prediction_id", "status", "key_count", "features_json")
