"""Fraud report jobs: exploratory analysis of a CSV file, and screening of cleaned amounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import named
from riskloom.functions.numeric import mean, total
from riskloom.jobs.reports import unpivot_metrics, section, write_tables
from riskloom.operators import fraud
from riskloom.operators.anomalies import (
    ZSCORE_THRESHOLD,
    amount_anomalies,
    feature_anomalies,
)
from riskloom.operators.cleaning import clean_numeric
from riskloom.operators.frames import union_by_name
from riskloom.operators.profiling import describe, histogram, preview, table_shape
from riskloom.operators.velocity import HOUR, velocity, compute_velocity_totals
from riskloom.schemas import TRANSACTION_COLUMNS, TRANSACTIONS, TransactionColumns
from riskloom.sources.csv_files import STANDARD_CSV, CsvFormat, read_csv
from riskloom.sources.scratch import materialize


def _build_study_summary(report: dict[str, DataFrame]) -> DataFrame:
    velocity_stats = report["velocity"].agg(
        F.count("*").alias("buckets"),
        mean("amount_count").alias("mean_count"),
        F.max("amount_count").alias("max_count"),
        mean("amount_sum").alias("mean_sum"),
        F.max("amount_sum").alias("max_sum"),
    )
    top_risk_locations = fraud.get_top_risk_locations(report["locations"])
    row_count_columns = F.lit("rows"), F.col("row_count")
    return union_by_name(
        [
            section("shape", report["shape"], *row_count_columns),
            section("histogram", report["histogram"], F.col("bin"), F.col("n")),
            section("hour", report["hours"], F.col("hour"), F.col("txn_count")),
            section("anomalies", table_shape(report["anomalies"]), *row_count_columns),
            section(
                "velocity",
                unpivot_metrics(velocity_stats),
                F.col("metric"),
                F.col("value"),
            ),
            section(
                "location", top_risk_locations, F.col("location"), F.col("fraud_rate")
            ),
        ]
    )


def run_fraud_study(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Analyze a transaction CSV: amounts, hourly counts, anomalies, velocity and locations.

    The file is parsed once. Writes every table to ``report_dir`` and returns the summary metrics
    as rows of ``section``, ``item`` and ``value``.
    """
    parsed = read_csv(spark, input_path, TRANSACTIONS.fields, csv_format, infer=False)
    transactions = materialize(parsed)
    tables = {
        "shape": table_shape(transactions),
        "sample": preview(transactions, [F.asc_nulls_last("transaction_id")]),
        "histogram": histogram(transactions, "amount"),
        "hours": fraud.hourly_counts(transactions),
        "anomalies": amount_anomalies(transactions),
        "velocity": compute_velocity_totals(transactions),
        "locations": fraud.location_risk(transactions),
    }
    report = write_tables(tables, report_dir)
    write_tables({"velocity_summary": describe(report["velocity"])}, report_dir)
    return _build_study_summary(report)


def run_fraud_screening(
    transactions: DataFrame,
    report_dir: str,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
    window: str | timedelta = HOUR,
    amount_threshold: float | None = None,
    features: Sequence[str | Column] | None = None,
    zscore_threshold: float = ZSCORE_THRESHOLD,
    min_transactions: int = fraud.MIN_TRANSACTIONS,
    min_fraud_rate: float = fraud.HIGH_FRAUD_RATE,
) -> DataFrame:
    """Impute and cap amounts, then write velocity, anomalies, locations and high-risk merchants.

    Anomaly detection runs on ``features``, which defaults to the amount column. Returns rows of
    ``section``, ``item``, ``txn_count`` and ``value``.
    """
    cleaned = clean_numeric(transactions, [columns.amount])
    locations = materialize(fraud.location_risk(cleaned, places=None, columns=columns))
    high_risk_merchants = fraud.find_high_risk_merchants(
        cleaned, min_transactions, min_fraud_rate, columns=columns
    )
    tables = {
        "velocity": velocity(cleaned, window, amount_threshold, columns=columns),
        "anomalies": feature_anomalies(
            cleaned, features or [columns.amount], zscore_threshold
        ),
        "locations": fraud.round_location_risk(locations),
        "merchants": high_risk_merchants.orderBy("position"),
    }
    report = write_tables(tables, report_dir)

    velocity_stats = report["velocity"].agg(
        total("txn_count").alias("txn_count"),
        F.max(F.when(F.col("amount_count") > 0, F.col("amount_sum"))).alias("value"),
    )
    anomaly_stats = report["anomalies"].agg(
        F.count(named(columns.key)).alias("txn_count"),
        mean(named(columns.amount)).alias("value"),
    )
    txn_count = F.col("txn_count")
    category = F.col("merchant_category")
    return union_by_name(
        [
            section(
                "velocity", velocity_stats, F.lit("all"), F.col("value"), txn_count
            ),
            section(
                "anomalies", anomaly_stats, F.lit("all"), F.col("value"), txn_count
            ),
            section(
                "location",
                locations,
                F.col("location"),
                F.col("amount_mean"),
                txn_count,
            ),
            section(
                "merchant",
                report["merchants"],
                category,
                F.col("fraud_rate"),
                txn_count,
            ),
        ]
    )
