"""Fraud analysis by amount, hour, location and merchant category."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import holds, named, all_not_null
from riskloom.functions.numeric import (
    mean,
    as_numeric,
    safe_divide,
    round_half_even,
    sample_std,
    total,
)
from riskloom.functions.sketches import distinct_sketch
from riskloom.functions.times import timestamp_ntz_literal, month_start
from riskloom.operators.frames import get_top_n, with_running_totals
from riskloom.schemas import TRANSACTION_COLUMNS, TransactionColumns

# Minimum transaction count and fraud rate for a location or category to be high-risk.
MIN_TRANSACTIONS = 100
HIGH_FRAUD_RATE = 0.1
LOCATION_DECIMAL_PLACES = 3
TOP_LOCATIONS = 5
# Minimum distinct locations in a day or hour for a customer's activity to count as dispersed.
MIN_DISPERSED_LOCATIONS = 3
FRAUD_PATTERN_COLUMNS = ("merchant_category", "transaction_type", "location")


def filter_high_value(
    transactions: DataFrame,
    threshold: float | Decimal | None,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Keep rows with an amount strictly above ``threshold``. None or 0 disables the filter."""
    if not threshold:
        return transactions
    return transactions.filter(
        as_numeric(transactions, columns.amount) > F.lit(threshold)
    )


def hourly_counts(
    transactions: DataFrame, *, columns: TransactionColumns = TRANSACTION_COLUMNS
) -> DataFrame:
    """Count transactions by hour of day, omitting hours with no transactions."""
    return (
        transactions.filter(all_not_null(columns.time))
        .groupBy(F.hour(named(columns.time)).alias("hour"))
        .agg(F.count("*").alias("txn_count"))
    )


def location_risk(
    transactions: DataFrame,
    *,
    places: int | None = LOCATION_DECIMAL_PLACES,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Compute transaction count, amount mean and standard deviation, and fraud rate per location.

    Metrics are rounded to ``places`` decimal places unless it is None.
    """
    amount = as_numeric(transactions, columns.amount)
    location_stats = (
        transactions.filter(all_not_null(columns.location))
        .groupBy(named(columns.location).alias("location"))
        .agg(
            F.count(named(columns.key)).alias("txn_count"),
            mean(amount).alias("amount_mean"),
            sample_std(amount).alias("amount_std"),
            mean(as_numeric(transactions, columns.flag)).alias("fraud_rate"),
        )
    )
    return (
        location_stats
        if places is None
        else round_location_risk(location_stats, places)
    )


def round_location_risk(
    location_stats: DataFrame, places: int = LOCATION_DECIMAL_PLACES
) -> DataFrame:
    metric_cols = ("amount_mean", "amount_std", "fraud_rate")
    return location_stats.withColumns(
        {name: round_half_even(F.col(name), places) for name in metric_cols}
    )


def get_top_risk_locations(
    location_stats: DataFrame, n: int = TOP_LOCATIONS
) -> DataFrame:
    """Return the top ``n`` rows of ``location_risk`` by fraud rate, breaking ties by location."""
    return get_top_n(location_stats, [F.desc_nulls_last("fraud_rate"), "location"], n)


def is_high_risk(
    min_transactions: int = MIN_TRANSACTIONS, min_rate: float = HIGH_FRAUD_RATE
) -> Column:
    """Return whether ``txn_count`` and ``fraud_rate`` both meet their thresholds."""
    return holds(
        (F.col("txn_count") >= min_transactions) & (F.col("fraud_rate") >= min_rate)
    )


def compute_fraud_rates(
    transactions: DataFrame,
    group_col: str,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Compute ``txn_count`` and ``fraud_rate`` per non-null value of ``group_col``."""
    return (
        transactions.filter(all_not_null(group_col))
        .groupBy(named(group_col))
        .agg(
            F.count(named(columns.key)).alias("txn_count"),
            mean(as_numeric(transactions, columns.flag)).alias("fraud_rate"),
        )
    )


def find_high_risk_merchants(
    transactions: DataFrame,
    min_transactions: int = MIN_TRANSACTIONS,
    min_rate: float = HIGH_FRAUD_RATE,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Return categories that meet both thresholds, with ``position`` by descending fraud rate."""
    high_risk_categories = (
        compute_fraud_rates(transactions, columns.category, columns=columns)
        .filter(is_high_risk(min_transactions, min_rate))
        .withColumnRenamed(columns.category, "merchant_category")
    )
    return with_running_totals(
        high_risk_categories,
        keys=[],
        block=F.floor(F.col("fraud_rate") * -10_000),
        order=[F.desc("fraud_rate"), "merchant_category"],
        totals={"position": F.lit(1)},
    ).withColumn("position", F.col("position").cast("int"))


def compute_category_trends(transactions: DataFrame) -> DataFrame:
    """Compute daily volume, fraud rate, previous-day count and rolling 7-day rate per category."""
    daily = (
        transactions.filter(all_not_null("merchant_category", "transaction_date"))
        .groupBy("merchant_category", F.to_date("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("txn_count"),
            total("amount").alias("amount_sum"),
            F.sum("fraud_flag").alias("frauds"),
            F.count("fraud_flag").alias("labelled"),
        )
    )
    category_window = Window.partitionBy("merchant_category").orderBy("day_number")
    previous_day_window = category_window.rangeBetween(-1, -1)
    window_7d = category_window.rangeBetween(-6, 0)
    return daily.withColumn("day_number", F.unix_date("day")).select(
        "merchant_category",
        "day",
        "txn_count",
        "amount_sum",
        safe_divide("frauds", "labelled").alias("fraud_rate"),
        F.coalesce(F.sum("txn_count").over(previous_day_window), F.lit(0)).alias(
            "previous_day_count"
        ),
        safe_divide(
            F.sum("frauds").over(window_7d), F.sum("labelled").over(window_7d)
        ).alias("fraud_rate_7d"),
    )


def find_multi_location_days(
    transactions: DataFrame, min_locations: int = MIN_DISPERSED_LOCATIONS
) -> DataFrame:
    """Find customer-days with at least ``min_locations`` locations and report the most frequent."""
    location_counts = (
        transactions.filter(all_not_null("customer_id", "transaction_date", "location"))
        .groupBy("customer_id", F.to_date("transaction_date").alias("day"), "location")
        .count()
    )
    return (
        location_counts.groupBy("customer_id", "day")
        .agg(
            F.sum("count").alias("txn_count"),
            F.count("*").alias("location_count"),
            F.min(F.struct(-F.col("count"), "location"))["location"].alias(
                "main_location"
            ),
            safe_divide(F.sum("count") - F.max("count"), F.sum("count")).alias(
                "away_share"
            ),
        )
        .filter(F.col("location_count") >= min_locations)
    )


def find_new_fraud_patterns(transactions: DataFrame, since: datetime) -> DataFrame:
    """Find category, type and location combinations whose first fraud is at or after ``since``."""
    return (
        transactions.filter(
            (F.col("fraud_flag") == 1)
            & all_not_null("transaction_date", *FRAUD_PATTERN_COLUMNS)
        )
        .groupBy(*FRAUD_PATTERN_COLUMNS)
        .agg(
            F.count("*").alias("fraud_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total("amount").alias("amount_sum"),
            F.min("transaction_date").alias("first_seen"),
        )
        .filter(F.col("first_seen") >= timestamp_ntz_literal(since))
    )


def estimate_location_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers and fraud victims per location, by month and overall.

    Monthly HyperLogLog sketches are merged for period ``all``, so returning customers count once.
    """
    customer_id = F.col("customer_id")
    monthly_sketches = (
        transactions.filter(all_not_null("location", "customer_id", "transaction_date"))
        .groupBy("location", month_start("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("txn_count"),
            distinct_sketch(customer_id).alias("customers"),
            distinct_sketch(F.when(F.col("fraud_flag") == 1, customer_id)).alias(
                "victims"
            ),
        )
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("location", "period")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("victims")).alias("victim_estimate"),
        )
    )
