"""Customer-level behaviour profiles, risk exposure and point-in-time loan application features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import mean, safe_divide, total
from riskloom.operators.keys import drop_conflicting_keys
from riskloom.schemas import MONEY_TOTAL

# Night is defined as midnight through the end of this hour.
LAST_NIGHT_HOUR = 5
LOOKBACK_DAYS = 90


def night_share() -> Column:
    """Return an aggregate expression for the fraction of timestamped transactions made at night."""
    is_night = F.hour("transaction_date") <= LAST_NIGHT_HOUR
    return safe_divide(F.count_if(is_night), F.count("transaction_date"))


def compute_customer_modes(
    transactions: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compute ``top_<feature>``, ``top_<feature>_share`` and ``<feature>_count`` per customer.

    These are the non-null mode (the lowest value on a tie), its relative frequency and the distinct
    count. Pre-aggregating by value avoids holding all of a customer's values in one buffer.
    """
    value_counts = (
        transactions.filter(all_not_null("customer_id"))
        .select("customer_id", *(value.alias(name) for name, value in features.items()))
        .groupingSets(
            [["customer_id", name] for name in features], "customer_id", *features
        )
        .count()
    )
    aggs = []
    for name in features:
        frequency = F.when(all_not_null(name), F.col("count"))
        aggs += [
            F.min(F.when(all_not_null(name), F.struct(-frequency, name)))[name].alias(
                f"top_{name}"
            ),
            safe_divide(F.max(frequency), F.sum(frequency)).alias(f"top_{name}_share"),
            F.count(name).alias(f"{name}_count"),
        ]
    return value_counts.groupBy("customer_id").agg(*aggs)


def build_risk_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each customer's totals, fraud rate and most frequent location, category and hour."""
    totals = (
        transactions.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("txn_count"),
            total("amount").alias("amount_sum"),
            mean("amount").alias("amount_mean"),
            mean("fraud_flag").alias("fraud_rate"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
            night_share().alias("night_share"),
        )
    )
    features = {
        "location": F.col("location"),
        "category": F.col("merchant_category"),
        "hour": F.hour("transaction_date"),
    }
    behaviour_cols = ("location_count", "top_location", "top_category", "top_hour")
    joined = totals.join(compute_customer_modes(transactions, features), "customer_id")
    return joined.select(
        *totals.drop("night_share").columns, *behaviour_cols, "night_share"
    )


def build_risk_overview(
    profiles: DataFrame,
    bureau: DataFrame,
    applications: DataFrame,
    predictions: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Summarise credit and fraud exposure for every customer with an unambiguous profile.

    Each table is reduced to one row per customer first to avoid join fan-out.
    """
    bureau_scores = drop_conflicting_keys(bureau, "customer_id").select(
        "customer_id", F.col("credit_score").alias("bureau_score")
    )
    loan_totals = applications.groupBy("customer_id").agg(
        F.count("*").alias("application_count"),
        F.sum("loan_amount").alias("loan_sum"),
        F.count_if(F.col("default_flag") == 1).alias("default_count"),
    )
    txn_totals = transactions.groupBy("customer_id").agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("amount_sum"),
        F.count_if(F.col("fraud_flag") == 1).alias("fraud_count"),
    )
    latest_score = F.max(F.struct("prediction_date", "risk_score"))["risk_score"]
    risk_scores = (
        predictions.filter(all_not_null("prediction_date", "risk_score"))
        .groupBy("customer_id")
        .agg(latest_score.alias("latest_risk_score"))
    )
    overview = drop_conflicting_keys(profiles, "customer_id").select(
        "customer_id", "risk_segment"
    )
    for metrics in (bureau_scores, loan_totals, txn_totals, risk_scores):
        overview = overview.join(metrics, "customer_id", "left")
    return overview.fillna(0, [*loan_totals.columns[1:], *txn_totals.columns[1:]])


def _compute_lookback_deltas(transactions: DataFrame, lookback_days: int) -> DataFrame:
    """Return signed deltas per customer for the days transactions enter and exit the lookback.

    A transaction enters the window the day after the later of its transaction and received dates.
    """
    txn_date = F.to_date("transaction_date")
    entry_date = F.date_add(F.greatest(txn_date, F.to_date("received_at")), 1)
    exit_date = F.date_add(txn_date, lookback_days + 1)
    sign = F.col("sign")
    return (
        transactions.filter(
            all_not_null("customer_id", "transaction_date") & (entry_date < exit_date)
        )
        .groupBy("customer_id", entry_date.alias("enters"), exit_date.alias("leaves"))
        .agg(
            F.count("*").alias("count"),
            total("amount").alias("sum"),
            F.count_if(F.col("fraud_flag") == 1).alias("frauds"),
            F.max("transaction_date").alias("latest"),
        )
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .select(
            "customer_id",
            F.when(sign > 0, F.col("enters")).otherwise(F.col("leaves")).alias("day"),
            *((F.col(name) * sign).alias(name) for name in ("count", "sum", "frauds")),
            "latest",
        )
    )


def compute_prior_activity(
    applications: DataFrame, transactions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate the customer's recent transactions known before each application's date.

    Avoids a range join between applications and transactions by taking a running sum of lookback
    window deltas, with at most one row per customer per day.
    """
    keys = ["application_id", "customer_id", "application_date"]
    valid_applications = applications.filter(all_not_null(*keys)).select(*keys)
    application_days = valid_applications.select(
        "customer_id",
        F.col("application_date").alias("day"),
        F.lit(True).alias("asked"),
    )
    daily_deltas = (
        _compute_lookback_deltas(transactions, lookback_days)
        .unionByName(application_days, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(
            *(total(name).alias(name) for name in ("count", "sum", "frauds")),
            *(F.max(name).alias(name) for name in ("latest", "asked")),
        )
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    txn_count = F.sum("count").over(running_window)
    prior_activity = daily_deltas.select(
        "customer_id",
        F.col("day").alias("application_date"),
        "asked",
        txn_count.alias("txn_count"),
        F.sum("sum").over(running_window).cast(MONEY_TOTAL).alias("amount_sum"),
        F.sum("frauds").over(running_window).alias("fraud_count"),
        # The latest transaction expires last, so a running max is valid for a non-empty lookback.
        F.when(txn_count > 0, F.max("latest").over(running_window)).alias(
            "last_transaction_at"
        ),
    )
    return (
        valid_applications.distinct()
        .join(prior_activity.filter("asked"), ["customer_id", "application_date"])
        .select(*keys, "txn_count", "amount_sum", "fraud_count", "last_transaction_at")
    )
