"""Transaction screening: segment thresholds, composite scores, step-up flags and rule backtests.

These functions expect one row per transaction and scan their input several times. Use
``get_current_transactions`` to deduplicate and materialize a feed first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import any_of, holds, all_not_null
from riskloom.functions.numeric import safe_divide
from riskloom.functions.times import hour_start
from riskloom.operators.anomalies import ZSCORE_THRESHOLD, zscores
from riskloom.operators.frames import as_lookup, with_match
from riskloom.operators.fraud import HIGH_FRAUD_RATE, compute_fraud_rates, is_high_risk
from riskloom.operators.keys import get_latest_transactions
from riskloom.operators.model_quality import confusion_matrix_aggs
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.velocity import VELOCITY_LIMIT, find_velocity_breaches
from riskloom.sources.scratch import materialize

SCREENED_COLUMNS = (
    "customer_id",
    "transaction_date",
    "amount",
    "merchant_category",
    "location",
    "fraud_flag",
)
SEGMENT_THRESHOLD_QUANTILE = 0.99

# The value at which each component of the composite score normalizes to 0.5.
ALERT_THRESHOLDS = {
    "amount_zscore": ZSCORE_THRESHOLD,
    "hour_count": VELOCITY_LIMIT,
    "location_rate": HIGH_FRAUD_RATE,
    "category_rate": HIGH_FRAUD_RATE,
}


def get_current_transactions(
    feed: DataFrame, columns: Sequence[str] = SCREENED_COLUMNS
) -> DataFrame:
    """Materialize the ID and ``columns`` of the latest received row for each transaction."""
    return materialize(get_latest_transactions(feed).select("transaction_id", *columns))


def segment_thresholds(
    transactions: DataFrame, probability: float = SEGMENT_THRESHOLD_QUANTILE
) -> DataFrame:
    """Compute the exact amount quantile per ``risk_segment``, including the null segment."""
    return compute_exact_quantiles(
        transactions, ["risk_segment"], "amount", {"threshold": probability}
    )


def filter_above_segment_threshold(
    transactions: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Add the ``threshold`` of each ``risk_segment`` and keep transactions strictly above it."""
    lookup = thresholds.select(
        F.col("risk_segment").alias("limited_segment"), "threshold"
    )
    return (
        transactions.join(
            lookup, F.col("risk_segment").eqNullSafe(F.col("limited_segment"))
        )
        .filter(F.col("amount") > F.col("threshold"))
        .drop("limited_segment")
    )


def _amount_zscore(transactions: DataFrame) -> Column:
    return F.coalesce(zscores(transactions, ["amount"])[0], F.lit(0.0))


def _with_hour_count(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the transaction count for the row's customer and clock hour, or 0 if either is null."""
    join_keys = ["hour", "customer_id"]
    has_keys = all_not_null("customer_id", "transaction_date")
    hour_column = {"hour": hour_start("transaction_date")}
    counts = (
        transactions.filter(has_keys)
        .withColumns(hour_column)
        .groupBy(*join_keys)
        .count()
    )
    # Most customer-hours have a single transaction, so omit them from the lookup and default to 1.
    joined = rows.withColumns(hour_column).join(
        as_lookup(counts.filter(F.col("count") > 1)), join_keys, "left"
    )
    hour_count = F.coalesce("count", has_keys.cast("long"))
    return joined.withColumn("hour_count", hour_count).drop("hour", "count")


def _with_prior_fraud_rate(
    rows: DataFrame, transactions: DataFrame, group: str, name: str
) -> DataFrame:
    """Add the fraud rate of the row's ``group`` over strictly earlier days, defaulting to 0."""
    day_column = {"day": F.to_date("transaction_date")}
    prior_window = (
        Window.partitionBy(group)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = safe_divide(
        F.sum("frauds").over(prior_window), F.sum("labelled").over(prior_window)
    )
    rates = materialize(
        transactions.filter(all_not_null(group, "transaction_date"))
        .withColumns(day_column)
        .groupBy(group, "day")
        .agg(
            F.sum("fraud_flag").alias("frauds"), F.count("fraud_flag").alias("labelled")
        )
        .select(group, "day", rate.alias(name))
    )
    return (
        rows.withColumns(day_column)
        .join(rates, [group, "day"], "left")
        .fillna(0.0, name)
        .drop("day")
    )


def compute_composite_risk_scores(transactions: DataFrame) -> DataFrame:
    """Compute a ``risk_score`` from 0 to 1 and its four components for each transaction.

    The score is the mean of the components, each normalized to [0, 1] with 0.5 at its alert
    threshold. It increases with every component, and no single component can dominate it.
    """
    normalized_components = [
        1 - threshold / (threshold + F.greatest(F.col(name), F.lit(0)))
        for name, threshold in ALERT_THRESHOLDS.items()
    ]
    return (
        transactions.withColumn("amount_zscore", _amount_zscore(transactions))
        .transform(_with_prior_fraud_rate, transactions, "location", "location_rate")
        .transform(
            _with_prior_fraud_rate, transactions, "merchant_category", "category_rate"
        )
        .transform(_with_hour_count, transactions)
        .select("transaction_id", *ALERT_THRESHOLDS)
        .withColumn(
            "risk_score", sum(normalized_components) / len(normalized_components)
        )
    )


def _find_high_risk_values(transactions: DataFrame, group: str) -> DataFrame:
    return materialize(
        compute_fraud_rates(transactions, group).filter(is_high_risk()).select(group)
    )


def _find_first_category_uses(transactions: DataFrame) -> DataFrame:
    """Find when each customer first used each category, excluding their first-ever transaction."""
    return (
        transactions.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id", "merchant_category")
        .agg(F.min("transaction_date").alias("transaction_date"))
        .withColumn(
            "debut", F.min("transaction_date").over(Window.partitionBy("customer_id"))
        )
        .filter(F.col("transaction_date") > F.col("debut"))
        .drop("debut")
    )


def flag_step_up_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions that require step-up authentication, with a flag for each reason."""
    flags = ("risky_location", "unusual_amount", "velocity_breach", "new_category")
    breaches = find_velocity_breaches(transactions).select(
        "transaction_date", "customer_id"
    )
    return (
        transactions.withColumn(
            "unusual_amount", _amount_zscore(transactions) > ZSCORE_THRESHOLD
        )
        .transform(
            with_match,
            _find_high_risk_values(transactions, "location"),
            "risky_location",
        )
        .transform(with_match, breaches, "velocity_breach")
        .transform(with_match, _find_first_category_uses(transactions), "new_category")
        .filter(any_of(map(F.col, flags)))
        .select("transaction_id", "customer_id", *flags)
    )


def backtest_rules(transactions: DataFrame) -> DataFrame:
    """Compute a confusion matrix against the fraud label for each rule and for ``any`` rule."""
    rules = {
        "amount": F.col("amount_zscore") > ZSCORE_THRESHOLD,
        "velocity": F.col("hour_count") >= VELOCITY_LIMIT,
        "location": F.col("risky_location"),
        "merchant": F.col("risky_category"),
    }
    rules["any"] = any_of(rules.values())
    is_fraud = F.col("fraud_flag") == 1
    is_legitimate = F.col("fraud_flag") == 0
    rule_metrics = [
        F.struct(
            F.lit(name).alias("rule"),
            *confusion_matrix_aggs(fired, ~fired, is_fraud, is_legitimate),
        )
        for name, fired in rules.items()
    ]
    risky_categories = _find_high_risk_values(transactions, "merchant_category")
    return (
        transactions.filter(holds(is_fraud | is_legitimate))
        .withColumn("amount_zscore", _amount_zscore(transactions))
        .transform(
            with_match,
            _find_high_risk_values(transactions, "location"),
            "risky_location",
        )
        .transform(with_match, risky_categories, "risky_category")
        .transform(_with_hour_count, transactions)
        .agg(F.array(*rule_metrics).alias("lines"))
        .select(F.inline_outer("lines"))
    )
