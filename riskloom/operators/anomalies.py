"""Transaction anomaly detection using z-scores based on the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import any_of, all_not_null
from riskloom.functions.numeric import (
    mean,
    as_numeric,
    safe_divide,
    sample_std,
    integer_divide,
)
from riskloom.functions.times import epoch_micros, to_micros
from riskloom.operators.frames import evaluate_once, with_match, with_running_totals
from riskloom.schemas import TRANSACTION_COLUMNS, TransactionColumns
from riskloom.sources.scratch import materialize

ZSCORE_THRESHOLD = 3.0
# Minimum number of prior amounts required to use a customer's history as a baseline.
MIN_HISTORY = 10
# To reduce skew, histories with more rows are split into time buckets summed by separate tasks.
MAX_UNCUT_HISTORY = 10_000
HISTORY_BUCKET_DURATION = timedelta(minutes=10)


def zscores(rows: DataFrame, features: Sequence[str | Column]) -> list[Column]:
    """Return each feature's absolute z-score over all of ``rows``, or null if it has no variance.

    A single scalar subquery computes the statistics of all features, so the rows are not shuffled.
    """
    values = [as_numeric(rows, feature) for feature in features]
    inputs = rows.select(
        [value.alias(f"x{index}") for index, value in enumerate(values)]
    )
    moments = [
        F.struct(mean(x).alias("mean"), sample_std(x).alias("std"))
        for x in inputs.columns
    ]
    stats = inputs.agg(F.array(*moments)).scalar()
    return [
        F.abs(F.try_divide(value - stats[index]["mean"], stats[index]["std"]))
        for index, value in enumerate(values)
    ]


def amount_anomalies(
    transactions: DataFrame,
    threshold: float = ZSCORE_THRESHOLD,
    *,
    columns: TransactionColumns = TRANSACTION_COLUMNS,
) -> DataFrame:
    """Add ``amount_zscore`` and return the rows where it is strictly above ``threshold``."""
    (zscore,) = zscores(transactions, [columns.amount])
    scored = transactions.withColumn("amount_zscore", zscore)
    return scored.filter(F.col("amount_zscore") > threshold)


def feature_anomalies(
    rows: DataFrame,
    features: Sequence[str | Column],
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return rows where the absolute z-score of any feature exceeds ``threshold``.

    Each feature is a column name or an expression.
    """
    return rows.filter(any_of(zscore > threshold for zscore in zscores(rows, features)))


def _add_time_bucket(amounts: DataFrame) -> DataFrame:
    """Add ``stretch``, a time bucket for high-volume customers that is null for all others."""
    # Join on a hash: joining on the id would keep a hot key in one task for the next aggregation.
    hashed = amounts.withColumn("customer_hash", F.xxhash64("customer_id"))
    hot_keys = (
        hashed.groupBy("customer_hash")
        .count()
        .filter(F.col("count") > MAX_UNCUT_HISTORY)
    )
    time_bucket = integer_divide(
        epoch_micros("transaction_date"), F.lit(to_micros(HISTORY_BUCKET_DURATION))
    )
    flagged = with_match(hashed, materialize(hot_keys.drop("count")), "busy")
    return flagged.withColumn("stretch", F.when(F.col("busy"), time_bucket))


def _compute_prior_moments(amounts: DataFrame, min_history: int) -> DataFrame:
    """Compute the count, mean and std of strictly earlier ``cents`` per customer and timestamp."""
    by_timestamp = _add_time_bucket(amounts).groupBy(
        "customer_id", "stretch", "transaction_date"
    )
    timestamp_stats = by_timestamp.agg(
        F.count("*").alias("count"),
        F.sum("cents").alias("sum"),
        F.sum(F.col("cents") * F.col("cents")).alias("squares"),
        F.min("cents").alias("least"),
        F.max("cents").alias("greatest"),
    )
    sum_columns = ("count", "sum", "squares")
    running_totals = with_running_totals(
        timestamp_stats,
        keys=["customer_id"],
        block=F.col("stretch"),
        order=["transaction_date"],
        totals={f"running_{name}": F.col(name) for name in sum_columns},
    )
    count, total, sum_squares = map(F.col, sum_columns)
    rounded_mean = F.col("centre")
    remainder = F.col("remainder")
    # Compute squared deviations exactly around the mean rounded to whole cents. Only the remainder
    # correction uses floating point, so identical amounts have zero variance at any magnitude.
    sum_squared_deviations = (sum_squares - rounded_mean * (total + remainder)).cast(
        "double"
    ) - remainder**2 / count
    return (
        running_totals.withColumns(
            {name: F.col(f"running_{name}") - F.col(name) for name in sum_columns}
        )
        .filter(count >= max(min_history, 2))
        .withColumn("mean", safe_divide(total, count))
        .withColumn("centre", F.rint("mean").cast("long"))
        .withColumn("remainder", total - rounded_mean.cast("decimal(18,0)") * count)
        .withColumn("std", F.sqrt(sum_squared_deviations / (count - 1)))
        .select(
            "customer_id",
            "transaction_date",
            "least",
            "greatest",
            "count",
            "mean",
            "std",
        )
        .transform(evaluate_once, "mean", "std")
    )


def find_customer_amount_anomalies(
    transactions: DataFrame,
    threshold: float = ZSCORE_THRESHOLD,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Find transactions that are outliers relative to the customer's strictly earlier amounts.

    ``transactions`` must have one row per transaction.
    """

    def zscore(cents_column: str) -> Column:
        return F.try_divide(F.abs(F.col(cents_column) - F.col("mean")), F.col("std"))

    valid_transactions = transactions.filter(
        all_not_null("customer_id", "transaction_date", "amount")
    )
    amounts = valid_transactions.withColumn(
        "cents", (F.col("amount") * 100).cast("decimal(15,0)")
    )
    anomalous_timestamps = _compute_prior_moments(amounts, min_history).filter(
        F.greatest(zscore("least"), zscore("greatest")) > threshold
    )
    return (
        amounts.join(anomalous_timestamps, ["customer_id", "transaction_date"])
        .select(
            "transaction_id",
            "customer_id",
            "amount",
            F.col("count").alias("prior_count"),
            (F.col("mean") / 100).alias("prior_mean"),
            zscore("cents").alias("amount_zscore"),
        )
        .filter(F.col("amount_zscore") > threshold)
    )
