"""Period-over-period drift metrics for transaction distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import total, integer_divide
from riskloom.functions.times import month_start, week_start
from riskloom.operators.frames import as_lookup
from riskloom.operators.quantiles import compute_order_statistics, value_at_rank
from riskloom.sources.scratch import materialize

PSI_BINS = 10
# Added to every bin's count to keep the logarithm finite for empty bins.
BIN_SMOOTHING = 0.5


def _compute_bin_edges(amounts: DataFrame, num_bins: int) -> DataFrame:
    """Return each category's discrete ``k / num_bins`` amount quantiles as bin edges."""
    ranks = [
        integer_divide(F.col("n") * k - 1, F.lit(num_bins)) for k in range(1, num_bins)
    ]
    order_stats = compute_order_statistics(
        amounts, ["merchant_category"], "amount", ranks
    )
    return order_stats.select(
        "merchant_category", F.array(*map(value_at_rank, ranks)).alias("edges")
    )


def compute_amount_psi(transactions: DataFrame, num_bins: int = PSI_BINS) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of amounts per category."""
    amounts = transactions.filter(
        all_not_null("merchant_category", "transaction_date", "amount")
    )
    bin_index = sum(
        (F.col("edges")[k] < F.col("amount")).cast("int") for k in range(num_bins - 1)
    )
    monthly_bins = (
        amounts.join(
            materialize(_compute_bin_edges(amounts, num_bins)), "merchant_category"
        )
        .groupBy(
            "merchant_category",
            month_start("transaction_date").alias("month"),
            bin_index.alias("bin"),
        )
        .count()
        .groupBy("merchant_category", "month")
    )

    def smoothed_share(index: int) -> Column:
        bin_count = total(F.when(F.col("bin") == index, F.col("count")))
        return (bin_count + BIN_SMOOTHING) / (F.sum("count") + num_bins * BIN_SMOOTHING)

    category_window = Window.partitionBy("merchant_category").orderBy("month")
    psi_terms = F.zip_with(
        "shares", "previous.shares", lambda a, b: (a - b) * F.ln(a / b)
    )
    return (
        monthly_bins.agg(
            F.sum("count").alias("rows"),
            F.array(*map(smoothed_share, range(num_bins))).alias("shares"),
        )
        .withColumn(
            "previous", F.lag(F.struct("month", "rows", "shares")).over(category_window)
        )
        .filter(F.col("previous.month") == F.add_months("month", -1))
        .select(
            "merchant_category",
            "month",
            F.col("rows").alias("txn_count"),
            F.col("previous.rows").alias("previous_count"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "psi"
            ),
        )
    )


def compute_weekly_distribution_drift(transactions: DataFrame) -> DataFrame:
    """Compute week-over-week drift in the category, type, location and hour distributions.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 if disjoint.
    """
    dimensions = {
        "merchant_category": F.col("merchant_category"),
        "transaction_type": F.col("transaction_type"),
        "location": F.col("location"),
        "hour": F.hour("transaction_date").cast("string"),
    }
    dimension_map = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*dimensions.values())
    )
    week_keys = ["dimension", "week_start"]
    lag = F.col("lag")
    current_count, previous_count = (
        total(F.when(lag == days, F.col("count"))) for days in (0, 7)
    )
    # Emit each count twice: for its own week and as the baseline for the following week.
    counts = (
        transactions.filter(all_not_null("transaction_date"))
        .select(
            week_start("transaction_date").alias("week_start"),
            F.explode(dimension_map).alias("dimension", "value"),
        )
        .filter(all_not_null("value"))
        .groupBy(*week_keys, "value")
        .count()
        .withColumn("lag", F.explode(F.lit([0, 7])))
        .withColumn("week_start", F.date_add("week_start", lag))
    )
    weekly_totals = (
        counts.groupBy(*week_keys)
        .agg(current_count.alias("txn_count"), previous_count.alias("previous_count"))
        .filter((F.col("txn_count") > 0) & (F.col("previous_count") > 0))
    )
    value_counts = counts.groupBy(*week_keys, "value").agg(
        current_count.alias("now"), previous_count.alias("before")
    )
    share_diff = F.abs(
        F.col("now") / F.col("txn_count") - F.col("before") / F.col("previous_count")
    )
    return (
        value_counts.join(as_lookup(weekly_totals), week_keys)
        .groupBy(*week_keys, "txn_count")
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("distance"),
            F.count_if(F.col("before") == 0).alias("new_values"),
        )
    )
