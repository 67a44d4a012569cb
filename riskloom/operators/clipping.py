"""Iterative sigma clipping of amounts per merchant category, until no z-score outliers remain.

Rows are first counted per category and amount. Each iteration runs one exact aggregation over those
counts, producing one row per category from which the next bounds are computed in integer
arithmetic. An amount exactly at the threshold is therefore kept at any scale.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.operators.anomalies import ZSCORE_THRESHOLD
from riskloom.operators.frames import union_by_name
from riskloom.schemas import MONEY
from riskloom.sources.scratch import materialize, materialize_with_metrics

_CATEGORY_COLUMN = "merchant_category"
# A sum of squared cents can overflow 38 digits, so cents are split into two digits in this base.
_BASE = 10**8


def _exact_sum_aggs() -> list[Column]:
    cents = F.col("cents")
    low = cents % _BASE
    high = F.call_function("div", cents, F.lit(_BASE))
    terms = (cents, high * high, high * low, low * low)
    return [F.sum(term.cast("decimal(17,0)") * F.col("count")) for term in terms]


def _compute_clip_bounds(
    threshold: float, n: int, *sums: Decimal
) -> tuple[int, int, float, float]:
    """Return (lower bound, upper bound, mean, standard deviation), all in cents.

    The bounds are the lowest and highest integers within ``threshold`` standard deviations.
    """
    total, high_squares, cross_products, low_squares = map(int, sums)
    sum_squares = (high_squares * _BASE + 2 * cross_products) * _BASE + low_squares
    variance = Fraction(n * sum_squares - total**2, n * max(n - 1, 1))
    scaled_margin = math.isqrt(
        math.floor(Fraction(str(threshold)) ** 2 * variance * n**2)
    )
    return (
        -((scaled_margin - total) // n),
        (total + scaled_margin) // n,
        total / n,
        math.sqrt(variance),
    )


def _compute_category_stats(counts: DataFrame, threshold: float) -> DataFrame:
    return_type = "floor long, ceiling long, mean double, std double"
    bounds_udf = F.udf(
        partial(_compute_clip_bounds, threshold), return_type, useArrow=True
    )
    return (
        counts.groupBy(_CATEGORY_COLUMN)
        .agg(
            F.sum("count").alias("kept"),
            F.min("cents").alias("low"),
            F.max("cents").alias("high"),
            bounds_udf(F.sum("count"), *_exact_sum_aggs()).alias("spread"),
        )
        .select(_CATEGORY_COLUMN, "kept", "low", "high", "spread.*")
    )


def clip_amounts(
    transactions: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Sigma-clip amounts and return summary statistics of the retained values per category.

    ``rounds`` is the number of iterations that removed outliers.
    """
    if threshold < 1:
        raise ValueError("a threshold below 1 could remove every amount")
    counts = materialize(
        transactions.filter(all_not_null(_CATEGORY_COLUMN, "amount"))
        .groupBy(_CATEGORY_COLUMN, "amount")
        .count()
        .select(
            _CATEGORY_COLUMN,
            (F.col("amount") * 100).cast("long").alias("cents"),
            "count",
        )
    )
    has_outliers = (F.col("low") < F.col("floor")) | (F.col("high") > F.col("ceiling"))
    in_bounds = F.col("cents").between(
        F.greatest("low", "floor"), F.least("high", "ceiling")
    )
    retained_counts, iteration_stats = counts, []
    while True:
        stats, metrics = materialize_with_metrics(
            _compute_category_stats(retained_counts, threshold),
            open=F.count_if(has_outliers),
        )
        iteration_stats.append(stats.withColumn("rounds", F.lit(len(iteration_stats))))
        if not metrics["open"]:
            break
        retained_counts = (
            counts.join(stats.filter(has_outliers), _CATEGORY_COLUMN)
            .filter(in_bounds)
            .select(*counts.columns)
        )

    initial_counts = iteration_stats[0].select(
        _CATEGORY_COLUMN, F.col("kept").alias("rows")
    )
    cent = F.lit(Decimal("0.01"))
    return (
        union_by_name(iteration_stats)
        .filter(~has_outliers)
        .join(initial_counts, _CATEGORY_COLUMN)
        .select(
            _CATEGORY_COLUMN,
            "rounds",
            F.col("kept").alias("kept_count"),
            (F.col("rows") - F.col("kept")).alias("removed_count"),
            (F.col("low") * cent).cast(MONEY).alias("kept_min"),
            (F.col("high") * cent).cast(MONEY).alias("kept_max"),
            (F.col("mean") / 100).alias("kept_mean"),
            F.when(F.col("kept") > 1, F.col("std") / 100).alias("kept_std"),
        )
    )
