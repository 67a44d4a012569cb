"""Credit risk metrics for a portfolio of loan applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import named, all_not_null
from riskloom.functions.numeric import (
    mean,
    as_numeric,
    safe_divide,
    round_half_even,
    total,
)
from riskloom.functions.times import month_start
from riskloom.operators.frames import as_lookup
from riskloom.operators.keys import drop_conflicting_keys
from riskloom.schemas import APPLICATION_COLUMNS, ApplicationColumns

# A credit score below this marks a high-risk application.
HIGH_RISK_SCORE = 600
SEGMENT_DECIMAL_PLACES = 2
RISK_FACTORS = ("loan_amount", "annual_income", "debt_to_income_ratio", "credit_score")


def _portfolio_aggs(
    applications: DataFrame, columns: ApplicationColumns
) -> list[Column]:
    score = as_numeric(applications, columns.score)
    return [
        mean(as_numeric(applications, columns.flag)).alias("default_rate"),
        mean(score).alias("avg_credit_score"),
        safe_divide(F.count_if(score < HIGH_RISK_SCORE), F.count("*")).alias(
            "high_risk_proportion"
        ),
    ]


def compute_risk_metrics(
    applications: DataFrame, *, columns: ApplicationColumns = APPLICATION_COLUMNS
) -> DataFrame:
    """Return a single row with the default rate, mean credit score and high-risk proportion.

    The denominator of the high-risk proportion includes applications with a null score.
    """
    return applications.agg(*_portfolio_aggs(applications, columns))


def compute_monthly_risk_metrics(
    applications: DataFrame, *, columns: ApplicationColumns = APPLICATION_COLUMNS
) -> DataFrame:
    """Return ``compute_risk_metrics`` by month, plus volume and the cumulative default rate."""
    default_flag = as_numeric(applications, columns.flag)
    monthly = (
        applications.filter(all_not_null(columns.date))
        .groupBy(month_start(named(columns.date)).alias("month"))
        .agg(
            F.count("*").alias("application_count"),
            total(as_numeric(applications, columns.amount)).alias("loan_sum"),
            *_portfolio_aggs(applications, columns),
            F.sum(default_flag).alias("defaults"),
            F.count(default_flag).alias("labelled"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per month.
    window = Window.orderBy("month")
    cumulative_rate = safe_divide(
        F.sum("defaults").over(window), F.sum("labelled").over(window)
    )
    return monthly.withColumn("default_rate_to_date", cumulative_rate).drop(
        "defaults", "labelled"
    )


def _segment_inputs(
    applications: DataFrame, columns: ApplicationColumns
) -> dict[str, Column]:
    return {
        "default_rate": as_numeric(applications, columns.flag),
        "avg_credit_score": as_numeric(applications, columns.score),
        "avg_loan_amount": as_numeric(applications, columns.amount),
    }


def _segment_mean_aggs(
    applications: DataFrame, columns: ApplicationColumns
) -> list[Column]:
    return [
        round_half_even(mean(value), SEGMENT_DECIMAL_PLACES).alias(name)
        for name, value in _segment_inputs(applications, columns).items()
    ]


def _explode_segments(df: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    values = F.array(*(named(name).cast("string") for name in segment_cols))
    segment_map = F.map_from_arrays(F.lit(list(segment_cols)), values)
    exploded = df.select("*", F.explode(segment_map).alias("segment_column", "segment"))
    return exploded.filter(all_not_null("segment"))


def segment_risk(
    applications: DataFrame,
    segment_col: str,
    *,
    columns: ApplicationColumns = APPLICATION_COLUMNS,
) -> DataFrame:
    """Compute the default rate, mean score and mean loan amount per non-null ``segment_col`` value.

    Results are rounded to two decimal places.
    """
    grouped = applications.filter(all_not_null(segment_col)).groupBy(named(segment_col))
    return grouped.agg(*_segment_mean_aggs(applications, columns))


def compute_risk_by_segments(
    applications: DataFrame,
    segment_cols: Sequence[str],
    *,
    columns: ApplicationColumns = APPLICATION_COLUMNS,
) -> DataFrame:
    """Compute ``segment_risk`` for multiple columns in a single scan.

    The result is keyed by ``segment_column`` and ``segment``.
    """
    grouped = _explode_segments(applications, segment_cols).groupBy(
        "segment_column", "segment"
    )
    return grouped.agg(*_segment_mean_aggs(applications, columns))


def compute_risk_by_profile_segments(
    applications: DataFrame, profiles: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute credit risk by profile columns, excluding applicants without an unambiguous profile.

    Applications are pre-aggregated per customer, so the join is one-to-one.
    """
    inputs = _segment_inputs(applications, APPLICATION_COLUMNS)
    customer_totals = applications.groupBy("customer_id").agg(
        F.count("*").alias("applications"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in inputs.items()),
        *(F.count(value).alias(f"{name}_count") for name, value in inputs.items()),
    )
    unique_profiles = drop_conflicting_keys(profiles, "customer_id").select(
        "customer_id", *segment_cols
    )
    means = {
        name: safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in inputs
    }
    return (
        _explode_segments(
            customer_totals.join(unique_profiles, "customer_id"), segment_cols
        )
        .groupBy("segment_column", "segment")
        .agg(
            F.sum("applications").alias("application_count"),
            F.count("*").alias("customer_count"),
            *(
                round_half_even(value, SEGMENT_DECIMAL_PLACES).alias(name)
                for name, value in means.items()
            ),
        )
    )


def with_customer_columns(
    facts: DataFrame, dimension: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from a customer dimension; missing or conflicting rows yield nulls."""
    lookup = drop_conflicting_keys(dimension, "customer_id").select(
        "customer_id", *columns
    )
    return facts.join(as_lookup(lookup), "customer_id", "left")
