"""Detect recent behaviour that differs from both normal traffic and known fraud.

Uses emerging-pattern mining (Dong and Li, KDD 1999) with sequential covering. Each small
combination of feature values is counted in recent traffic, historical normal traffic and historical
fraud. The highest-scoring pattern becomes a group, its transactions are excluded, and the search
repeats. Recent labels are ignored, since new fraud is rarely labelled yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_of, holds, all_not_null
from riskloom.functions.numeric import mean, total
from riskloom.functions.times import timestamp_ntz_literal, day_start
from riskloom.learning.behaviour import BEHAVIOUR_FEATURES
from riskloom.operators.frames import spread
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from riskloom.sources.tables import create_summary_df

POPULATIONS = ("recent", "normal", "known_fraud")
_GROUP_SCHEMA = (
    "group_id int, pattern string, recent_share double, normal_share double, "
    "known_fraud_share double, surprise double"
)


@dataclass(frozen=True)
class Search:
    """Recency window and thresholds for the emerging-pattern search.

    Transactions at or after ``since`` are recent. The default cutoff is ``recent`` before the end
    of the day by which 99% of transactions had arrived, which is robust to a few misdated rows.

    A pattern must be at least ``min_growth`` times as frequent as in each historical population.
    Its surprise score is a log-likelihood ratio; about one in a million exceeds 12 by chance.
    """

    since: datetime | None = None
    recent: timedelta = timedelta(days=60)
    max_traits: int = 2
    min_growth: float = 2.0
    min_surprise: float = 12.0


DEFAULT_SEARCH_CONFIG = Search()


def _surprise_score(population_sizes: dict[str, int]) -> Column:
    """Return the log-likelihood ratio of a pattern's recent/historical split versus no change."""
    recent = F.col("recent")
    historical = F.col("normal") + F.col("known_fraud")
    recent_fraction = population_sizes["recent"] / sum(population_sizes.values())
    return sum(
        F.when(
            observed > 0, observed * F.ln(observed / ((recent + historical) * fraction))
        ).otherwise(0.0)
        for observed, fraction in (
            (recent, recent_fraction),
            (historical, 1 - recent_fraction),
        )
    )


def _count_patterns(feature_counts: DataFrame, max_features: int) -> DataFrame:
    """Count patterns of up to ``max_features`` features per population; wildcards are null."""
    subsets = [
        list(subset)
        for n in range(max_features)
        for subset in combinations(BEHAVIOUR_FEATURES, n + 1)
    ]
    return feature_counts.groupingSets(subsets, *BEHAVIOUR_FEATURES).agg(
        *_population_sums()
    )


def _population_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in POPULATIONS]


def _find_best_pattern(
    pattern_counts: DataFrame, population_sizes: dict[str, int], config: Search
) -> Row | None:
    """Return the top-scoring pattern that meets the thresholds; ties favour fewer features."""
    max_historical_share = F.greatest("normal_share", "known_fraud_share")
    pattern_length = sum(
        all_not_null(feature).cast("int") for feature in BEHAVIOUR_FEATURES
    )
    return (
        pattern_counts.filter(F.col("recent") > 0)
        .withColumns(
            {
                f"{name}_share": F.col(name) / max(population_sizes[name], 1)
                for name in POPULATIONS
            }
        )
        .filter(F.col("recent_share") >= config.min_growth * max_historical_share)
        .withColumn("surprise", _surprise_score(population_sizes))
        .filter(F.col("surprise") >= config.min_surprise)
        .orderBy(F.desc("surprise"), pattern_length, *BEHAVIOUR_FEATURES)
        .first()
    )


def _get_fixed_features(pattern: Row) -> dict[str, str]:
    return {
        feature: pattern[feature]
        for feature in BEHAVIOUR_FEATURES
        if pattern[feature] is not None
    }


def _matches_pattern(pattern: Row) -> Column:
    return all_of(
        F.col(feature) == value
        for feature, value in _get_fixed_features(pattern).items()
    )


def _recent_cutoff(transactions: DataFrame, config: Search) -> Column:
    if config.since:
        return timestamp_ntz_literal(config.since)
    daily_counts = transactions.groupBy(F.to_date("received_at").alias("day")).count()
    cumulative_share = F.sum("count").over(Window.orderBy("day")) / F.sum("count").over(
        Window.partitionBy()
    )
    shares = daily_counts.withColumn("arrived", cumulative_share)
    (last_day,) = shares.filter(F.col("arrived") >= 0.99).agg(F.min("day")).first()
    return day_start(F.date_add(F.lit(last_day), 1)) - config.recent


def find_emerging_groups(
    transactions: DataFrame, config: Search = DEFAULT_SEARCH_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Return qualifying groups, highest score first, and their recent rows with a ``group_id``.

    ``transactions`` must have a non-null ``transaction_date`` and the behaviour features.
    """
    cutoff = _recent_cutoff(transactions, config)
    flagged_df = transactions.withColumn(
        "is_recent", F.col("transaction_date") >= cutoff
    )
    is_recent = F.col("is_recent")
    is_fraud = holds(F.col("fraud_flag") == 1)
    feature_counts, population_sizes = materialize_with_metrics(
        flagged_df.groupBy(*BEHAVIOUR_FEATURES).agg(
            F.count_if(is_recent).alias("recent"),
            F.count_if(~is_recent & ~is_fraud).alias("normal"),
            F.count_if(~is_recent & is_fraud).alias("known_fraud"),
        ),
        **{name: total(name) for name in POPULATIONS},
    )

    pattern_counts = materialize(
        _count_patterns(spread(feature_counts), config.max_traits)
    )
    feature_counts = feature_counts.withColumn("group_id", F.lit(None).cast("int"))
    groups = []
    while population_sizes["recent"] and (
        pattern := _find_best_pattern(pattern_counts, population_sizes, config)
    ):
        description = ", ".join(
            f"{feature}: {value}"
            for feature, value in _get_fixed_features(pattern).items()
        )
        groups.append(
            {**pattern.asDict(), "group_id": len(groups) + 1, "pattern": description}
        )
        group_id = F.coalesce(
            "group_id", F.when(_matches_pattern(pattern), len(groups))
        )
        stale_dfs = feature_counts, pattern_counts
        feature_counts = materialize(feature_counts.withColumn("group_id", group_id))
        # Subtracting the few newly assigned rows is cheaper than recounting the rest.
        negated_counts = feature_counts.filter(
            F.col("group_id") == len(groups)
        ).withColumns({name: -F.col(name) for name in POPULATIONS})
        combined_counts = pattern_counts.unionByName(
            _count_patterns(negated_counts, config.max_traits)
        )
        pattern_counts = materialize(
            combined_counts.groupBy(*BEHAVIOUR_FEATURES).agg(*_population_sums())
        )
        release_materialized(*stale_dfs)

    assignments = materialize(
        feature_counts.filter(all_not_null("group_id")).select(
            *BEHAVIOUR_FEATURES, "group_id"
        )
    )
    members = flagged_df.filter(is_recent).join(assignments, list(BEHAVIOUR_FEATURES))
    spark = transactions.sparkSession
    return create_summary_df(spark, groups, _GROUP_SCHEMA), members.select(
        *transactions.columns, "group_id"
    )


def describe_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Add each group's counts, total amount, first-seen time and fraud rate among labelled rows."""
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("amount").alias("amount_sum"),
        F.min("transaction_date").alias("first_seen"),
        mean("fraud_flag").alias("fraud_rate"),
    )
    return groups.join(group_stats, "group_id")
