"""Queries that train and apply machine learning models on the source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.times import timestamp_ntz_literal
from riskloom.learning import classifier, default_model, emerging, fraud_model, segments
from riskloom.learning.behaviour import BEHAVIOUR_COLUMNS, add_behaviour_features
from riskloom.learning.calibration import fit_isotonic_calibration
from riskloom.operators.keys import drop_conflicting_keys
from riskloom.operators.screening import get_current_transactions
from riskloom.sources.scratch import materialize, resolve_output_folder, write_and_read
from riskloom.sources.tables import (
    read_applications,
    read_bureau,
    read_predictions,
    read_transactions,
)

FRAUD_TRAINING_CUTOFF = datetime(2024, 5, 1)
CREDIT_DEFAULT_TRAINING_CUTOFF = date(2024, 1, 1)


def _load_transaction_features(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load current transactions with non-null dates, plus behaviour features and ``extra_cols``."""
    raw_df = read_transactions(spark, data_dir)
    current_df = get_current_transactions(raw_df, [*BEHAVIOUR_COLUMNS, *extra_cols])
    return add_behaviour_features(current_df.filter(all_not_null("transaction_date")))


def _publish_scores(scores: DataFrame, folder: str) -> DataFrame:
    """Write the (id, label, probability) scores and their evaluation metrics."""
    _, label_col, probability_col = scores.columns
    saved_scores = write_and_read(scores, f"{folder}/scores")
    classifier.quality(saved_scores, label_col, probability_col).write.json(
        f"{folder}/quality"
    )
    return saved_scores


def fraud_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud classifier on transactions before May 2024 and score the later ones."""
    folder = resolve_output_folder(spark, output_dir, "fraud-classifier")
    transactions = _load_transaction_features(spark, data_dir, "fraud_flag")
    is_training = F.col("transaction_date") < timestamp_ntz_literal(
        FRAUD_TRAINING_CUTOFF
    )
    fraud_model.train_fraud_model(transactions.filter(is_training), f"{folder}/model")
    scored_df = fraud_model.score_fraud(
        transactions.filter(~is_training), f"{folder}/model"
    )
    scores = scored_df.select("transaction_id", "fraud_flag", "fraud_probability")
    return _publish_scores(scores, folder)


def default_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a credit default model on pre-2024 applications with bureau data; score later ones."""
    folder = resolve_output_folder(spark, output_dir, "default-classifier")
    applications = materialize(
        drop_conflicting_keys(read_applications(spark, data_dir), "application_id")
        .filter(all_not_null("application_date"))
        .transform(default_model.with_bureau, read_bureau(spark, data_dir))
    )
    is_training = F.col("application_date") < CREDIT_DEFAULT_TRAINING_CUTOFF
    default_model.train_default_model(
        applications.filter(is_training), f"{folder}/model"
    )
    scored_df = default_model.score_default(
        applications.filter(~is_training), f"{folder}/model"
    )
    scores = scored_df.select("application_id", "default_flag", "default_probability")
    return _publish_scores(scores, folder)


def default_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk factor's odds ratio for default, controlling for the other factors."""
    return default_model.compute_odds_ratios(read_applications(spark, data_dir))


def customer_behaviour_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by transaction behaviour and write segment summaries."""
    folder = resolve_output_folder(spark, output_dir, "behaviour-segments")
    features = segments.build_customer_features(read_transactions(spark, data_dir))
    customers = write_and_read(
        segments.assign_segments(features), f"{folder}/customers"
    )
    segments.describe_segments(customers).write.parquet(f"{folder}/segments")
    return customers


def fraud_probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration of fraud probabilities to observed outcomes per model version."""
    return fit_isotonic_calibration(read_predictions(spark, data_dir))


FRAUD_PROBABILITY_RECALIBRATION_SQL = """
WITH points AS (
    SELECT *, sum(prediction_count) OVER up_to AS rows, sum(bad_count) OVER up_to AS bad
    FROM (
        SELECT model_version, fraud_probability, count(*) AS prediction_count,
               count(*) FILTER (actual_outcome = 'bad') AS bad_count
        FROM model_predictions
        WHERE prediction_type = 'fraud' AND fraud_probability BETWEEN 0 AND 1
          AND actual_outcome IN ('good', 'bad')
        GROUP BY ALL
    )
    WINDOW up_to AS (PARTITION BY model_version ORDER BY fraud_probability)
),
lowest_means AS (
    SELECT upper.*,
           min((upper.bad - lower.bad + lower.bad_count)
               / (upper.rows - lower.rows + lower.prediction_count)) OVER (
               PARTITION BY model_version, lower.fraud_probability
               ORDER BY upper.fraud_probability DESC
           ) AS mean
    FROM points lower JOIN points upper USING (model_version)
    WHERE lower.fraud_probability <= upper.fraud_probability
)
SELECT model_version, fraud_probability, prediction_count, bad_count,
       max(mean) AS calibrated_probability
FROM lowest_means GROUP BY ALL
"""


def emerging_fraud_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group recent transactions unlike past activity and known fraud, and write the members."""
    folder = resolve_output_folder(spark, output_dir, "emerging-groups")
    transactions = _load_transaction_features(
        spark, data_dir, "fraud_flag", "received_at"
    )
    groups, members = emerging.find_emerging_groups(transactions)
    return emerging.describe_groups(
        groups, write_and_read(members, f"{folder}/members")
    )
