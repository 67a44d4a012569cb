"""Queries that monitor the scores, decisions and input features of external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import model_quality
from riskloom.operators.frames import spread
from riskloom.plans import sql_parts as sql
from riskloom.sources.tables import read_predictions, read_transactions

_LABELLED_PREDICTIONS_SQL = """(
    SELECT *, (actual_outcome = 'bad')::INT AS bad FROM model_predictions
    WHERE model_version IS NOT NULL AND prediction_type IS NOT NULL
      AND actual_outcome IN ('good', 'bad')
)"""
_VALID_FRAUD_SCORE_PREDICATE = (
    "prediction_type = 'fraud' AND fraud_probability BETWEEN 0 AND 1"
)


def risk_score_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-outcome rate and lift by score decile for each model."""
    return model_quality.compute_score_lift(read_predictions(spark, data_dir))


RISK_SCORE_LIFT_SQL = f"""
WITH banded AS (
    SELECT *, 1 + 10 * (rank() OVER (model ORDER BY risk_score DESC) - 1) // count(*) OVER model
               AS band
    FROM {_LABELLED_PREDICTIONS_SQL} WHERE risk_score IS NOT NULL
    WINDOW model AS (PARTITION BY model_version, prediction_type)
),
bands AS (
    SELECT model_version, prediction_type, band::INT AS band, count(*) AS prediction_count,
           sum(bad)::BIGINT AS bad_count, min(risk_score) AS min_score,
           max(risk_score) AS max_score, avg(bad) AS bad_rate
    FROM banded GROUP BY ALL
)
SELECT *,
       bad_rate / nullif(sum(bad_count) OVER model / sum(prediction_count) OVER model, 0) AS lift,
       sum(bad_count) OVER (model ORDER BY band) / nullif(sum(bad_count) OVER model, 0)
           AS captured_share
FROM bands WINDOW model AS (PARTITION BY model_version, prediction_type)
"""


def risk_score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov (KS) statistic of each model's risk score."""
    return model_quality.compute_auc_and_ks(read_predictions(spark, data_dir))


RISK_SCORE_DISCRIMINATION_SQL = f"""
SELECT model_version, prediction_type, sum(bad)::BIGINT AS bad_count,
       sum(1 - bad)::BIGINT AS good_count,
       (sum(bad * mid_rank) - bad_count * (bad_count + 1) / 2) / nullif(bad_count * good_count, 0)
           AS auc,
       max(abs(gap)) AS ks
FROM (
    SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
           sum(bad) OVER up_to / nullif(sum(bad) OVER model, 0)
               - sum(1 - bad) OVER up_to / nullif(sum(1 - bad) OVER model, 0) AS gap
    FROM {_LABELLED_PREDICTIONS_SQL} WHERE risk_score IS NOT NULL
    WINDOW model AS (PARTITION BY model_version, prediction_type),
           up_to AS (PARTITION BY model_version, prediction_type ORDER BY risk_score)
)
GROUP BY model_version, prediction_type
"""


def false_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics for business decisions per model and month."""
    return model_quality.compute_decision_metrics(read_predictions(spark, data_dir))


FALSE_POSITIVE_RATES_SQL = """
SELECT * EXCLUDE (n),
       n - true_positives - false_positives - false_negatives - true_negatives AS unjudged,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       true_positives / nullif(true_positives + false_positives, 0) AS precision
FROM (
    SELECT model_version, prediction_type, date_trunc('month', prediction_date)::DATE AS month,
           count(*) AS n,
           count(*) FILTER (alerted AND actual_outcome = 'bad') AS true_positives,
           count(*) FILTER (alerted AND actual_outcome = 'good') AS false_positives,
           count(*) FILTER (approved AND actual_outcome = 'bad') AS false_negatives,
           count(*) FILTER (approved AND actual_outcome = 'good') AS true_negatives
    FROM (
        SELECT *, business_decision IN ('review', 'decline') AS alerted,
               business_decision = 'approve' AS approved
        FROM model_predictions
    )
    WHERE model_version IS NOT NULL AND prediction_type IS NOT NULL AND prediction_date IS NOT NULL
    GROUP BY ALL
)
"""


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false positive rate at each fraud threshold per model version."""
    return model_quality.sweep_thresholds(read_predictions(spark, data_dir))


FRAUD_THRESHOLD_SWEEP_SQL = f"""
SELECT model_version, threshold,
       count(*) FILTER (fraud_probability >= threshold AND bad = 1) AS true_positives,
       count(*) FILTER (fraud_probability >= threshold AND bad = 0) AS false_positives,
       true_positives / nullif(sum(bad), 0) AS recall,
       false_positives / nullif(sum(1 - bad), 0) AS false_positive_rate
FROM {_LABELLED_PREDICTIONS_SQL}, (SELECT (step * 0.01)::DECIMAL(3, 2) AS threshold FROM range(101) steps(step))
WHERE {_VALID_FRAUD_SCORE_PREDICATE} GROUP BY model_version, threshold
"""


def model_feature_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report presence, nulls, mean and range of each logged feature per model version and month."""
    return model_quality.compute_feature_statistics(
        spread(read_predictions(spark, data_dir))
    )


def prior_score_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction fraud rates, binned by the customer's latest prior fraud score."""
    return model_quality.compute_fraud_rate_by_prior_score(
        read_transactions(spark, data_dir), read_predictions(spark, data_dir)
    )


PRIOR_SCORE_FRAUD_RATES_SQL = f"""
WITH scores AS (
    SELECT customer_id, prediction_date, max(fraud_probability) AS probability
    FROM model_predictions WHERE {_VALID_FRAUD_SCORE_PREDICATE} GROUP BY ALL
)
SELECT if(probability IS NULL, -1, least(floor(probability * 10), 9))::INT AS band,
       count(*) AS txn_count, {sql.mean("fraud_flag")} AS fraud_rate,
       {sql.mean("probability")} AS mean_probability
FROM transaction_data t
ASOF LEFT JOIN scores s
    ON t.customer_id = s.customer_id AND transaction_date::DATE > prediction_date
GROUP BY ALL
"""
