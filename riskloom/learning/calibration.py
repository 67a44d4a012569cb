"""Calibrate predicted fraud probabilities against observed rates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.operators.model_quality import (
    filter_valid_fraud_predictions,
    count_outcomes,
)
from riskloom.schemas import RATIO


def fit_isotonic_calibration(predictions: DataFrame) -> DataFrame:
    """Fit ``calibrated_probability`` per model version by least-squares isotonic regression.

    Outcomes are pre-aggregated by probability, rounded to three decimals, so each version is
    fitted on at most 1,001 rows.
    """

    def pool_adjacent_violators(version_pdf: pd.DataFrame) -> pd.DataFrame:
        version_pdf = version_pdf.sort_values("fraud_probability")
        pools: list[tuple[int, int, int]] = []
        for n_bad, n_rows in zip(
            version_pdf["bad_count"].tolist(), version_pdf["prediction_count"].tolist()
        ):
            n_bins = 1
            while pools and pools[-1][0] * n_rows > n_bad * pools[-1][1]:
                prev_bad, prev_rows, prev_bins = pools.pop()
                n_bad, n_rows, n_bins = (
                    n_bad + prev_bad,
                    n_rows + prev_rows,
                    n_bins + prev_bins,
                )
            pools.append((n_bad, n_rows, n_bins))
        fitted = [
            n_bad / n_rows for n_bad, n_rows, n_bins in pools for _ in range(n_bins)
        ]
        return version_pdf.assign(calibrated_probability=fitted)

    probability = F.col("fraud_probability").cast(RATIO)
    scores = filter_valid_fraud_predictions(predictions).withColumn(
        "fraud_probability", probability
    )
    counts = count_outcomes(scores, "model_version", "fraud_probability").select(
        "model_version",
        "fraud_probability",
        (F.col("bad") + F.col("good")).alias("prediction_count"),
        F.col("bad").alias("bad_count"),
    )
    schema = StructType(
        [*counts.schema, StructField("calibrated_probability", DoubleType())]
    )
    return counts.groupBy("model_version").applyInPandas(
        pool_adjacent_violators, schema
    )
