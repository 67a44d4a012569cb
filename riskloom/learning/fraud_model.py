"""Predict fraud probability from a transaction's behaviour features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import total
from riskloom.learning import classifier
from riskloom.learning.behaviour import BEHAVIOUR_FEATURES
from riskloom.sources.scratch import materialize_with_metrics

# Feature hashing keeps the model size fixed and handles values unseen during training.
NUM_HASH_FEATURES = 2**14
# Training stops when the relative improvement in loss falls below this value.
TOLERANCE = 1e-4


def train_fraud_model(
    transactions: DataFrame, path: str, max_iterations: int = 1000
) -> classifier.FitResult:
    """Train and save a model on the labelled ``transactions``, which must have behaviour features.

    Rows with identical features and label are aggregated into one weighted example. The fit is the
    same, but each optimiser iteration scans far fewer rows.
    """
    grouped = classifier.labelled(transactions, "fraud_flag").groupBy(
        *BEHAVIOUR_FEATURES, "label"
    )
    train_df, metrics = materialize_with_metrics(
        grouped.agg(F.count("*").alias("weight")), rows=total("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(BEHAVIOUR_FEATURES),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    # A standard normal prior on the unscaled coefficients shrinks those of rare values towards zero.
    estimator = LogisticRegression(
        regParam=1 / max(metrics["rows"], 1),
        standardization=False,
        tol=TOLERANCE,
        maxIter=max_iterations,
    )
    return classifier.train(train_df, [hasher], estimator, path)


def score_fraud(transactions: DataFrame, path: str) -> DataFrame:
    """Add ``fraud_probability`` to ``transactions``, which must have behaviour features."""
    return classifier.score(transactions, path, "fraud_probability")
