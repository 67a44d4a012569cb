"""Train, save, apply and evaluate a logistic regression classifier."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import total
from riskloom.operators.model_quality import compute_auc_and_ks
from riskloom.sources.folders import publish_text

log = logging.getLogger(__name__)

# Keeps log loss finite for confidently wrong predictions.
MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class FitResult:
    """The iteration count, and whether training converged before the iteration limit."""

    iterations: int
    converged: bool


def labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Keep rows where ``label_col`` is 0 or 1, and copy it to ``label`` as a double."""
    return df.filter(F.col(label_col).isin(0, 1)).withColumn(
        "label", F.col(label_col).cast("double")
    )


def train(
    train_df: DataFrame,
    encoders: Sequence[Transformer],
    estimator: LogisticRegression,
    path: str,
) -> FitResult:
    """Fit a model on ``train_df``, which needs ``label`` and ``weight``, and save it to ``path``.

    If either class is missing, the saved model predicts the same smoothed base rate for every row.
    The fit result is also written to ``fit.json`` in the model directory.
    """
    positive_weight, total_weight = train_df.agg(
        total(F.col("label") * F.col("weight")), total("weight")
    ).first()
    if 0 < positive_weight < total_weight:
        model = Pipeline(stages=[*encoders, estimator.setWeightCol("weight")]).fit(
            train_df
        )
        iterations = model.stages[-1].summary.totalIterations
        result = FitResult(iterations, converged=iterations < estimator.getMaxIter())
    else:
        base_rate = (positive_weight + 1) / (total_weight + 2)
        baseline = SQLTransformer(
            statement=f"SELECT *, {base_rate!r}D AS base_rate FROM __THIS__"
        )
        model = PipelineModel([baseline])
        result = FitResult(iterations=0, converged=True)
    if not result.converged:
        log.warning(
            "the model at %s did not converge in %d iterations", path, result.iterations
        )
    model.save(path)
    publish_text(train_df.sparkSession, f"{path}/fit.json", json.dumps(asdict(result)))
    return result


def score(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the probability predicted by the model saved at ``path`` as ``output_col``."""
    scored_df = PipelineModel.load(path).transform(df)
    is_baseline = "base_rate" in scored_df.columns
    probability = (
        F.col("base_rate") if is_baseline else vector_to_array("probability")[1]
    )
    return scored_df.select(*df.columns, probability.alias(output_col))


def quality(scored_df: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Compute label counts, ROC AUC, the KS statistic and log loss over the labelled rows."""
    is_positive = F.col("label") == 1
    probability = F.col(probability_col)
    eval_df = labelled(scored_df, label_col).select(
        # Scaling by a power of two widens the score range without introducing ties.
        (probability * 1024).alias("risk_score"),
        F.when(is_positive, "bad").otherwise("good").alias("actual_outcome"),
        F.when(is_positive, probability).otherwise(1 - probability).alias("likelihood"),
    )
    loss = F.avg(-F.ln(F.greatest("likelihood", F.lit(MIN_PROBABILITY))))
    return compute_auc_and_ks(eval_df, model=[]).withColumn(
        "log_loss", eval_df.agg(loss).scalar()
    )
