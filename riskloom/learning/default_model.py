"""Loan default modelling: default probability per application and risk factor odds ratios."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import total
from riskloom.functions.sketches import QUANTILE_ACCURACY
from riskloom.learning import classifier
from riskloom.learning.scaling import add_standardised_features
from riskloom.operators.credit import RISK_FACTORS, with_customer_columns
from riskloom.sources.tables import create_summary_df

BUREAU_COLUMNS = (
    "bureau_score",
    "credit_history_length",
    "credit_utilization",
    "payment_history",
    "public_records",
)
# Features are defined in SQL so that they are saved with the model.
FEATURE_EXPRESSIONS = (
    "coalesce(credit_score / 2 + bureau_score / 2, credit_score, bureau_score)",
    "debt_to_income_ratio",
    "ln(loan_amount)",
    "ln(annual_income)",
    "lower(trim(employment_status)) = 'unemployed'",
    "log1p(credit_history_length)",
    "credit_utilization",
    "payment_history",
    "public_records",
)
# Each feature is clipped to the outer two quantiles; nulls are imputed with the median.
FEATURE_QUANTILES = (0.01, 0.5, 0.99)
# Ridge penalty strength, expressed as an equivalent number of training rows.
PRIOR_ROWS = 10


def with_bureau(applications: DataFrame, bureau: DataFrame) -> DataFrame:
    """Add the applicant's ``BUREAU_COLUMNS``, null where the bureau has no unambiguous row."""
    renamed_df = bureau.withColumnRenamed("credit_score", "bureau_score")
    return with_customer_columns(applications, renamed_df, BUREAU_COLUMNS)


def _impute_and_clip_sql(expr: str, quantiles: Sequence[float] | None) -> str:
    low, median, high = quantiles or (0.0, 0.0, 0.0)
    return f"least(greatest(coalesce({expr}, {median!r}D), {low!r}D), {high!r}D)"


def train_default_model(applications: DataFrame, path: str) -> classifier.FitResult:
    """Train and save a model on the labelled ``applications``, which must have bureau columns.

    The saved model includes clipping bounds that limit the effect of a mistyped income or ratio.
    """
    train_df = classifier.labelled(applications, "default_flag").withColumn(
        "weight", F.lit(1.0)
    )
    features = {
        f"input_{index}": f"double({sql})"
        for index, sql in enumerate(FEATURE_EXPRESSIONS)
    }
    quantile_aggs = [
        F.percentile_approx(F.expr(expr), FEATURE_QUANTILES, QUANTILE_ACCURACY)
        for expr in features.values()
    ]
    row_count, *quantiles = train_df.agg(F.count("*"), *quantile_aggs).first()
    clipped_exprs = [
        f"{_impute_and_clip_sql(features[name], q)} AS {name}"
        for name, q in zip(features, quantiles)
    ]
    encoders = [
        SQLTransformer(statement=f"SELECT *, {', '.join(clipped_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    ]
    estimator = LogisticRegression(regParam=PRIOR_ROWS / max(row_count, 1))
    return classifier.train(train_df, encoders, estimator, path)


def score_default(applications: DataFrame, path: str) -> DataFrame:
    """Add ``default_probability`` to ``applications``, which must have bureau columns."""
    return classifier.score(applications, path, "default_probability")


def compute_odds_ratios(
    applications: DataFrame, factors: Sequence[str] = RISK_FACTORS
) -> DataFrame:
    """Compute each factor's default odds ratio per standard deviation, holding the others fixed.

    Fits a logistic regression with a unit ridge penalty on labelled rows with no null factors.
    Returns one row per factor and one for the intercept, or no rows if either class is missing.
    """
    spark = applications.sparkSession
    schema = "term string, odds_ratio double, row_count bigint"
    train_df = classifier.labelled(
        applications.filter(all_not_null(*factors)), "default_flag"
    )
    row_count, default_count = train_df.agg(F.count("*"), total("label")).first()
    if not 0 < default_count < row_count:
        return create_summary_df(spark, [], schema)

    # Spark averages the loss over the rows, so divide the penalty by the row count too.
    estimator = LogisticRegression(
        regParam=1 / row_count, standardization=False, tol=1e-12, maxIter=500
    )
    model = estimator.fit(add_standardised_features(train_df, factors))
    terms = {
        **dict(zip(factors, model.coefficients.toArray())),
        "intercept": model.intercept,
    }
    report_rows = (
        {"term": term, "odds_ratio": math.exp(coefficient), "row_count": row_count}
        for term, coefficient in terms.items()
    )
    return create_summary_df(spark, report_rows, schema)
