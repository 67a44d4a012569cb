"""Model quality metrics that evaluate logged scores and decisions against actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import holds, all_not_null
from riskloom.functions.features import features_json
from riskloom.functions.numeric import safe_divide, integer_divide
from riskloom.functions.times import month_start
from riskloom.operators.frames import as_lookup, with_running_totals

MODEL_KEYS = ("model_version", "prediction_type")
ALERT_DECISIONS = ("review", "decline")
SCORE_BANDS = 10
# Scores have precision 10 and scale 2, so this block width gives at most 200,000 blocks
# with at most 100,000 distinct scores each.
SCORE_BLOCK_SCALE = 1000


def is_bad() -> Column:
    return F.col("actual_outcome") == "bad"


def is_good() -> Column:
    return F.col("actual_outcome") == "good"


def is_alert() -> Column:
    return F.col("business_decision").isin(*ALERT_DECISIONS)


def is_approval() -> Column:
    return F.col("business_decision") == "approve"


def has_decision_and_outcome() -> Column:
    """Check that both the decision and the outcome have recognized values."""
    return (is_alert() | is_approval()) & (is_bad() | is_good())


def confusion_matrix_aggs(
    alert: Column, no_alert: Column, bad: Column, good: Column
) -> list[Column]:
    """Return aggregate expressions for the four cells of a confusion matrix."""
    return [
        F.count_if(alert & bad).alias("true_positives"),
        F.count_if(alert & good).alias("false_positives"),
        F.count_if(no_alert & bad).alias("false_negatives"),
        F.count_if(no_alert & good).alias("true_negatives"),
    ]


def filter_valid_fraud_predictions(predictions: DataFrame) -> DataFrame:
    """Return fraud predictions with a probability between 0 and 1."""
    is_valid = F.col("fraud_probability").between(0, 1)
    return predictions.filter((F.col("prediction_type") == "fraud") & is_valid)


def count_outcomes(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count ``bad`` and ``good`` outcomes grouped by ``keys``, excluding rows with a null key."""
    return (
        predictions.filter(all_not_null(*keys) & (is_bad() | is_good()))
        .groupBy(*keys)
        .agg(F.count_if(is_bad()).alias("bad"), F.count_if(is_good()).alias("good"))
    )


def _compute_cumulative_outcomes(
    predictions: DataFrame, model: Sequence[str]
) -> DataFrame:
    """Count outcomes per model and score, with model totals and counts at or above each score."""
    counts = count_outcomes(predictions, *model, "risk_score")
    cumulative = with_running_totals(
        counts,
        keys=model,
        block=F.floor(-F.col("risk_score") / SCORE_BLOCK_SCALE),
        order=[F.desc("risk_score")],
        totals={"bad_so_far": F.col("bad"), "good_so_far": F.col("good")},
    )
    totals = counts.groupBy(*model).agg(
        F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")
    )
    if not model:
        return cumulative.withColumns(
            {name: totals.select(name).scalar() for name in totals.columns}
        )
    return cumulative.join(as_lookup(totals), list(model))


def compute_score_lift(
    predictions: DataFrame, num_bands: int = SCORE_BANDS
) -> DataFrame:
    """Compute bad rate and lift per model and score band. Band 1 is riskiest; ties share a band."""
    score_count = F.col("bad") + F.col("good")
    total_count = F.col("all_bad") + F.col("all_good")
    higher_score_count = F.col("bad_so_far") + F.col("good_so_far") - score_count
    band = (1 + integer_divide(higher_score_count * num_bands, total_count)).cast("int")
    bad_rate = safe_divide(F.sum("bad"), F.sum(score_count))
    return (
        _compute_cumulative_outcomes(predictions, MODEL_KEYS)
        .groupBy(*MODEL_KEYS, band.alias("band"), "all_bad", "all_good")
        .agg(
            F.sum(score_count).alias("prediction_count"),
            F.sum("bad").alias("bad_count"),
            F.min("risk_score").alias("min_score"),
            F.max("risk_score").alias("max_score"),
            bad_rate.alias("bad_rate"),
            safe_divide(bad_rate, safe_divide("all_bad", total_count)).alias("lift"),
            safe_divide(F.max("bad_so_far"), "all_bad").alias("captured_share"),
        )
        .drop("all_bad", "all_good")
    )


def compute_auc_and_ks(
    predictions: DataFrame, model: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic for each model.

    Both are derived from counts per distinct score, which avoids a pairwise self-join. If ``model``
    is empty, all rows are treated as one model.
    """
    # Count concordant pairs twice so that ties, worth half a pair each, stay integral.
    doubled_concordant = F.col("good").cast("decimal(18,0)") * (
        2 * F.col("bad_so_far") - F.col("bad")
    )
    cdf_distance = F.abs(
        safe_divide("bad_so_far", "all_bad") - safe_divide("good_so_far", "all_good")
    )
    return (
        _compute_cumulative_outcomes(predictions, model)
        .groupBy(*model)
        .agg(
            F.sum("bad").alias("bad_count"),
            F.sum("good").alias("good_count"),
            safe_divide(
                F.sum(doubled_concordant), 2.0 * F.sum("bad") * F.sum("good")
            ).alias("auc"),
            F.max(cdf_distance).alias("ks"),
        )
    )


def compute_decision_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the decision confusion matrix, FPR, recall and precision per model and month."""
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    return (
        predictions.filter(all_not_null(*MODEL_KEYS, "prediction_date"))
        .groupBy(*MODEL_KEYS, month_start("prediction_date").alias("month"))
        .agg(
            *confusion_matrix_aggs(is_alert(), is_approval(), is_bad(), is_good()),
            F.count_if(~holds(has_decision_and_outcome())).alias("unjudged"),
        )
        .withColumns(
            {
                "false_positive_rate": safe_divide(fp, fp + F.col("true_negatives")),
                "recall": safe_divide(tp, tp + F.col("false_negatives")),
                "precision": safe_divide(tp, tp + fp),
            }
        )
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute true and false positives per model version at each threshold from 0.00 to 1.00."""
    percent = F.floor(F.col("fraud_probability") * 100).cast("int")
    scores = filter_valid_fraud_predictions(predictions).withColumn("percent", percent)
    map_entry = F.struct("percent", F.struct("bad", "good"))
    threshold_grid = (
        count_outcomes(scores, "model_version", "percent")
        .groupBy("model_version")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_percent"))
        .withColumn("percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    bin_counts = F.try_element_at("by_percent", F.col("percent"))
    bad, good = (
        F.coalesce(bin_counts[outcome], F.lit(0)) for outcome in ("bad", "good")
    )
    version_window = Window.partitionBy("model_version")
    running_window = version_window.orderBy(F.desc("percent"))
    return threshold_grid.select(
        "model_version",
        (F.col("percent") * F.lit(Decimal("0.01")))
        .cast("decimal(3,2)")
        .alias("threshold"),
        F.sum(bad).over(running_window).alias("true_positives"),
        F.sum(good).over(running_window).alias("false_positives"),
        safe_divide(
            F.sum(bad).over(running_window), F.sum(bad).over(version_window)
        ).alias("recall"),
        safe_divide(
            F.sum(good).over(running_window), F.sum(good).over(version_window)
        ).alias("false_positive_rate"),
    )


def compute_feature_statistics(predictions: DataFrame) -> DataFrame:
    """Compute counts, nulls, mean and range of each logged feature per model version and month."""
    with_features = predictions.filter(
        all_not_null("model_version", "prediction_date")
        & F.col("model_features").startswith("{")
    )
    features = F.try_parse_json("features_json").cast("map<string,variant>")
    return (
        with_features.withColumn(
            "features_json", features_json(F.col("model_features"))
        )
        .select(
            "model_version",
            month_start("prediction_date").alias("month"),
            F.explode(features).alias("feature", "value"),
        )
        # Cast via JSON text so only numbers parse; a direct cast would also accept "7" and true.
        .withColumn("number", F.to_json("value").try_cast("double"))
        .groupBy("model_version", "month", "feature")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(F.is_variant_null("value")).alias("null_count"),
            F.count("number").alias("number_count"),
            F.avg("number").alias("mean_value"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def compute_fraud_rate_by_prior_score(
    transactions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute the fraud rate by band of the customer's latest fraud score from an earlier day.

    Bands are 0.1 wide; -1 means no prior score. Both inputs are aggregated to one row per customer
    and day and the score is forward-filled, which avoids joining transactions to scores.
    """
    scores = (
        filter_valid_fraud_predictions(predictions)
        .filter(all_not_null("customer_id", "prediction_date"))
        .select(
            "customer_id", F.col("prediction_date").alias("day"), "fraud_probability"
        )
    )
    payments = transactions.select(
        "customer_id",
        F.to_date("transaction_date").alias("day"),
        "fraud_flag",
        F.lit(True).alias("paid"),
    )
    daily_stats = (
        payments.unionByName(scores, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(
            F.count("paid").alias("count"),
            F.sum("fraud_flag").alias("frauds"),
            F.count("fraud_flag").alias("labelled"),
            F.max("fraud_probability").alias("score"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_score = F.col("prior")
    band = F.when(prior_score.isNull(), -1).otherwise(
        F.least(F.floor(prior_score * 10), F.lit(9))
    )
    return (
        daily_stats.withColumn(
            "prior", F.last("score", ignorenulls=True).over(prior_window)
        )
        .filter(F.col("count") > 0)
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.sum("count").alias("txn_count"),
            safe_divide(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate"),
            safe_divide(F.sum(prior_score * F.col("count")), F.sum("count")).alias(
                "mean_probability"
            ),
        )
    )
