"""Customer segmentation based on payment behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import mean
from riskloom.learning.scaling import add_standardised_features
from riskloom.operators.customers import compute_customer_modes, night_share
from riskloom.sources.scratch import materialize_with_metrics

FEATURES = (
    "log_count",
    "log_amount",
    "night_share",
    "top_location_share",
    "top_category_share",
)
NUM_SEGMENTS = 5


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each customer, filling undefined values with 0."""
    customer_stats = (
        transactions.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.log1p(F.count("*")).alias("log_count"),
            F.log1p(mean(F.abs("amount"))).alias("log_amount"),
            night_share().alias("night_share"),
        )
    )
    mode_columns = {
        "location": F.col("location"),
        "category": F.col("merchant_category"),
    }
    joined_df = customer_stats.join(
        compute_customer_modes(transactions, mode_columns), "customer_id"
    )
    return joined_df.select("customer_id", *FEATURES).fillna(0.0)


def assign_segments(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on the standardised ``FEATURES``."""
    customers, metrics = materialize_with_metrics(features_df, count=F.count("*"))
    if not metrics["count"]:
        return customers.withColumn("segment", F.lit(0))
    scaled_df = add_standardised_features(customers, FEATURES)
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(scaled_df)
    return model.transform(scaled_df).select(*features_df.columns, "segment")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count and feature means for each segment."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        *(F.avg(name).alias(name) for name in FEATURES),
    )
