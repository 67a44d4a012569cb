"""Categorical behaviour features that are available at transaction time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.velocity import VELOCITY_LIMIT, find_velocity_breaches
from riskloom.sources.scratch import materialize

# Source columns for the behaviour features.
BEHAVIOUR_COLUMNS = (
    "customer_id",
    "transaction_date",
    "amount",
    "merchant_category",
    "transaction_type",
    "location",
    "device_info",
)
BEHAVIOUR_FEATURES = ("category", "type", "place", "device", "size", "hours", "pace")
HOURS_PER_BUCKET = 3


def _amount_bucket(amount: Column) -> Column:
    """Return the amount's power-of-two bucket label, such as ``16-32``."""
    upper_bound = F.pow(2, F.floor(F.log2(amount)) + 1).cast("long")
    bucket = F.concat_ws("-", F.shiftright(upper_bound, 1), upper_bound)
    return (
        F.when(amount < 0, "refund").when(amount < 1, "0-1").when(amount >= 1, bucket)
    )


def add_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Add ``BEHAVIOUR_FEATURES``; ``pace`` is the customer's trailing-hour transaction count."""
    join_keys = ["transaction_date", "customer_id"]
    velocity_df = materialize(
        find_velocity_breaches(transactions, limit=2).select(*join_keys, "txn_count")
    )
    joined_df = transactions.join(velocity_df, join_keys, "left")
    features_df = add_behaviour_features_with_velocity(
        joined_df, F.coalesce("txn_count", F.lit(1))
    )
    return features_df.select(*transactions.columns, *BEHAVIOUR_FEATURES)


def add_behaviour_features_with_velocity(
    transactions: DataFrame, velocity: Column
) -> DataFrame:
    """Add ``BEHAVIOUR_FEATURES`` as strings, filling nulls with ``unknown``. Labels are not used.

    ``velocity`` counts recent transactions, including this one, and is capped at ``VELOCITY_LIMIT``.
    """
    start_hour = (
        F.hour("transaction_date") - F.hour("transaction_date") % HOURS_PER_BUCKET
    )
    features = {
        "category": F.col("merchant_category"),
        "type": F.col("transaction_type"),
        "place": F.col("location"),
        # Keep the device type, dropping the model and serial number after the slash.
        "device": F.substring_index("device_info", "/", 1),
        "size": _amount_bucket(F.col("amount")),
        "hours": F.concat(start_hour, F.lit("-"), start_hour + HOURS_PER_BUCKET),
        "pace": F.least(velocity, F.lit(VELOCITY_LIMIT)),
    }
    string_columns = (
        F.coalesce(features[c].cast("string"), F.lit("unknown")).alias(c)
        for c in BEHAVIOUR_FEATURES
    )
    return transactions.select("*", *string_columns)
