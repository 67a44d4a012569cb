"""Score streaming transactions for fraud with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.times import epoch_micros, to_micros
from riskloom.learning.behaviour import add_behaviour_features_with_velocity
from riskloom.learning.classifier import FitResult
from riskloom.learning.fraud_model import score_fraud, train_fraud_model
from riskloom.operators.keys import deduplicate_by_key, get_latest_transactions
from riskloom.operators.velocity import HOUR
from riskloom.sources.batch_log import BatchLog
from riskloom.sources.scratch import materialize, staged
from riskloom.sources.versioned import is_new
from riskloom.streaming.job import StreamJob, is_pending

_ARRIVAL_COLUMNS = ["customer_id", "received_at"]
# Limits each window partition to this span of a customer's arrivals, plus a one-hour lookback.
_TIME_BUCKET_SIZE = 6 * HOUR
_SCORE_SCHEMA = "transaction_id string, received_at timestamp_ntz, recent_count long, fraud_probability double"


def _deduplicate_transactions(df: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        df.filter(all_not_null("transaction_id")), ["transaction_id"], ["received_at"]
    )


def _filter_last_hour(arrivals: DataFrame) -> DataFrame:
    max_received_at = arrivals.agg(F.max("received_at")).scalar()
    return arrivals.filter(F.col("received_at") >= max_received_at - HOUR).select(
        *_ARRIVAL_COLUMNS
    )


def with_recent_count(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``recent_count``: the customer's strictly earlier ``arrivals`` within the past hour.

    ``arrivals`` must contain each ``transaction_id`` in ``df`` once, and the count is as of that
    arrival; other arrivals need no ID. Rows with a null customer get a count of zero. Arrivals are
    bucketed by time, and only the last hour of each bucket is replicated into the next.
    """
    instant = F.col("instant")
    hour_micros = to_micros(HOUR)
    bucket_micros = to_micros(_TIME_BUCKET_SIZE)
    own_bucket, last_bucket = (
        ts - F.pmod(ts, F.lit(bucket_micros)) for ts in (instant, instant + hour_micros)
    )
    bucket_window = Window.partitionBy("customer_id", "stretch").orderBy("instant")
    prior_count, expired_count = (
        F.count("*").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, -offset)
        )
        for offset in (1, hour_micros + 1)
    )
    counts = (
        arrivals.filter(all_not_null(*_ARRIVAL_COLUMNS))
        .select(
            "transaction_id",
            "customer_id",
            epoch_micros("received_at").alias("instant"),
        )
        .withColumn(
            "stretch",
            F.explode(F.sequence(own_bucket, last_bucket, F.lit(bucket_micros))),
        )
        .withColumn("recent_count", prior_count - expired_count)
        .filter((F.col("stretch") == own_bucket) & (F.col("recent_count") > 0))
        .select("transaction_id", "recent_count")
    )
    return df.join(counts, "transaction_id", "left").fillna(0, "recent_count")


def _with_features(df: DataFrame) -> DataFrame:
    return add_behaviour_features_with_velocity(df, F.col("recent_count") + 1)


class FraudScoring(StreamJob):
    """Scores each transaction once, on first arrival, using point-in-time features.

    Call ``learn`` first. The input must be ordered by ``received_at``. The job stores processed IDs
    in ``seen`` and the last hour of arrivals in ``recent``, and appends to the ``scores`` log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model_path = f"{folder}/model"
        self.seen = self.table("seen", "transaction_id")
        self.recent = self.table("recent")
        self.scores = BatchLog(spark, f"{folder}/scores", _SCORE_SCHEMA)

    def learn(self, history: DataFrame) -> FitResult:
        """Seed state from ``history``; train and save a model on each transaction's last label."""
        arrivals = materialize(
            _deduplicate_transactions(
                history.select("transaction_id", *_ARRIVAL_COLUMNS)
            )
        )
        self.seen.replace(arrivals.select("transaction_id"))
        self.recent.replace(_filter_last_hour(arrivals))
        training_df = _with_features(
            with_recent_count(get_latest_transactions(history), arrivals)
        )
        return train_fraud_model(training_df, self.model_path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_pending(self.seen, batch_id):
            return
        with (
            self.seen.compare(
                _deduplicate_transactions(batch), ["transaction_id"], source=batch
            ) as compared_df,
            staged(compared_df.filter(is_new()).drop("stored")) as new_transactions,
        ):
            # Write order matters: each write depends on state that later writes overwrite.
            if is_pending(self.recent, batch_id):
                new_arrivals = new_transactions.select(
                    "transaction_id", *_ARRIVAL_COLUMNS
                )
                arrivals = new_arrivals.unionByName(
                    self.recent.read(), allowMissingColumns=True
                )
                features_df = _with_features(
                    with_recent_count(new_transactions, arrivals)
                )
                self.scores.append(score_fraud(features_df, self.model_path), batch_id)
                self.recent.replace(_filter_last_hour(arrivals), batch_id=batch_id)
            self.seen.upsert(
                new_transactions.select("transaction_id"), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.scores.read()
