"""Streaming metrics for monitoring merchant risk and model quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import safe_divide, total
from riskloom.functions.times import week_start
from riskloom.operators.fraud import is_high_risk
from riskloom.operators.keys import get_latest_transactions
from riskloom.operators.model_quality import is_alert, is_good, has_decision_and_outcome
from riskloom.sources.scratch import cached
from riskloom.sources.versioned import is_new
from riskloom.streaming.job import StreamJob, is_pending

_COUNT_COLUMNS = ("txn_count", "frauds", "labelled")


def _count_deltas(prefix: str, sign: int) -> Column:
    """Return a transaction's deltas to its category counts. A ``sign`` of -1 retracts them."""
    fraud_flag = F.col(f"{prefix}fraud_flag")
    return F.struct(
        F.col(f"{prefix}merchant_category").alias("merchant_category"),
        F.lit(sign).alias("txn_count"),
        (sign * fraud_flag).alias("frauds"),
        (sign * fraud_flag.isNotNull().cast("int")).alias("labelled"),
    )


class MerchantRisk(StreamJob):
    """Publishes the fraud rate per merchant category, using each transaction's latest label."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.labels = self.table("labels", "transaction_id")
        self.categories = self.table("categories")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "transaction_id", "merchant_category", "fraud_flag", "received_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_pending(self.labels, batch_id):
            return
        is_latest = is_new() | (F.col("received_at") > F.col("stored.received_at"))
        with (
            self.labels.compare(get_latest_transactions(batch_df)) as joined_df,
            cached(joined_df.filter(is_latest)) as label_updates,
        ):
            # Update category counts first, since they retract the labels about to be overwritten.
            if is_pending(self.categories, batch_id):
                self._publish(label_updates, batch_id)
            self.labels.upsert(label_updates.drop("stored"), batch_id=batch_id)

    def _publish(self, label_updates: DataFrame, batch_id: int) -> None:
        deltas = F.array(_count_deltas("", 1), _count_deltas("stored.", -1))
        counts = label_updates.select(F.inline(deltas)).filter(
            all_not_null("merchant_category")
        )
        if self.categories.exists:
            counts = counts.unionByName(self.categories.read().select(*counts.columns))
        category_stats = (
            counts.groupBy("merchant_category")
            .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
            .filter(F.col("txn_count") > 0)
            .withColumn("fraud_rate", safe_divide("frauds", "labelled"))
            .withColumn("high_risk", is_high_risk())
        )
        self.categories.replace(category_stats, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.categories.read().drop("frauds", "labelled")


class FalsePositiveMonitor(StreamJob):
    """Publishes each model version's weekly false-positive rate as it changes.

    There is no watermark, so late data is included. State holds one row per version and week.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.weeks = self.table("weeks", "model_version", "week_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(
                all_not_null("model_version", "prediction_date")
                & has_decision_and_outcome()
            )
            .groupBy("model_version", week_start("prediction_date").alias("week_start"))
            .agg(
                F.count("*").alias("judged_count"),
                F.count_if(is_good()).alias("good_count"),
                F.count_if(is_good() & is_alert()).alias("false_positives"),
            )
            .withColumn(
                "false_positive_rate", safe_divide("false_positives", "good_count")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()
