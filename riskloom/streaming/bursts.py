"""Burst detection using gap-based sessionization of each customer's transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import holds, all_not_null
from riskloom.functions.numeric import total
from riskloom.functions.times import epoch_micros, to_micros
from riskloom.schemas import MONEY_TOTAL
from riskloom.sources.scratch import cached
from riskloom.sources.versioned import is_new
from riskloom.streaming.job import StreamJob, is_pending

BURST_GAP = timedelta(minutes=5)
MIN_BURST_SIZE = 4

_CUSTOMER_DAY_KEY = ("day", "customer_id")
_SESSION_COLUMNS = ("first_at", "last_at", "txn_count", "amount_sum")


def _merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", ~holds(F.col("first_at") <= max_previous_end + gap)
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("amount_sum").cast(MONEY_TOTAL).alias("amount_sum"),
        )
        .drop("run")
    )


def _collect_sessions_by_day(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*_CUSTOMER_DAY_KEY).agg(
        F.collect_list(F.struct(*_SESSION_COLUMNS)).alias("runs")
    )


class BurstDetector(StreamJob):
    """Groups transactions into sessions in which consecutive events are at most ``gap`` apart.

    Late data may extend or merge sessions, and duplicates count once. Sessions are stored per
    customer and day, and a batch rewrites only the affected days. Since sessions are more than
    ``gap`` apart, their number per customer and day is bounded: 288 for a five-minute gap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = BURST_GAP,
        min_size: int = MIN_BURST_SIZE,
    ):
        super().__init__(spark, folder)
        self.gap, self.min_size = gap, min_size
        self.seen = self.table(
            "seen", *_CUSTOMER_DAY_KEY, "transaction_date", "transaction_id", "charge"
        )
        self.days = self.table("runs", *_CUSTOMER_DAY_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key_cols = ("customer_id", "transaction_date", "transaction_id")
        # Wrap the amount in a struct for null-safe equality.
        return stream_df.filter(all_not_null(*key_cols)).select(
            F.to_date("transaction_date").alias("day"),
            *key_cols,
            F.struct("amount").alias("charge"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_pending(self.seen, batch_id):
            return
        with (
            self.seen.compare(batch_df.distinct()) as joined_df,
            cached(joined_df.filter(is_new()).drop("stored")) as new_df,
        ):
            if is_pending(self.days, batch_id):
                self._extend_runs(new_df, batch_id)
            self.seen.upsert(new_df, batch_id=batch_id)

    def _extend_runs(self, transactions: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into time buckets one gap wide; rows in a bucket always share a session.
        event_micros = epoch_micros("transaction_date")
        buckets = transactions.groupBy(
            *_CUSTOMER_DAY_KEY,
            event_micros - F.pmod(event_micros, F.lit(to_micros(self.gap))),
        ).agg(
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
            F.count("*").alias("txn_count"),
            total("charge.amount").alias("amount_sum"),
        )
        all_sessions = F.concat("runs", F.coalesce("stored.runs", F.array()))
        with self.days.compare(_collect_sessions_by_day(buckets)) as joined_df:
            sessions = _merge_sessions(
                joined_df.select(*_CUSTOMER_DAY_KEY, F.inline(all_sessions)),
                _CUSTOMER_DAY_KEY,
                self.gap,
            )
            self.days.upsert(_collect_sessions_by_day(sessions), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return sessions with at least ``min_size`` transactions.

        Only sessions near midnight need to be merged across days.
        """
        sessions = self.days.read().select("customer_id", F.inline("runs"))
        padded_start = F.col("first_at") - self.gap
        padded_end = F.col("last_at") + self.gap
        near_midnight = F.to_date(padded_start) != F.to_date(padded_end)
        merged_sessions = _merge_sessions(
            sessions.filter(near_midnight), ["customer_id"], self.gap
        )
        all_sessions = sessions.filter(~near_midnight).unionByName(merged_sessions)
        return all_sessions.filter(F.col("txn_count") >= self.min_size)
