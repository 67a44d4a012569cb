"""Streaming velocity: hourly aggregates that handle late data, and sliding-window alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.columns import holds, all_not_null
from riskloom.functions.times import epoch_micros, from_epoch_micros, to_micros
from riskloom.jobs.merges import HourlyVelocity
from riskloom.operators.velocity import HOUR, VELOCITY_LIMIT
from riskloom.sources.batch_log import BatchLog
from riskloom.sources.scratch import cached, staged
from riskloom.sources.versioned import is_new
from riskloom.streaming.job import StreamJob, is_pending

_QUARTERS_PER_HOUR = 4
_QUARTER_HOUR_MICROS = to_micros(HOUR) // _QUARTERS_PER_HOUR
_PAYMENT_COLUMNS = ["transaction_id", "customer_id", "instant"]
_ALERT_SCHEMA = (
    "customer_id string, window_start timestamp_ntz, txn_count bigint, first_at timestamp_ntz, "
    "last_at timestamp_ntz"
)


def _find_high_velocity_windows(payments: DataFrame, limit: int) -> DataFrame:
    """Return sliding windows with ``limit`` or more distinct ``payments``, at least one ``fresh``.

    Payments are pre-aggregated into 15-minute buckets, and only buckets with enough nearby payments
    are exploded into their four one-hour windows. A task thus holds one row per bucket, even for
    the highest-volume customer.
    """
    bucket_start = F.col("instant") - F.pmod("instant", F.lit(_QUARTER_HOUR_MICROS))
    max_offset = (_QUARTERS_PER_HOUR - 1) * _QUARTER_HOUR_MICROS
    nearby_window = (
        Window.partitionBy("customer_id")
        .orderBy("quarter")
        .rangeBetween(-max_offset, max_offset)
    )
    window_starts = F.array(
        *(
            F.col("quarter") - lag * _QUARTER_HOUR_MICROS
            for lag in range(_QUARTERS_PER_HOUR)
        )
    )
    return (
        payments.groupBy(*_PAYMENT_COLUMNS)
        .agg(F.max("fresh").alias("fresh"))
        .groupBy("customer_id", bucket_start.alias("quarter"))
        .agg(
            F.count("*").alias("count"),
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            F.max("fresh").alias("fresh"),
        )
        .withColumn("nearby", F.sum("count").over(nearby_window))
        .filter(F.col("nearby") >= limit)
        .withColumn("start", F.explode(window_starts))
        .groupBy("customer_id", "start")
        .agg(
            F.sum("count").alias("txn_count"),
            from_epoch_micros(F.min("first")).alias("first_at"),
            from_epoch_micros(F.max("last")).alias("last_at"),
            F.max("fresh").alias("fresh"),
        )
        .filter(F.col("fresh") & (F.col("txn_count") >= limit))
        .withColumn("window_start", from_epoch_micros(F.col("start")))
        .select("customer_id", "window_start", "txn_count", "first_at", "last_at")
    )


class VelocityMetrics(StreamJob):
    """Maintains hourly counts and totals per customer; late rows update their event-time window."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = HourlyVelocity(spark, f"{folder}/hours")
        self.tables.append(self.hours.table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_pending(self.hours.table, batch_id):
            self.hours.add(batch, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().select(
            "customer_id",
            "window_start",
            "txn_count",
            "amount_sum",
            "amount_mean",
            "late_count",
        )


class VelocityAlerts(StreamJob):
    """Alerts on ``limit`` or more transactions in a one-hour window that slides every 15 minutes.

    Each alert is appended to the ``alerts`` log once, by the batch that reaches the limit. Its
    aggregates are updated in the ``windows`` table until the window closes. Rows whose event and
    arrival times differ by more than ``tolerance`` go to the ``stale`` folder instead. The input
    must be ordered by ``received_at``.

    Only the ``recent`` payments, whose windows are still open, are kept as state between batches.
    Spark's state store would load every payment and window in a batch before evicting any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = VELOCITY_LIMIT,
        tolerance: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self.limit, self.tolerance = limit, tolerance
        self.alerts = BatchLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self.windows = self.table("windows", "day", "window_start", "customer_id")
        self.recent = self.table("recent")

    def _is_timely(self) -> Column:
        return holds(
            F.abs(F.col("received_at") - F.col("transaction_date")) <= self.tolerance
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            all_not_null("transaction_id", "customer_id") & self._is_timely()
        )
        return valid_df.withColumn("instant", epoch_micros("transaction_date")).select(
            *_PAYMENT_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_pending(self.recent, batch_id):
            return
        watermark = self.recent.current.progress.get("closed_until")
        payments = batch.withColumn("fresh", F.lit(True))
        if watermark is not None:
            prior_payments = self.recent.read().withColumn("fresh", F.lit(False))
            payments = payments.filter(F.col("instant") > watermark).unionByName(
                prior_payments
            )
        # Update the windows first, since they depend on the recent payments from before this batch.
        if is_pending(self.windows, batch_id):
            self._update_windows(payments, batch_id)
        self._keep_recent(payments, batch_id)

    def _keep_recent(self, payments: DataFrame, batch_id: int) -> None:
        (max_event_time,) = payments.agg(F.max("instant")).first()
        # One row's event time may lead its arrival by the tolerance, and the next may lag as much.
        watermark_delay = to_micros(2 * self.tolerance + timedelta(seconds=1))
        watermark = None if max_event_time is None else max_event_time - watermark_delay
        retained_df = payments.filter(
            F.col("instant") > F.lit(watermark) - to_micros(HOUR)
        )
        self.recent.replace(
            retained_df.select(*_PAYMENT_COLUMNS),
            batch_id=batch_id,
            closed_until=watermark,
        )

    def _update_windows(self, payments: DataFrame, batch_id: int) -> None:
        high_velocity_df = _find_high_velocity_windows(payments, self.limit)
        with staged(
            high_velocity_df.withColumn("day", F.to_date("window_start"))
        ) as updates:
            if self.windows.exists and updates.isEmpty():
                return
            with self.windows.compare(updates) as compared_df, cached(
                compared_df.filter(is_new())
            ) as new_alerts:
                if not new_alerts.isEmpty():
                    self.alerts.append(new_alerts, batch_id)
            self.windows.upsert(updates, batch_id=batch_id)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        stale_writer = stream_df.filter(~self._is_timely()).writeStream.format(
            "parquet"
        )
        return {
            **super().writers(stream_df),
            "stale": stale_writer.option("path", f"{self.folder}/stale"),
        }

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")
