"""Streaming alerts for new merchant categories, large amounts and location dispersion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import mean, sample_std
from riskloom.functions.times import hour_start
from riskloom.operators.anomalies import ZSCORE_THRESHOLD
from riskloom.operators.fraud import MIN_DISPERSED_LOCATIONS
from riskloom.operators.keys import deduplicate_by_key, drop_conflicting_keys
from riskloom.sources.scratch import cached
from riskloom.sources.versioned import VersionedTable, add_stored_measures, is_new
from riskloom.streaming.job import StreamJob, is_pending

_ARRIVAL_ORDER = ("received_at", "transaction_id")
_CUSTOMER_CATEGORY_KEY = ("customer_id", "merchant_category")
_CUSTOMER_HOUR_KEY = ("day", "window_start", "customer_id")


def _upsert_earliest_alerts(alerts: VersionedTable, candidates: DataFrame) -> None:
    """Upsert ``candidates`` (one per key), keeping the earliest-arriving alert for each key."""
    stored_arrival = F.struct(*(f"stored.{name}" for name in _ARRIVAL_ORDER))
    with alerts.compare(candidates) as joined_df:
        changes = joined_df.filter(
            is_new() | (F.struct(*_ARRIVAL_ORDER) < stored_arrival)
        )
        alerts.upsert(changes.drop("stored"))


class NewCategoryAlerts(StreamJob):
    """Alerts once on a customer's first payment in a merchant category. Call ``learn`` first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.known = self.table("known_pairs", *_CUSTOMER_CATEGORY_KEY)
        self.alerts = self.table("alerts", *_CUSTOMER_CATEGORY_KEY)

    def learn(self, history: DataFrame) -> None:
        """Store the distinct (customer, category) pairs in ``history`` as the baseline."""
        self.known.replace(
            self.prepare(history).select(*_CUSTOMER_CATEGORY_KEY).distinct()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            all_not_null("transaction_id", *_CUSTOMER_CATEGORY_KEY)
        )
        return valid_df.select(
            *_CUSTOMER_CATEGORY_KEY, "transaction_id", "received_at", "amount"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.known.compare(
            deduplicate_by_key(batch_df, _CUSTOMER_CATEGORY_KEY, _ARRIVAL_ORDER),
            _CUSTOMER_CATEGORY_KEY,
        ) as joined_df:
            _upsert_earliest_alerts(
                self.alerts, joined_df.filter(is_new()).drop("stored")
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def compute_segment_thresholds(
    history: DataFrame, segments: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute each segment's amount ``threshold`` as ``mean + num_stddevs * stddev``."""
    threshold = (mean("amount") + num_stddevs * sample_std("amount")).alias("threshold")
    return history.join(segments, "customer_id").groupBy("risk_segment").agg(threshold)


def filter_above_segment_threshold(
    df: DataFrame, segments: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return transactions whose amount exceeds the ``threshold`` of their customer's segment."""
    # Filter before joining: few amounts exceed even the lowest threshold.
    min_threshold = thresholds.agg(F.min("threshold")).scalar()
    alert_cols = (
        "transaction_id",
        "customer_id",
        "risk_segment",
        "received_at",
        "amount",
        "threshold",
    )
    return (
        df.filter(F.col("amount") > min_threshold)
        .join(segments, "customer_id")
        .join(thresholds, "risk_segment")
        .filter(F.col("amount") > F.col("threshold"))
        .select(*alert_cols)
    )


class SegmentAmountAlerts(StreamJob):
    """Alerts once per transaction above its customer segment's threshold. Call ``learn`` first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.segments = self.table("segments")
        self.thresholds = self.table("thresholds")
        self.alerts = self.table("alerts", "transaction_id")

    def learn(
        self,
        history: DataFrame,
        profiles: DataFrame,
        num_stddevs: float = ZSCORE_THRESHOLD,
    ) -> None:
        """Set each segment's amount threshold to ``mean + num_stddevs * stddev``.

        If called on a running job, the new thresholds take effect from the next micro-batch.
        """
        valid_profiles = drop_conflicting_keys(profiles, "customer_id").filter(
            all_not_null("risk_segment")
        )
        self.segments.replace(valid_profiles.select("customer_id", "risk_segment"))
        self.thresholds.replace(
            compute_segment_thresholds(history, self.segments.read(), num_stddevs)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_cols = ("transaction_id", "customer_id", "received_at", "amount")
        return stream_df.filter(all_not_null(*required_cols)).select(*required_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = filter_above_segment_threshold(
            batch_df, self.segments.read(), self.thresholds.read()
        )
        _upsert_earliest_alerts(
            self.alerts,
            deduplicate_by_key(candidates, ["transaction_id"], ["received_at"]),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class DispersionAlerts(StreamJob):
    """Alerts when a customer transacts in at least ``min_locations`` locations in a clock hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_locations: int = MIN_DISPERSED_LOCATIONS,
    ):
        super().__init__(spark, folder)
        self.min_locations = min_locations
        self.visits = self.table("visits", *_CUSTOMER_HOUR_KEY, "location")
        self.hours = self.table("hours", *_CUSTOMER_HOUR_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_cols = ("customer_id", "transaction_date", "location")
        return stream_df.filter(all_not_null(*required_cols)).select(
            *required_cols,
            F.to_date("transaction_date").alias("day"),
            hour_start("transaction_date").alias("window_start"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_pending(self.visits, batch_id):
            return
        visits = batch_df.groupBy(*self.visits.key).agg(
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
        with self.visits.compare(visits) as joined_df, cached(joined_df):
            # Update the hourly aggregates first, since they count visits that are not yet stored.
            if is_pending(self.hours, batch_id):
                self._update_hours(joined_df, batch_id)
            self.visits.upsert(
                joined_df.filter(is_new()).drop("stored"), batch_id=batch_id
            )

    def _update_hours(self, visits: DataFrame, batch_id: int) -> None:
        hourly_df = visits.groupBy(*_CUSTOMER_HOUR_KEY).agg(
            F.count_if(is_new()).alias("location_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        merged_bounds = {
            "first_at": F.least("first_at", "stored.first_at"),
            "last_at": F.greatest("last_at", "stored.last_at"),
        }
        with self.hours.compare(hourly_df) as joined_df:
            changes = add_stored_measures(
                joined_df.withColumns(merged_bounds), ["location_count"]
            )
            self.hours.upsert(changes, batch_id=batch_id)

    def result(self) -> DataFrame:
        alerts = self.hours.read().filter(F.col("location_count") >= self.min_locations)
        return alerts.select(
            "customer_id", "window_start", "location_count", "first_at", "last_at"
        )
