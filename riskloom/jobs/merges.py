"""Incremental merges into stored tables.

Each merge is idempotent and writes only the changed rows, in a single commit.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import safe_divide, total
from riskloom.functions.times import hour_start, timestamp_ntz_literal
from riskloom.operators.constraints import with_audit_columns
from riskloom.operators.keys import (
    deduplicate_by_key,
    get_latest_transactions,
    drop_conflicting_keys,
)
from riskloom.operators.velocity import HOUR
from riskloom.schemas import PROFILES, TIME
from riskloom.sources.versioned import VersionedTable, add_stored_measures, is_new


def _merge_action() -> Column:
    return F.when(is_new(), "inserted").otherwise("updated")


class ProfileDimension:
    """The customer dimension, maintained from a full-row change feed.

    Each row tracks its last applied update, so an older update never overwrites a newer one, even
    if it arrives in a later feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["customer_id"])

    def initialize(self, profiles: DataFrame, load_time: datetime) -> None:
        """Load the initial profiles, excluding customers with conflicting rows."""
        audited_df = with_audit_columns(
            drop_conflicting_keys(profiles, "customer_id"), PROFILES, load_time
        )
        no_update = F.lit(None).cast(
            "struct<changed_at: timestamp_ntz, update_id: bigint>"
        )
        self.table.replace(audited_df.withColumn("applied", no_update))

    def merge(self, updates: DataFrame, load_time: datetime) -> None:
        """Upsert each customer's latest update, preserving ``created_at`` on existing rows."""
        latest_df = deduplicate_by_key(
            updates, ["customer_id"], [F.desc("changed_at"), F.desc("update_id")]
        )
        applied = F.struct("changed_at", "update_id").alias("applied")
        audited_df = with_audit_columns(
            latest_df.select(*PROFILES.columns, applied), PROFILES, load_time
        )
        is_newer = F.isnull("stored.applied") | (
            F.col("applied") > F.col("stored.applied")
        )
        created_at = F.coalesce("stored.created_at", "created_at")
        with self.table.compare(audited_df) as compared_df:
            changes = compared_df.filter(is_newer).withColumn("created_at", created_at)
            self.table.upsert(changes.drop("stored"))

    def read(self) -> DataFrame:
        return self.table.read().drop("applied")


class CurrentTransactions:
    """The latest received row per transaction, with a quarantine for rows with a null ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, f"{path}/transactions", ["transaction_id"])
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", ["batch_id", "row"]
        )

    def apply(self, feed: DataFrame, batch_id: int) -> None:
        """Upsert new transactions and newer revisions, regardless of transaction age.

        Rows with a null ID are quarantined under ``batch_id`` and are not duplicated on replay.
        Each stored row records the batch that wrote it, the action and the previous fraud flag.
        """
        batch_id_col = F.lit(batch_id).cast("long")
        null_id_df = feed.filter(F.isnull("transaction_id")).select(
            batch_id_col.alias("batch_id"), F.struct(*feed.columns).alias("row")
        )
        self.quarantine.upsert(
            null_id_df.groupBy("batch_id", "row").agg(F.count("*").alias("occurrences"))
        )
        is_newer = is_new() | (F.col("received_at") > F.col("stored.received_at"))
        merge_metadata = {
            "action": _merge_action(),
            "previous_fraud_flag": F.col("stored.fraud_flag"),
        }
        latest_df = get_latest_transactions(feed)
        stored_columns = ["received_at", "fraud_flag"]
        with self.table.compare(latest_df, stored_columns, source=feed) as compared_df:
            changes = compared_df.filter(is_newer).withColumns(
                {**merge_metadata, "batch_id": batch_id_col}
            )
            self.table.upsert(changes.drop("stored"), batch_id=batch_id)

    def merge(self, feed: DataFrame, batch_id: int = 0) -> DataFrame:
        """Apply the feed and return the stored row for each of its transaction IDs.

        ``action`` and ``previous_fraud_flag`` reflect the state before the batch was first
        merged, so replaying it returns the same report.
        """
        self.apply(feed, batch_id)
        is_current_batch = F.col("batch_id") == batch_id
        merge_metadata = {
            "action": F.when(is_current_batch, F.col("action")).otherwise("updated"),
            "previous_fraud_flag": F.when(
                is_current_batch, F.col("previous_fraud_flag")
            ).otherwise(F.col("fraud_flag")),
        }
        ids = feed.select("transaction_id").distinct()
        return self.table.matching(ids).withColumns(merge_metadata).drop("batch_id")

    def read(self) -> DataFrame:
        return self.table.snapshot().drop("action", "previous_fraud_flag", "batch_id")


class HourlyVelocity:
    """Counts and totals per customer and clock hour, updated with new and late-arriving rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["day", "window_start", "customer_id"])

    def add(self, transactions: DataFrame, **progress: Any) -> DataFrame:
        """Aggregate rows into hourly buckets and return the upserted buckets with ``action``."""
        measures = {
            "txn_count": F.count("transaction_id"),
            "amount_count": F.count("amount"),
            "amount_sum": total("amount"),
            "late_count": F.count_if(
                F.col("received_at") > F.col("transaction_date") + HOUR
            ),
        }
        increments = (
            transactions.filter(all_not_null("customer_id", "transaction_date"))
            .groupBy(
                "customer_id", hour_start("transaction_date").alias("window_start")
            )
            .agg(*(measure.alias(name) for name, measure in measures.items()))
            .withColumn("day", F.to_date("window_start"))
        )
        with self.table.compare(increments) as compared_df:
            buckets = add_stored_measures(
                compared_df.withColumn("action", _merge_action()), list(measures)
            )
            amount_mean = safe_divide("amount_sum", "amount_count")
            self.table.upsert(
                buckets.withColumn("amount_mean", amount_mean), **progress
            )
        return self.table.last_written().drop("day")

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Add the rows of an append-only feed that were received since the last refresh.

        The ``received_at`` high-water mark is committed with the buckets to avoid double counting.
        The feed must be complete up to that time.
        """
        applied_until = self.table.current.progress.get("applied_until")
        if applied_until:
            feed = feed.filter(F.col("received_at") > F.lit(applied_until).cast(TIME))
        (high_water_mark,) = feed.agg(F.max("received_at")).first()
        if high_water_mark is None:
            return self.add(feed.limit(0))
        batch_df = feed.filter(
            F.col("received_at") <= timestamp_ntz_literal(high_water_mark)
        )
        return self.add(batch_df, applied_until=high_water_mark.isoformat())

    def read(self) -> DataFrame:
        return self.table.read().drop("day", "action")
