"""Streaming ingestion of transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.numeric import total
from riskloom.jobs.merges import CurrentTransactions
from riskloom.operators.constraints import with_audit_columns
from riskloom.operators.keys import deduplicate_by_key
from riskloom.operators.records import RAW_COLUMNS, split_records, typed_records
from riskloom.schemas import TRANSACTIONS
from riskloom.sources.scratch import cached
from riskloom.sources.versioned import is_new
from riskloom.streaming.job import StreamJob, is_pending


class FileIngest(StreamJob):
    """Validates landing records and stores the first valid record to arrive per transaction ID.

    All other records are written to ``quarantine``, marked as rejected or duplicate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.transactions = self.table("transactions", "transaction_id")
        self.quarantine = self.table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return typed_records(split_records(stream_df), TRANSACTIONS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_pending(self.transactions, batch_id):
            return
        is_valid = F.col("conforms") & all_not_null("transaction_id")
        reason = F.when(is_valid, "duplicate").otherwise("rejected").alias("verdict")
        valid_df = batch_df.filter(is_valid).select(
            "record_id", "file_name", *TRANSACTIONS.columns
        )
        deduplicated_df = deduplicate_by_key(
            valid_df, ["transaction_id"], ["record_id"]
        )
        with (
            cached(batch_df),
            self.transactions.compare(deduplicated_df) as joined_df,
            cached(joined_df.filter(is_new()).drop("stored")) as new_df,
        ):
            # Write the quarantine first, since duplicate detection depends on the pre-batch state.
            if is_pending(self.quarantine, batch_id):
                quarantined_df = batch_df.join(new_df, "record_id", "left_anti").select(
                    *RAW_COLUMNS, reason
                )
                self.quarantine.upsert(quarantined_df, batch_id=batch_id)
            audited_df = with_audit_columns(new_df, TRANSACTIONS, datetime.now())
            self.transactions.upsert(audited_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return record counts by outcome and the total stored amount for each file."""
        stored_df = self.transactions.read().select("file_name", "amount")
        quarantined_df = self.quarantine.read().select("file_name", "verdict")
        return (
            stored_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(F.col("verdict") == "rejected").alias("rejected"),
                F.count_if(F.col("verdict") == "duplicate").alias("duplicates"),
                F.count_if(F.isnull("verdict")).alias("stored"),
                total("amount").alias("amount_sum"),
            )
        )


class TransactionUpsert(StreamJob):
    """Upserts the latest received row for each transaction, so label corrections take effect."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = CurrentTransactions(spark, folder)
        self.tables += [self.current.table, self.current.quarantine]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(self.current.table, batch_id):
            self.current.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()
