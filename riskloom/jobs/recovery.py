"""Recover orphan records that were quarantined because their customer had no profile yet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_in_parallel
from riskloom.jobs.loading import Target, publish
from riskloom.operators.constraints import conform_rows
from riskloom.operators.frames import union_by_name
from riskloom.operators.keys import deduplicate_by_key
from riskloom.operators.records import split_records, typed_records
from riskloom.schemas import CHILD_DATASETS, PROFILES, Dataset
from riskloom.sources.scratch import materialize, materialize_with_metrics
from riskloom.sources.versioned import VersionedTable


def _insert_new_rows(
    target: Target, tables: dict[Dataset, DataFrame], load_time: datetime
) -> None:
    """Append rows whose key is not yet in the target. ``tables`` must have one row per key."""

    def stage_new_rows(dataset: Dataset) -> tuple[DataFrame, int]:
        new_df = tables[dataset].join(target.read(dataset), dataset.key, "left_anti")
        staged_df, metrics = materialize_with_metrics(new_df, n=F.count("*"))
        return staged_df, metrics["n"]

    staged = run_in_parallel(target.spark, stage_new_rows, tables)
    inserts = {dataset: df for dataset, (df, count) in staged.items() if count}
    expected_counts = {
        dataset: target.count_rows(dataset) + staged[dataset][1] for dataset in inserts
    }
    publish(target, inserts, expected_counts, load_time)


def insert_late_profiles(
    target: Target, updates: DataFrame, load_time: datetime
) -> None:
    """Insert each new customer's latest valid update, leaving existing profiles unchanged."""
    valid_df = conform_rows(updates, PROFILES).filter("conforms")
    latest_df = deduplicate_by_key(
        valid_df, ["customer_id"], [F.desc("changed_at"), F.desc("update_id")]
    )
    _insert_new_rows(target, {PROFILES: latest_df}, load_time)


def recover_orphans(
    target: Target, quarantine: VersionedTable, load_time: datetime
) -> DataFrame:
    """Move the orphans whose customer now has a profile from ``quarantine`` into their tables.

    Returns every quarantined orphan with a ``recovered`` flag. A record is removed from quarantine
    only after an identical row is read back from the table, so an interrupted recovery is safe to
    rerun, and an orphan whose key conflicts with a row from another load stays quarantined.
    """
    spark = target.spark
    quarantined_df = quarantine.read()
    records = split_records(quarantined_df.filter(F.col("verdict") == "orphan"))
    orphans = run_in_parallel(
        spark, lambda d: materialize(typed_records(records, d)), CHILD_DATASETS
    )
    customers = target.read(PROFILES)
    recoverable = {
        d: df.join(customers, "customer_id", "left_semi") for d, df in orphans.items()
    }
    _insert_new_rows(target, recoverable, load_time)

    def get_recovery_status(dataset: Dataset) -> DataFrame:
        row_struct = F.struct(*dataset.columns)
        stored_df = target.read(dataset).join(
            orphans[dataset], dataset.key, "left_semi"
        )
        stored_df = stored_df.select(dataset.key, row_struct.alias("stored"))
        return (
            orphans[dataset]
            .join(stored_df, dataset.key, "left")
            .select(
                "record_id",
                F.lit(dataset.table).alias("table_name"),
                F.col(dataset.key).alias("row_key"),
                "customer_id",
                row_struct.eqNullSafe(F.col("stored")).alias("recovered"),
            )
        )

    report = materialize(union_by_name(map(get_recovery_status, CHILD_DATASETS)))
    quarantine.replace(
        quarantined_df.join(report.filter("recovered"), "record_id", "left_anti")
    )
    return report
