"""Table maintenance queries: merges, incremental refresh and erasure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import timestamp_ntz_literal
from riskloom.jobs.erasure import erase_customers
from riskloom.jobs.merges import CurrentTransactions, HourlyVelocity, ProfileDimension
from riskloom.plans import sql_parts as sql
from riskloom.plans.delivery import LOAD_TIME
from riskloom.plans.velocity import HOURLY_ROWS, VELOCITY_AGGS
from riskloom.schemas import DATASETS
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import (
    read_raw_datasets,
    read_profiles,
    read_table,
    read_transactions,
)

PROFILES_LOADED_AT = datetime(2024, 7, 1)
TRANSACTIONS_INITIAL_LOAD_CUTOFF = datetime(2024, 6, 1)
VELOCITY_INITIAL_LOAD_CUTOFF = datetime(2024, 6, 24)


def profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the customer dimension if needed, upsert the change feed and return the table."""
    dimension = ProfileDimension(
        spark, resolve_output_folder(spark, output_dir, "profiles")
    )
    if not dimension.table.exists:
        dimension.initialize(read_profiles(spark, data_dir), PROFILES_LOADED_AT)
    dimension.merge(read_table(spark, data_dir, "profile_updates"), LOAD_TIME)
    return dimension.read()


PROFILE_UPSERT_SQL = f"""
WITH stored AS {sql.drop_conflicting_keys("customer_profiles")},
latest AS (
    SELECT * EXCLUDE (update_id, changed_at) FROM profile_updates
    WINDOW newest_first AS (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT *, TIMESTAMP '{PROFILES_LOADED_AT}' AS created_at, created_at AS updated_at
FROM stored ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT latest.*, if(stored.customer_id IS NULL, '{LOAD_TIME}', '{PROFILES_LOADED_AT}')::TIMESTAMP,
       TIMESTAMP '{LOAD_TIME}'
FROM latest LEFT JOIN stored USING (customer_id)
"""


def transaction_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge transactions received from June 2024 onward and return the upserted rows."""
    target = CurrentTransactions(
        spark, resolve_output_folder(spark, output_dir, "transactions")
    )
    transactions = read_transactions(spark, data_dir)
    is_initial_load = F.col("received_at") < timestamp_ntz_literal(
        TRANSACTIONS_INITIAL_LOAD_CUTOFF
    )
    target.apply(transactions.filter(is_initial_load), batch_id=0)
    return target.merge(transactions.filter(~is_initial_load), batch_id=1).select(
        "transaction_id",
        "action",
        "previous_fraud_flag",
        "transaction_date",
        "amount",
        "fraud_flag",
        "investigation_status",
        "received_at",
    )


TRANSACTION_REVISION_MERGE_SQL = f"""
WITH stored AS (
    SELECT transaction_id, first(fraud_flag ORDER BY received_at DESC) AS previous_fraud_flag
    FROM transaction_data WHERE received_at < TIMESTAMP '{TRANSACTIONS_INITIAL_LOAD_CUTOFF}' GROUP BY ALL
)
SELECT transaction_id, if(stored.transaction_id IS NULL, 'inserted', 'updated') AS action,
       previous_fraud_flag, transaction_date, amount, fraud_flag, investigation_status, received_at
FROM {sql.CURRENT_TRANSACTIONS} LEFT JOIN stored USING (transaction_id)
WHERE received_at >= TIMESTAMP '{TRANSACTIONS_INITIAL_LOAD_CUTOFF}'
"""


def velocity_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh hourly velocity with rows received since 24 June 2024 and return affected windows."""
    target = HourlyVelocity(
        spark, resolve_output_folder(spark, output_dir, "hourly-velocity")
    )
    transactions = read_transactions(spark, data_dir)
    target.refresh(
        transactions.filter(
            F.col("received_at") < timestamp_ntz_literal(VELOCITY_INITIAL_LOAD_CUTOFF)
        )
    )
    return target.refresh(transactions).select(
        "customer_id",
        "window_start",
        "action",
        "txn_count",
        "amount_sum",
        "amount_mean",
    )


VELOCITY_INCREMENTAL_REFRESH_SQL = f"""
SELECT customer_id, window_start,
       if(min(received_at) < TIMESTAMP '{VELOCITY_INITIAL_LOAD_CUTOFF}', 'updated', 'inserted') AS action,
       {VELOCITY_AGGS}
FROM {HOURLY_ROWS}
GROUP BY ALL HAVING max(received_at) >= TIMESTAMP '{VELOCITY_INITIAL_LOAD_CUTOFF}'
"""


def customer_cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five tables without customers who requested erasure and return deletion counts."""
    requests = read_table(spark, data_dir, "customer_requests")
    return erase_customers(
        read_raw_datasets(spark, data_dir),
        requests.filter(F.col("request_type") == "erase"),
        resolve_output_folder(spark, output_dir, "after-erasure"),
    )


_ERASURE_COUNTS_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, count(*) AS rows_before,
               count(erased_id) AS rows_deleted, count(*) - count(erased_id) AS rows_after,
               count(DISTINCT customer_id) - count(DISTINCT erased_id) AS customers_after
        FROM {dataset.name} LEFT JOIN erased ON erased_id = customer_id"""
    for dataset in DATASETS
)
CUSTOMER_CASCADE_DELETE_SQL = f"""
WITH erased(erased_id) AS (
    SELECT customer_id FROM customer_requests WHERE request_type = 'erase'
    INTERSECT SELECT customer_id FROM customer_profiles
)
{_ERASURE_COUNTS_SQL}
"""
