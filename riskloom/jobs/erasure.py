"""Customer erasure, cascading to every row that references the erased customers."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_in_parallel
from riskloom.functions.numeric import total
from riskloom.jobs.loading import ReconciliationError, reconcile
from riskloom.operators.frames import with_match
from riskloom.schemas import DATASETS, PROFILES, Dataset
from riskloom.sources import folders
from riskloom.sources.scratch import materialize, write_and_read
from riskloom.sources.tables import create_summary_df
from riskloom.sources.warehouse import Warehouse

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint, "
    "customers_after bigint"
)
_WAREHOUSE_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, customers_deleted bigint, "
    "rows_after bigint"
)


def _filter_customers_with_profile(
    customers: DataFrame, profiles: DataFrame
) -> DataFrame:
    ids = profiles.select("customer_id").intersect(customers.select("customer_id"))
    return materialize(ids.dropna())


def exclude_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    return df.join(customers, "customer_id", "left_anti").select(*df.columns)


def erase_customers(
    tables: Mapping[Dataset, DataFrame], customers: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``tables`` to ``output_dir``, excluding the ``customers`` that have a profile.

    As with a cascading delete, an id without a profile deletes nothing. Inputs are not modified.
    Each written table is read back and checked for erased customers before it is reported.
    """
    ids_to_erase = _filter_customers_with_profile(customers, tables[PROFILES])

    def erase_from_table(dataset: Dataset) -> dict[str, Any]:
        df = tables[dataset]
        path = f"{output_dir}/{dataset.name}.parquet"
        written_df = write_and_read(exclude_customers(df, ids_to_erase), path)
        rows_after, customers_after, remaining = (
            with_match(
                written_df.groupBy("customer_id").count(), ids_to_erase, "erased"
            )
            .agg(total("count"), F.count("customer_id"), F.count_if("erased"))
            .first()
        )
        if remaining:
            raise ReconciliationError(
                f"{dataset.name} still holds {remaining} erased customers"
            )
        rows_before = df.count()
        return {
            "table_name": dataset.name,
            "rows_before": rows_before,
            "rows_deleted": rows_before - rows_after,
            "rows_after": rows_after,
            "customers_after": customers_after,
        }

    spark = customers.sparkSession
    return create_summary_df(
        spark, run_in_parallel(spark, erase_from_table, tables).values(), _REPORT_SCHEMA
    )


def erase_from_warehouse(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Delete all rows of the ``customers`` that have a profile, and return per-table counts.

    All tables change in one transaction, so an interrupted erasure leaves no orphan rows and can be
    retried. Other rows keep their values and audit timestamps, and tables with no deletions are not
    rewritten. The old files remain until ``purge_erased`` runs.
    """
    ids_to_erase = _filter_customers_with_profile(customers, warehouse.read(PROFILES))

    def erase_from_table(dataset: Dataset) -> dict[str, int]:
        df = warehouse.read(dataset)
        is_erased = F.col("erased")
        counts_df = with_match(
            df.groupBy("customer_id").count(), ids_to_erase, "erased"
        ).agg(
            total("count").alias("rows_before"),
            total(F.when(is_erased, F.col("count"))).alias("rows_deleted"),
            F.count_if(is_erased).alias("customers_deleted"),
        )
        stats = counts_df.first().asDict()
        if stats["rows_deleted"]:
            warehouse.rewrite(dataset, exclude_customers(df, ids_to_erase))
        return stats

    spark = warehouse.spark
    with warehouse.transaction():
        stats = run_in_parallel(
            spark, erase_from_table, filter(warehouse.has_table, DATASETS)
        )
        reconcile(
            warehouse,
            {
                d: counts["rows_before"] - counts["rows_deleted"]
                for d, counts in stats.items()
            },
        )
    rows_after = run_in_parallel(
        spark, Warehouse(spark, warehouse.location).count_rows, stats
    )
    report_rows = (
        {"table_name": d.table, **counts, "rows_after": rows_after[d]}
        for d, counts in stats.items()
    )
    return create_summary_df(spark, report_rows, _WAREHOUSE_REPORT_SCHEMA)


def purge_erased(warehouse: Warehouse, customers: DataFrame) -> None:
    """Expire superseded table data, and verify no remaining file contains any of ``customers``.

    Only folders written in this run are removed. If superseded data from an earlier run still
    contains these customers, raises ``ReconciliationError`` listing the folders.
    """
    spark = warehouse.spark
    superseded_dirs = warehouse.expire()
    table_dirs = [
        path
        for path in map(warehouse.table_folder, DATASETS)
        if folders.exists(spark, path)
    ]
    if not table_dirs:
        return
    stored_ids = spark.read.schema("customer_id string").parquet(
        *table_dirs, recursiveFileLookup=True
    )
    if (
        remaining := stored_ids.distinct()
        .join(customers, "customer_id", "left_semi")
        .count()
    ):
        raise ReconciliationError(
            f"{remaining} erased customers remain; superseded: {superseded_dirs}"
        )
