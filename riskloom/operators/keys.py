"""Key-based deduplication for tables with duplicate, updated or conflicting records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key according to ``order``.

    Spark applies a window group limit both before and after the shuffle, so each task shuffles at
    most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", row_number).filter(F.col("_rank") == 1).drop("_rank")


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the most recently received record for each non-null ``transaction_id``."""
    valid_transactions = transactions.filter(all_not_null("transaction_id"))
    return deduplicate_by_key(
        valid_transactions, ["transaction_id"], [F.desc("received_at")]
    )


def drop_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row for each non-null ``key`` whose rows are all identical.

    Keys with conflicting rows are dropped because there is no way to tell which row is correct.
    """
    row_struct = F.struct(*df.columns)
    return (
        df.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.min(row_struct).alias("_least"), F.max(row_struct).alias("_greatest"))
        .filter(F.col("_least") == F.col("_greatest"))
        .select("_least.*")
    )
