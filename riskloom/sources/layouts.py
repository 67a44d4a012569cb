"""Partitioned, sorted Parquet layouts that let lookups prune partitions and pages.

Rows are rebalanced before writing, so Spark splits a skewed partition across multiple tasks.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.times import month_start
from riskloom.sources.folders import publish_text, read_text
from riskloom.sources.pruning import SMALL_PAGES, filter_by_keys
from riskloom.sources.scratch import materialize_with_metrics

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 5_000_000


def _write_with_layout(
    df: DataFrame, path: str, partition_column: str, sort_column: str, **layout: Any
) -> None:
    sorted_df = df.hint("rebalance", partition_column).sortWithinPartitions(
        partition_column, sort_column
    )
    sorted_df.write.options(**SMALL_PAGES).partitionBy(partition_column).parquet(path)
    metadata = {"column": sort_column, "schema": df.schema.jsonValue(), **layout}
    publish_text(df.sparkSession, f"{path}/_layout.json", json.dumps(metadata))


def _read_with_layout(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, Any]]:
    layout = json.loads(read_text(spark, f"{path}/_layout.json"))
    return (
        spark.read.schema(StructType.fromJson(layout["schema"])).parquet(path),
        layout,
    )


def _hash_bucket(value: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(buckets))


def write_hash_partitioned(
    df: DataFrame, column: str, path: str, buckets: int | None = None
) -> None:
    """Write ``df`` into ``buckets`` hash partitions on a string column, sorted by that column.

    By default the bucket count scales with the row count to keep partition sizes stable.
    """
    buckets = buckets or max(df.count() // ROWS_PER_BUCKET, MIN_BUCKETS)
    bucketed_df = df.withColumn("bucket", _hash_bucket(column, buckets))
    _write_with_layout(bucketed_df, path, "bucket", column, buckets=buckets)


def read_by_values(spark: SparkSession, path: str, values: Sequence[str]) -> DataFrame:
    """Read rows matching a short list of ``values`` from a ``write_hash_partitioned`` table."""
    table, layout = _read_with_layout(spark, path)
    partition_filter = F.col("bucket").isin(
        [_hash_bucket(F.lit(value), layout["buckets"]) for value in values]
    )
    return table.filter(
        partition_filter & F.col(layout["column"]).isin(list(values))
    ).drop("bucket")


def read_matching_rows(path: str, lookup_df: DataFrame) -> DataFrame:
    """Read rows matching ``lookup_df`` (of any size) from a ``write_hash_partitioned`` table."""
    table, layout = _read_with_layout(lookup_df.sparkSession, path)
    column = layout["column"]
    keys_df, metrics = materialize_with_metrics(
        lookup_df.select(column).distinct(),
        buckets=F.collect_set(_hash_bucket(column, layout["buckets"])),
    )
    pruned_df = table.filter(F.col("bucket").isin(list(metrics["buckets"]))).drop(
        "bucket"
    )
    return filter_by_keys(pruned_df, keys_df, [column])


def write_date_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Write ``df`` partitioned by the month of ``column``, sorted by a derived ``day`` column."""
    dated_df = df.withColumns({"day": F.to_date(column), "month": month_start(column)})
    _write_with_layout(dated_df, path, "month", "day")


def read_date_range(
    spark: SparkSession, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a ``write_date_partitioned`` table from ``start_date`` to ``end_date``, inclusive."""
    table, _ = _read_with_layout(spark, path)
    partition_filter = F.col("month").between(start_date.replace(day=1), end_date)
    return table.filter(
        partition_filter & F.col("day").between(start_date, end_date)
    ).drop("month")
