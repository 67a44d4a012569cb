"""Helpers for writing analysis tables and combining them into one summary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_in_parallel
from riskloom.sources.scratch import write_and_read


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables in parallel to new subdirectories named after them, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_in_parallel(
        spark, lambda name: write_and_read(tables[name], f"{output_dir}/{name}"), tables
    )


def section(
    name: str, df: DataFrame, item: Column, value: Column, *extra_columns: Column
) -> DataFrame:
    """Build summary rows with ``section``, ``item``, any ``extra_columns`` and ``value``."""
    return df.select(
        F.lit(name).alias("section"),
        item.cast("string").alias("item"),
        *extra_columns,
        value.cast("double").alias("value"),
    )


def unpivot_metrics(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot all columns except ``keys`` into ``metric`` and ``value`` pairs."""
    metrics = {
        name: F.col(name).cast("double") for name in df.columns if name not in keys
    }
    return df.withColumns(metrics).unpivot(list(keys), list(metrics), "metric", "value")
