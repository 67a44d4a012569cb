"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed customer partition is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a cached micro-batch so it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A large, shared codegen cache lets loads, loops and micro-batches reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit.

    Queries return the same results on any other session, regardless of time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL ``settings``, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def limit_rows_per_task(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily limit rows per task for a high-cardinality aggregation of ``row_count`` rows.

    Spark sizes tasks by compressed bytes, but a narrow row is many times larger in a hash table.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), row_count // ROWS_PER_TASK
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    return session_settings(spark, partition_settings)
