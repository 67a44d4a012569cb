"""Intermediate tables stored in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskloom.sources.folders import (
    make_application_folder,
    allocate_managed_folder,
    remove_managed_folder,
    temporary_folder,
    generate_unique_name,
)

log = logging.getLogger(__name__)

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="riskloom-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_root()


@cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    return make_application_folder(spark, root, "riskloom-scratch")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary files scoped to the Spark application."""
    return allocate_managed_folder(
        _get_application_folder(spark, get_shared_root(spark)), prefix
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new persistent path under the shared root."""
    folder = output_dir or f"{get_shared_root(spark)}/{generate_unique_name(job_name)}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table that survives executor loss.

    Besides truncating lineage, this gives Spark accurate size statistics: a join broadcasts the
    table only if it is under the broadcast threshold, and otherwise shuffles it and splits skewed
    partitions.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    table = write_and_read(rows, path)
    _table_paths[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables from ``materialize``. The tables must not be read again."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            remove_managed_folder(table.sparkSession, path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the table with ``metrics`` observed in the same pass."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *aggregates)), observation.get


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams do not leak files."""
    spark = rows.sparkSession
    with temporary_folder(spark, get_shared_root(spark), "riskloom-staged") as folder:
        yield write_and_read(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
