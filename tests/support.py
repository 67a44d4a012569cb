"""Helpers for locating test data, building test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from riskloom.sources.tables import SOURCE_FIELDS, create_summary_df
from riskloom.streaming.job import StreamJob

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_FIELDS:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def write_files(output_dir: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def make_df(spark: SparkSession, columns: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    names = StructType.fromDDL(columns).names
    tuples = (row if len(names) > 1 else (row,) for row in rows)
    return create_summary_df(spark, (dict(zip(names, row)) for row in tuples), columns)


def source_rows(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the source table's schema, filling omitted columns with null."""
    return create_summary_df(
        spark, rows, StructType(SOURCE_FIELDS[table_name]).simpleString()
    )


def payment(
    key: object, time: str | None = None, amount: object = None, **columns
) -> dict:
    """Build a transaction record, by default for customer C1 and with no arrival delay."""
    event_time = datetime.fromisoformat(time) if time else None
    return {
        "transaction_id": None if key is None else str(key),
        "customer_id": "C1",
        "transaction_date": event_time,
        "amount": None if amount is None else Decimal(str(amount)),
        "received_at": event_time or datetime(2024, 1, 1),
        **columns,
    }


def make_transactions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return source_rows(spark, "transaction_data", rows)


def ingest_and_process(job: StreamJob, rows: Iterable[Mapping]) -> None:
    """Append transactions to the landing directory and run the job on all available input."""
    landing_dir = f"{job.folder}/landing"
    batch_df = make_transactions_df(job.spark, rows)
    batch_df.write.mode("append").parquet(landing_dir)
    job.catch_up(job.spark.readStream.schema(batch_df.schema).parquet(landing_dir))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its file scans output after data skipping."""

    def sum_scan_rows(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.executedPlan() if name.startswith("Adaptive") else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert (
        df.collect()
    ), "adaptive execution drops the scans of an empty result from its plan"
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class ParquetWrite:
    """The columns, row count and initial physical plan of a Parquet write."""

    columns: list[str]
    rows: int
    plan: str


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(source_dir) as connection:
        result = connection.sql(sql)
        types = [str(data_type).lower() for data_type in result.types]
        columns = [
            (c, _SPARK_TYPE_NAMES.get(t, t)) for c, t in zip(result.columns, types)
        ]
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        assert_rows_equal(df, connection.execute(sql).fetchall())
