"""Readers for source tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import (
    APPLICATIONS,
    BUREAU,
    DATASETS,
    PREDICTIONS,
    PROFILES,
    TEXT,
    TIME,
    TRANSACTIONS,
    Dataset,
)


def _to_struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


SOURCE_FIELDS = {
    **{dataset.name: dataset.schema.fields for dataset in DATASETS},
    TRANSACTIONS.name: TRANSACTIONS.schema.fields + _to_struct_fields(received_at=TIME),
    "landing_records": _to_struct_fields(
        record_id=LongType(),
        dataset=TEXT,
        file_name=TEXT,
        header_line=TEXT,
        csv_line=TEXT,
    ),
    "profile_updates": _to_struct_fields(update_id=LongType(), changed_at=TIME)
    + PROFILES.schema.fields,
    "customer_requests": _to_struct_fields(
        request_id=LongType(), customer_id=TEXT, request_type=TEXT, requested_at=TIME
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid inferring it from Parquet footers."""
    schema = StructType(SOURCE_FIELDS[name])
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_raw_datasets(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Read the raw, unvalidated export of each dataset."""
    return {dataset: read_table(spark, data_dir, dataset.name) for dataset in datasets}


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES.name)


def read_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUREAU.name)


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS.name)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTIONS.name)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS.name)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
