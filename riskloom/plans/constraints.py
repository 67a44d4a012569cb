"""Queries that detect primary key and foreign key violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import constraints
from riskloom.operators.records import split_records
from riskloom.plans import sql_parts as sql
from riskloom.schemas import CHILD_DATASETS, DATASETS
from riskloom.sources.tables import read_raw_datasets, read_table


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate source table keys, distinguishing exact duplicates from conflicts."""
    return constraints.primary_key_violations(read_raw_datasets(spark, data_dir))


PRIMARY_KEY_VIOLATIONS_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, {dataset.key} AS row_key,
               if({dataset.key} IS NULL, 'null_key', 'duplicate_key') AS rule,
               count(*) AS row_count, count(DISTINCT whole_row) AS version_count
        FROM {dataset.name} whole_row
        GROUP BY {dataset.key} HAVING row_key IS NULL OR row_count > 1"""
    for dataset in DATASETS
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bureau, application, prediction and transaction rows whose customer has no profile."""
    return constraints.foreign_key_violations(read_raw_datasets(spark, data_dir))


FOREIGN_KEY_VIOLATIONS_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, {dataset.key} AS row_key, customer_id
        FROM {dataset.name} ANTI JOIN customer_profiles USING (customer_id)
        WHERE customer_id IS NOT NULL""" for dataset in CHILD_DATASETS
)


def stored_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming keys that are already stored and must be resolved before appending."""
    records = split_records(read_table(spark, data_dir, "landing_records"))
    return constraints.stored_key_conflicts(records, read_raw_datasets(spark, data_dir))


_STORED_KEYS_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS dataset, '{dataset.key}' AS column_name, {dataset.key} AS cell,
               count(*) AS stored_count
        FROM {dataset.name} GROUP BY {dataset.key}"""
    for dataset in DATASETS
)
STORED_KEY_CONFLICTS_SQL = f"""
SELECT dataset, cell AS row_key, count(*) AS delivered_count, min(record_id) AS first_record_id,
       stored_count
FROM {sql.NAMED_CELLS} JOIN ({_STORED_KEYS_SQL}) USING (dataset, column_name, cell)
GROUP BY ALL
"""
