"""Queries that parse delivered CSV records and validate them against the declared schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.cells import BOOLEAN_TOKENS
from riskloom.jobs.delivery_load import conform_dataset
from riskloom.operators import records
from riskloom.plans import sql_parts as sql
from riskloom.schemas import DATASETS, TRANSACTIONS
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_table

DATE_COLUMNS = (
    "last_activity_date",
    "application_date",
    "prediction_date",
    "transaction_date",
)
LOAD_TIME = datetime(2024, 8, 1)

_DECLARED_COLUMNS_SQL = sql.union_all(
    f"SELECT '{dataset.name}' AS dataset, {dataset.columns} AS declared"
    for dataset in DATASETS
)
_TRANSACTION_CELLS = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in TRANSACTIONS.columns
)
_MAX_LENGTH_PREDICATE = " AND ".join(
    f"coalesce(length({field.name}), 0) <= {field.max_length}"
    for field in TRANSACTIONS.fields
    if field.max_length
)
CONFORMING_TRANSACTIONS = f"""(
    SELECT * EXCLUDE (time, money, flag)
             REPLACE (time AS transaction_date, money AS amount, flag AS fraud_flag)
    FROM (
        SELECT *, {sql.parse_timestamp("transaction_date")} AS time,
               if({sql.is_number("amount")}, try_cast(amount AS DECIMAL(15, 2)), NULL) AS money,
               if({sql.is_number("fraud_flag")}, try_cast(fraud_flag AS INT), NULL) AS flag
        FROM (
            SELECT record_id, {_TRANSACTION_CELLS} FROM {sql.SPLIT_RECORDS}
            WHERE dataset = 'transaction_data' AND NOT malformed
              AND list_has_all({TRANSACTIONS.columns}, header)
        )
    )
    WHERE (time IS NULL) = (transaction_date IS NULL) AND (money IS NULL) = (amount IS NULL)
      AND (flag IS NULL) = (fraud_flag IS NULL) AND {_MAX_LENGTH_PREDICATE}
)"""


def _read_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_records(read_table(spark, data_dir, "landing_records"))


def delivery_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, missing values and absent or undeclared columns per delivered file."""
    return records.scan_files(_read_split_records(spark, data_dir))


DELIVERY_SCAN_SQL = f"""
SELECT dataset, file_name, count(*) AS record_count, count(*) FILTER (malformed) AS malformed_count,
       sum(if(malformed, 0, len(cells) - list_count(cells)))::BIGINT AS missing_cells,
       array_to_string(list_sort(list_distinct(flatten(list(
           [name FOR name IN declared IF NOT malformed AND NOT list_contains(header, name)]
       )))), ',') AS absent_columns,
       array_to_string(list_sort(list_distinct(flatten(list(
           [name FOR name IN header IF NOT malformed AND NOT list_contains(declared, name)]
       )))), ',') AS undeclared_columns
FROM {sql.SPLIT_RECORDS} JOIN ({_DECLARED_COLUMNS_SQL}) USING (dataset)
GROUP BY dataset, file_name
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each CSV column from all of its values."""
    return records.infer_column_types(_read_split_records(spark, data_dir))


CSV_TYPE_INFERENCE_SQL = f"""
SELECT file_name, column_name,
       CASE WHEN bool_and(try_cast(cell AS BIGINT) IS NOT NULL
                          AND regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN bool_and(cell IS NULL OR {sql.is_number("cell")}) THEN 'double'
            WHEN bool_and(cell IS NOT NULL AND cell IN {BOOLEAN_TOKENS}) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) AS cell_count, count(*) - count(cell) AS missing_count
FROM {sql.NAMED_CELLS} GROUP BY file_name, column_name
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse date values as timestamps, flagging any that are missing or invalid."""
    return records.date_cells(_read_split_records(spark, data_dir), DATE_COLUMNS)


PARSE_DATES_SQL = f"""
SELECT record_id, column_name, {sql.parse_timestamp("cell")} AS parsed_at,
       CASE WHEN cell IS NULL THEN 'missing' WHEN parsed_at IS NULL THEN 'invalid'
            ELSE 'parsed' END AS status
FROM {sql.NAMED_CELLS} WHERE column_name IN {DATE_COLUMNS}
"""


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value or record that fails schema validation, with the reason."""
    return records.type_violations(_read_split_records(spark, data_dir))


def conform_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid transactions as typed rows with a load timestamp and quarantine the rest."""
    folder = resolve_output_folder(spark, output_dir, "conformed-transactions")
    return conform_dataset(
        _read_split_records(spark, data_dir), TRANSACTIONS, folder, LOAD_TIME
    )


CONFORM_TRANSACTIONS_SQL = f"""
SELECT *, TIMESTAMP '{LOAD_TIME}' AS created_at FROM {CONFORMING_TRANSACTIONS}
"""
