"""Queries that profile the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.data_quality import run_inspection
from riskloom.operators import profiling
from riskloom.operators.anomalies import amount_anomalies
from riskloom.operators.frames import union_by_name
from riskloom.plans import sql_parts as sql
from riskloom.plans.anomalies import AMOUNT_ANOMALIES_SQL
from riskloom.schemas import BUREAU, DATASETS, PROFILES, TEXT
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_raw_datasets, read_transactions


def _read_tables_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset.name: df for dataset, df in read_raw_datasets(spark, data_dir).items()
    }


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    return profiling.per_table(
        _read_tables_by_name(spark, data_dir), profiling.table_shape
    )


TABLE_SHAPE_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {dataset.name}))::INT AS column_count
        FROM {dataset.name}""" for dataset in DATASETS
)


def transaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions and the first five amount anomalies in arrival order."""
    transactions = read_transactions(spark, data_dir)
    sources = {"all": transactions, "anomalies": amount_anomalies(transactions)}
    arrival_order = ["received_at", F.asc_nulls_last("transaction_id")]
    return union_by_name(
        profiling.preview(df, arrival_order).select(
            F.lit(source).alias("source"),
            "position",
            "total_rows",
            *transactions.columns,
        )
        for source, df in sources.items()
    )


TRANSACTION_PREVIEW_SQL = sql.union_all(
    f"""SELECT '{source}' AS source, (row_number() OVER arrival)::INT AS position,
               count(*) OVER () AS total_rows, *
        FROM {relation}
        WINDOW arrival AS (ORDER BY received_at, transaction_id NULLS LAST)
        QUALIFY position <= 5"""
    for source, relation in (
        ("all", "transaction_data"),
        (
            "anomalies",
            f"(SELECT * EXCLUDE (amount_zscore) FROM ({AMOUNT_ANOMALIES_SQL}))",
        ),
    )
)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction amounts with 50 equal-width bins."""
    return profiling.histogram(read_transactions(spark, data_dir), "amount")


AMOUNT_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT unnest(range(50))::INT AS bin, least - margin AS low, most - least + 2 * margin AS span
    FROM (
        SELECT min(amount) AS least, max(amount) AS most, if(least = most, 0.5, 0) AS margin
        FROM transaction_data HAVING count(amount) > 0
    )
)
SELECT bin, (50 * low + bin * span) / 50 AS lower_edge,
       (50 * low + (bin + 1) * span) / 50 AS upper_edge, count(amount) AS n
FROM bins LEFT JOIN transaction_data
    ON 50 * (amount - low) >= bin * span AND (50 * (amount - low) < (bin + 1) * span OR bin = 49)
GROUP BY ALL
"""


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of customer profile scores and ages, and of credit bureau ratios."""
    return profiling.dataset_ranges(
        read_raw_datasets(spark, data_dir, (PROFILES, BUREAU))
    )


COLUMN_RANGES_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, '{column}' AS column_name,
               min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
        FROM {dataset.name}"""
    for dataset in DATASETS
    for column in dataset.range_columns
)


def data_inspection_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report on each source table's shape, high-cardinality columns and quality score."""
    folder = resolve_output_folder(spark, output_dir, "inspection")
    return run_inspection(_read_tables_by_name(spark, data_dir), folder)


_HIGH_CARDINALITY_SQL = sql.union_all(
    f"""SELECT '{dataset.name}' AS table_name, '{field.name}' AS flagged FROM {dataset.name}
        HAVING count(DISTINCT {field.name}) * 10 > count({field.name}) * 9"""
    for dataset in DATASETS
    for field in dataset.fields
    if field.data_type == TEXT
)
DATA_INSPECTION_REPORT_SQL = f"""
SELECT table_name, row_count, column_count,
       coalesce(string_agg(flagged, ',' ORDER BY flagged), '') AS high_cardinality_columns,
       (100 - 5 * count(flagged))::INT AS quality_score
FROM ({TABLE_SHAPE_SQL}) LEFT JOIN ({_HIGH_CARDINALITY_SQL}) USING (table_name)
GROUP BY ALL
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every source table column."""
    return profiling.per_table(
        _read_tables_by_name(spark, data_dir), profiling.estimate_cardinality
    )
