"""Queries that partition tables by customer, date or city and run lookups against them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_in_parallel
from riskloom.functions.numeric import total
from riskloom.operators.frames import union_by_name
from riskloom.plans import sql_parts as sql
from riskloom.schemas import FACT_DATASETS, MONEY, TIME, Dataset
from riskloom.sources import layouts
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_profiles, read_table

FIRST_DAY = date(2024, 2, 20)
LAST_DAY = date(2024, 3, 10)
CITIES = ("Corvith", "Daskundel")


def customer_activity_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash-partition fact tables by customer and return all rows matching data access requests."""
    folder = resolve_output_folder(spark, output_dir, "facts-by-customer")
    requests = read_table(spark, data_dir, "customer_requests")
    access_requests = requests.filter(F.col("request_type") == "access")

    def write_and_query(fact: Dataset) -> DataFrame:
        path = f"{folder}/{fact.name}"
        layouts.write_hash_partitioned(
            read_table(spark, data_dir, fact.name), "customer_id", path
        )
        return layouts.read_matching_rows(path, access_requests).select(
            "customer_id",
            F.lit(fact.name).alias("table_name"),
            F.col(fact.key).alias("row_key"),
            F.col(fact.date_column).cast(TIME).alias("occurred_at"),
            F.col(fact.value_column).cast(MONEY).alias("value"),
        )

    return union_by_name(
        run_in_parallel(spark, write_and_query, FACT_DATASETS).values()
    )


CUSTOMER_ACTIVITY_LOOKUP_SQL = sql.union_all(
    f"""SELECT customer_id, '{fact.name}' AS table_name, {fact.key} AS row_key,
               {fact.date_column}::TIMESTAMP AS occurred_at,
               {fact.value_column}::DECIMAL(15, 2) AS value
        FROM {fact.name}
        SEMI JOIN (FROM customer_requests WHERE request_type = 'access') USING (customer_id)"""
    for fact in FACT_DATASETS
)


def date_range_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition fact tables by date and return daily totals from 20 February to 10 March 2024."""
    folder = resolve_output_folder(spark, output_dir, "facts-by-date")

    def write_and_query(fact: Dataset) -> DataFrame:
        path = f"{folder}/{fact.name}"
        layouts.write_date_partitioned(
            read_table(spark, data_dir, fact.name), fact.date_column, path
        )
        return layouts.read_date_range(spark, path, FIRST_DAY, LAST_DAY).select(
            F.lit(fact.name).alias("table_name"),
            "day",
            "customer_id",
            F.col(fact.value_column).cast(MONEY).alias("value"),
        )

    return (
        union_by_name(run_in_parallel(spark, write_and_query, FACT_DATASETS).values())
        .groupBy("table_name", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total("value").alias("value_sum"),
        )
    )


DATE_RANGE_LOOKUP_SQL = sql.union_all(
    f"""SELECT '{fact.name}' AS table_name, {fact.date_column}::DATE AS day, count(*) AS row_count,
               count(DISTINCT customer_id) AS customer_count,
               {sql.total(fact.value_column)} AS value_sum
        FROM {fact.name} WHERE day BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' GROUP BY day"""
    for fact in FACT_DATASETS
)


def city_profile_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash-partition customer profiles by city and return those in ``CITIES``."""
    path = f"{resolve_output_folder(spark, output_dir, 'profiles-by-city')}/profiles"
    layouts.write_hash_partitioned(read_profiles(spark, data_dir), "city", path)
    return layouts.read_by_values(spark, path, CITIES)


CITY_PROFILE_LOOKUP_SQL = f"SELECT * FROM customer_profiles WHERE city IN {CITIES}"
