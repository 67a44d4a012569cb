"""A star schema warehouse of five Parquet tables with atomic multi-table commits."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.functions.times import month_start
from riskloom.operators.constraints import with_audit_columns
from riskloom.schemas import DATASETS, DATE, PROFILES, Dataset, Field
from riskloom.sources import folders
from riskloom.sources.pruning import (
    KEYS_PER_LIST,
    PAGE_ROWS,
    SMALL_PAGES,
    filter_by_keys,
)
from riskloom.sources.tables import create_summary_df


def _to_stored_column(field: Field) -> Column:
    value = F.col(field.name).cast(field.data_type)
    if field.max_length:
        length_error = F.raise_error(
            f"{field.name} is limited to {field.max_length} characters"
        )
        value = F.when(F.length(value) > field.max_length, length_error).otherwise(
            value
        )
    return value.alias(field.name)


class Warehouse:
    """Five typed tables stored under ``location``. Concurrent writers are not supported.

    Fact tables are partitioned by month and sorted by customer, and profiles are sorted by city, so
    lookups skip most of the data. Each write goes to a new folder and becomes visible only once a
    numbered manifest references it. One manifest covers all five tables, so a ``transaction`` is
    atomic for readers and leaves the warehouse unchanged if it fails.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        self._draft: dict[str, list[str]] | None = None

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit changes on successful exit. Only this instance sees uncommitted changes."""
        if self._draft is not None:
            yield
            return
        version, tables = self._published()
        self._draft = dict(tables)
        try:
            yield
            if self._draft != tables:
                manifest_path = f"{self.location}/versions/{version + 1:012d}.json"
                folders.publish_text(self.spark, manifest_path, json.dumps(self._draft))
        finally:
            self._draft = None

    def has_table(self, dataset: Dataset) -> bool:
        return dataset.table in self._tables()

    def create_tables(self, datasets: Sequence[Dataset] = DATASETS) -> None:
        """Create any missing tables, parent table first."""
        with self.transaction():
            for dataset in datasets:
                self._draft.setdefault(dataset.table, [])

    def drop_tables(self, datasets: Sequence[Dataset] = DATASETS) -> None:
        """Drop existing tables, child tables first. Their files remain until ``expire``."""
        with self.transaction():
            for dataset in reversed(datasets):
                self._draft.pop(dataset.table, None)

    def check_fits(self, dataset: Dataset, df: DataFrame) -> None:
        """Do nothing, since Parquet can store any row that conforms to the schema."""

    def append(self, dataset: Dataset, df: DataFrame, load_time: datetime) -> None:
        """Append validated rows by column name, recording ``load_time`` in the audit columns."""
        audited_df = with_audit_columns(df, dataset, load_time)
        with self.transaction():
            self._draft[dataset.table] = [
                *self._loads(dataset),
                self._write(dataset, audited_df),
            ]

    def rewrite(self, dataset: Dataset, df: DataFrame) -> None:
        """Replace the table contents with ``df``, which must include the audit columns.

        Rows are sorted but not shuffled, as data read from the table is already range-partitioned.
        """
        with self.transaction():
            self._draft[dataset.table] = [self._write(dataset, df, in_ranges=True)]

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a table's declared and audit columns."""
        return self._scan(dataset).drop("month")

    def create_views(self) -> None:
        """Register each existing table as a temporary view with the same name."""
        for dataset in filter(self.has_table, DATASETS):
            self.read(dataset).createOrReplaceTempView(dataset.table)

    def fetch_customers(self, dataset: Dataset, customers: DataFrame) -> DataFrame:
        """Return the rows whose ``customer_id`` appears in ``customers``, which may be any size.

        Each customer lookup reads one page per folder. When that adds up to the whole table, page
        pruning costs more than it saves, so only a min/max ID filter is pushed down to the scan.
        """
        df, key = self.read(dataset), F.col("customer_id")
        n_keys, min_id, max_id = customers.agg(
            F.count_distinct(key), F.min(key), F.max(key)
        ).first()
        n_folders = len({file.rpartition("/")[0] for file in df.inputFiles()})
        if n_keys <= KEYS_PER_LIST or n_keys * n_folders * PAGE_ROWS < df.count():
            return filter_by_keys(df, customers, ["customer_id"])
        in_range_df = df.filter(key.between(min_id, max_id))
        return in_range_df.join(customers, "customer_id", "left_semi").select(
            *df.columns
        )

    def fetch_dates(self, fact: Dataset, start_date: date, end_date: date) -> DataFrame:
        """Return fact rows in an inclusive date range, pruning partitions by month."""
        month_filter = F.col("month").between(start_date.replace(day=1), end_date)
        date_filter = F.to_date(fact.date_column).between(start_date, end_date)
        return self._scan(fact).filter(month_filter & date_filter).drop("month")

    def fetch_cities(self, cities: Sequence[str]) -> DataFrame:
        """Return the profiles of customers in any of ``cities``."""
        cities_df = create_summary_df(
            self.spark, ({"city": city} for city in cities), "city string"
        )
        return filter_by_keys(self.read(PROFILES), cities_df, ["city"])

    def count_rows(self, dataset: Dataset) -> int:
        return self.read(dataset).count() if self.has_table(dataset) else 0

    def count_customers(self, dataset: Dataset) -> int:
        return self.read(dataset).agg(F.count_distinct("customer_id")).first()[0]

    def expire(self) -> list[str]:
        """Delete superseded folders written by this run, invalidating DataFrames that read them.

        Returns the remaining superseded folders. The library only deletes folders created by the
        current run, so the rest are left to the storage system's retention policy.
        """
        if self._draft is not None:
            raise RuntimeError("readers still need what an open transaction supersedes")
        tables, remaining = self._tables(), []
        for dataset in DATASETS:
            active = tables.get(dataset.table, [])
            remaining += folders.remove_managed_folders(
                self.spark, self.table_folder(dataset), keep=active
            )
        return remaining

    def table_folder(self, dataset: Dataset) -> str:
        """Return the table's root folder, which holds both current and superseded files."""
        return f"{self.location}/{dataset.table}"

    def _published(self) -> tuple[int, dict[str, list[str]]]:
        manifest_files = folders.list_names(self.spark, f"{self.location}/versions")
        if not manifest_files:
            return 0, {}
        manifest = folders.read_text(
            self.spark, f"{self.location}/versions/{manifest_files[-1]}"
        )
        return int(manifest_files[-1].removesuffix(".json")), json.loads(manifest)

    def _tables(self) -> dict[str, list[str]]:
        return self._published()[1] if self._draft is None else self._draft

    def _loads(self, dataset: Dataset) -> list[str]:
        loads = self._tables().get(dataset.table)
        if loads is None:
            raise LookupError(f"{self.location} has no table {dataset.table}")
        return loads

    def _scan(self, dataset: Dataset) -> DataFrame:
        fields = [*dataset.stored_fields, Field("month", DATE)]
        schema = StructType(
            [StructField(field.name, field.data_type) for field in fields]
        )
        base_path = self.table_folder(dataset)
        paths = [f"{base_path}/{load}" for load in self._loads(dataset)]
        if not paths:
            return create_summary_df(self.spark, [], schema.simpleString())
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, dataset: Dataset, df: DataFrame, in_ranges: bool = False) -> str:
        output_df = df.select(*map(_to_stored_column, dataset.stored_fields))
        partition_cols = []
        if dataset.date_column:
            output_df = output_df.withColumn("month", month_start(dataset.date_column))
            partition_cols = ["month"]
        # Ending with the unique key lets range partitioning split a skewed customer or city.
        sort_cols = [*partition_cols, *dataset.lookup_columns, dataset.key]
        path = folders.allocate_managed_folder(self.table_folder(dataset), "load=rows")
        partitioned_df = (
            output_df if in_ranges else output_df.repartitionByRange(*sort_cols)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols)
        sorted_df.write.options(**SMALL_PAGES).partitionBy(*partition_cols).parquet(
            path
        )
        return path.rpartition("/")[2]
