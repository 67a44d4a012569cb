"""An append-only Parquet table with exactly-once writes for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources import folders


class BatchLog:
    """A table at ``path`` partitioned by micro-batch ID. ``columns`` is a DDL schema string."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        folders.make_folder(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch atomically, skipping it if ``batch_id`` is already committed."""
        if not folders.exists(self.spark, self._folder(batch_id)):
            with folders.temporary_folder(
                self.spark, self.path, "_draft"
            ) as staging_dir:
                df.select(*self.schema.names).write.parquet(f"{staging_dir}/rows")
                folders.move(self.spark, f"{staging_dir}/rows", self._folder(batch_id))

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def last_written(self) -> DataFrame:
        """Return the rows of the latest batch, for consumers that tail the log."""
        return self._scan(
            "/".join([self.path, *folders.list_names(self.spark, self.path)[-1:]])
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id:012d}"
