"""Base class and helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A restartable streaming job that stores its tables and checkpoints under ``folder``.

    State bounded by calendar periods lives in Spark's state store. State that grows with input
    volume is stored in tables instead, so it does not accumulate on the executors.
    """

    output_mode = "append"
    # Calls ``expire`` after every batch. Enable for long-running jobs with no concurrent readers.
    expire_each_batch = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.checkpoints = f"{folder}/checkpoints"
        self.tables: list[VersionedTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the tables. Spark replays the batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last applied batch."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return {"main": writer.foreachBatch(self._run_batch)}

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        if self.expire_each_batch:
            self.expire()

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the streaming queries, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.checkpoints}/{name}")
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
            .start()
            for name, writer in self.writers(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(self, name: str, *key: str) -> VersionedTable:
        self.tables.append(VersionedTable(self.spark, f"{self.folder}/{name}", key))
        return self.tables[-1]

    def expire(self) -> list[str]:
        """Delete superseded folders written by this run and return those left by earlier runs.

        Call only between batches.
        """
        return [folder for table in self.tables for folder in table.expire()]


def is_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` has not yet been committed to ``table``."""
    return table.current.progress.get("batch_id", -1) < batch_id
