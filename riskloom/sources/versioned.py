"""Versioned Parquet tables with atomic upserts.

Plain Parquet has no MERGE, and an interrupted in-place overwrite leaves a table inconsistent. Each
write therefore goes to a new folder and becomes visible only once a numbered commit file references
it. Data files are immutable, so a previously read DataFrame stays valid until ``expire``.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.frames import union_by_name
from riskloom.operators.keys import deduplicate_by_key
from riskloom.sources import folders
from riskloom.sources.pruning import PAGE_ROWS, SMALL_PAGES, filter_by_keys
from riskloom.sources.scratch import materialize, staged

# Tiered compaction: this many folders with equal write counts are merged into one. This keeps both
# the number of rewrites per row and the number of folders opened per read logarithmic.
FOLDERS_PER_FOLD = 8


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version. ``folders`` maps folders, oldest first, to write counts."""

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    progress: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table with one row per non-null ``key``, or an append-only table if no key is given.

    Keyword arguments to a write are committed with it as ``progress`` metadata. Jobs use this to
    track processed input and avoid applying it twice.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        commit_files = folders.list_names(spark, f"{path}/commits")
        self._known = (
            self._load(int(commit_files[-1].removesuffix(".json")))
            if commit_files
            else Commit()
        )

    @property
    def current(self) -> Commit:
        while folders.exists(self.spark, self._commit_path(self._known.version + 1)):
            self._known = self._load(self._known.version + 1)
        return self._known

    @property
    def exists(self) -> bool:
        return self.current.version > 0

    def read(self) -> DataFrame:
        return self._resolve(list(self.current.folders))

    def snapshot(self) -> DataFrame:
        """Return the same rows as ``read``, optimized for full scans of wide keyed tables.

        Keys written more than once are found first by scanning only the key columns. If they are
        few enough to broadcast, full rows are never shuffled.
        """
        names = list(self.current.folders)
        if not (self.key and names[1:]):
            return self.read()
        rows = union_by_name(
            self._resolve([n]).withColumn("_order", F.lit(i))
            for i, n in enumerate(names)
        )
        updated_keys = materialize(
            rows.groupBy(*self.key)
            .agg(F.max("_order").alias("_newest"), F.count("*").alias("_writes"))
            .filter(F.col("_writes") > 1)
            .drop("_writes")
        )
        is_current = F.isnull("_newest") | (F.col("_order") == F.col("_newest"))
        return (
            rows.join(updated_keys, self.key, "left")
            .filter(is_current)
            .select(*rows.columns[:-1])
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write, for incremental consumers."""
        return self._resolve(list(self.current.folders)[-1:])

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``.

        Files are sorted by the first key column, so only pages near the requested keys are read.
        """
        keys_per_page = PAGE_ROWS if len(self.key) == 1 else 1
        return filter_by_keys(self.read(), keys_df, self.key, keys_per_page)

    @contextmanager
    def compare(
        self,
        rows: DataFrame,
        columns: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> Iterator[DataFrame]:
        """Yield ``rows`` left-joined to the table, with the matching row in a ``stored`` struct.

        The struct contains ``columns`` (by default those of ``rows``) and is null for new keys. If
        ``rows`` was selected per key from ``source``, only the source keys are staged, and the join
        reuses the shuffle from that selection. The result is valid only inside the ``with`` block.
        """
        columns = columns or rows.columns
        if not self.exists:
            yield rows.withColumn(
                "stored", F.lit(None).cast(rows.select(*columns).schema)
            )
            return
        with staged(
            rows if source is None else source.select(*self.key).distinct()
        ) as staged_df:
            stored_df = self.matching(staged_df).select(
                *self.key, F.struct(*columns).alias("stored")
            )
            joined_df = (staged_df if source is None else rows).join(
                stored_df, self.key, "left"
            )
            yield joined_df.select(*rows.columns, "stored")

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Replace the table contents with ``rows``."""
        self._commit(
            self.current, {self._write(self._clustered(rows)): 1}, rows.schema, progress
        )

    def upsert(self, rows: DataFrame, **progress: Any) -> None:
        """Upsert ``rows`` by key, writing them as a delta instead of rewriting the table."""
        current = self.current
        new_folder = self._write(rows if current.folders else self._clustered(rows))
        self._commit(
            current,
            self._folded(current.folders) | {new_folder: 1},
            rows.schema,
            progress,
        )

    def compact(self) -> None:
        """Compact the table into one folder sorted by key, so reads no longer need to merge."""
        self.replace(self.read())

    def expire(self) -> list[str]:
        """Delete superseded folders written by this run and return those left by earlier runs."""
        keep = ["commits", *self.current.folders]
        return folders.remove_managed_folders(self.spark, self.path, keep)

    def _folded(self, write_counts: dict[str, int]) -> dict[str, int]:
        newest = list(write_counts)[-FOLDERS_PER_FOLD:]
        if (
            len(newest) < FOLDERS_PER_FOLD
            or write_counts[newest[0]] > write_counts[newest[-1]]
        ):
            return write_counts
        older = {
            name: count for name, count in write_counts.items() if name not in newest
        }
        compacted_folder = self._write(self._clustered(self._resolve(newest)))
        return self._folded(
            older | {compacted_folder: sum(write_counts[name] for name in newest)}
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionByRange(*self.key) if self.key else rows.hint("rebalance")
        )

    def _resolve(self, names: Sequence[str]) -> DataFrame:
        if not names:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(self._known.schema)
        base_df, *deltas = (
            self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
            for name in names
        )
        if not (self.key and deltas):
            return union_by_name([base_df, *deltas])
        changes = union_by_name(
            delta.withColumn("_order", F.lit(i)) for i, delta in enumerate(deltas)
        )
        latest_df = (
            deduplicate_by_key(changes, self.key, [F.desc("_order")])
            if deltas[1:]
            else changes
        )
        unchanged_df = base_df.join(changes.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(latest_df.drop("_order")).select(*schema.names)

    def _write(self, rows: DataFrame) -> str:
        path = folders.allocate_managed_folder(self.path, "rows")
        if self.key:
            rows.sortWithinPartitions(self.key[0]).write.options(**SMALL_PAGES).parquet(
                path
            )
        else:
            rows.write.parquet(path)
        return path.rpartition("/")[2]

    def _commit(
        self,
        parent: Commit,
        write_counts: dict[str, int],
        schema: StructType,
        progress: dict[str, Any],
    ) -> None:
        commit = Commit(
            parent.version + 1,
            write_counts,
            schema.jsonValue(),
            parent.progress | progress,
        )
        commit_json = json.dumps(asdict(commit))
        folders.publish_text(self.spark, self._commit_path(commit.version), commit_json)
        self._known = commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _load(self, version: int) -> Commit:
        return Commit(
            **json.loads(folders.read_text(self.spark, self._commit_path(version)))
        )


def is_new() -> Column:
    """Return a predicate for rows from ``compare`` whose key is not yet in the table."""
    return F.isnull("stored")


def add_stored_measures(joined_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the incoming and stored ``measures`` in a ``compare`` result, then drop ``stored``."""
    sums = {
        name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0)) for name in measures
    }
    cast_sums = {
        name: expr.cast(joined_df.schema[name].dataType) for name, expr in sums.items()
    }
    return joined_df.withColumns(cast_sums).drop("stored")
