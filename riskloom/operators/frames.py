"""General DataFrame utilities that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to run expensive per-row work in parallel.

    Plans that already shuffle are returned unchanged, since getting their partition count would
    trigger execution.
    """
    if (
        df.isStreaming
        or "Adaptive" in df._jdf.queryExecution().executedPlan().nodeName()
    ):
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def evaluate_once(rows: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters from recomputing the expensive columns in ``names``.

    Predicate pushdown inlines projected expressions into the filter. Spark cannot push a filter on
    generated columns below their generator, so a single-row generator acts as a barrier.
    """
    other_cols = [name for name in rows.columns if name not in names]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*names))))


def as_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame for a join to skewed data on its grouping key.

    Otherwise the join reuses the aggregate's partitioning, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. Rebalancing puts the lookup in its own stage, so AQE can
    broadcast it if it is small or apply skew join handling if not.
    """
    return aggregated.hint("rebalance")


def with_match(rows: DataFrame, matches: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether each row has a match in ``matches``.

    All columns of ``matches`` are used as join keys, and its rows must be distinct.
    """
    flagged = matches.withColumn(flag, F.lit(True))
    return rows.join(flagged, matches.columns, "left").fillna(False, flag)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums of ``totals`` per group of non-null ``keys``, including the current row.

    ``block`` splits each group into blocks and must be non-decreasing in ``order``. Each block is
    summed in its own window partition and offset by the total of the preceding blocks, so a window
    partition holds at most one block, or one row per block. A group known to be small may use a
    null block for all its rows, in which case it needs no offsets.
    """
    with_block = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        with_block.filter(F.isnotnull("_block"))
        .groupBy(*block_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns({name: F.sum(name).over(offset_window) for name in totals})
    )
    running_totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        with_block.join(offsets, block_keys, "left")
        .withColumns(running_totals)
        .drop("_block")
    )


def get_top_n(rows: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based ``position`` as the first column.

    Each task keeps only its local top rows, and the unpartitioned window gets at most ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")
