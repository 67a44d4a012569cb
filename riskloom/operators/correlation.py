"""Pairwise Pearson correlation between columns, using the rows where both values are non-null."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import as_numeric, integer_divide

_COLUMN_STATS_TYPE = (
    "struct<centre: double, sum: double, squares: double, low: double, high: double>"
)
_MOMENTS_SCHEMA = f"i long, j long, n long, products double, x {_COLUMN_STATS_TYPE}, y {_COLUMN_STATS_TYPE}"


def _compute_pairwise_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments for each column pair, over rows where both are non-null.

    Values are shifted by an approximate centre to avoid losing precision when the variance is small
    relative to the mean. Matrix entry [i, j] describes column i where column j is non-null.
    """
    centre, moments, mins, maxs = np.nan, 0.0, np.nan, np.nan
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        valid = ~np.isnan(values)
        if np.isnan(centre).any():
            medians = [
                np.median(v[mask]) if mask.any() else np.nan
                for v, mask in zip(values, valid)
            ]
            centre = np.where(np.isnan(centre), medians, centre)
        centred, weights = np.where(valid, values - centre[:, None], 0.0), valid.astype(
            float
        )
        pair_sums = [
            factor @ weights.T for factor in (weights, centred, centred * centred)
        ]
        moments = moments + np.array([*pair_sums, centred @ centred.T])
        pair_values = [
            values if mask.all() else values.compress(mask, axis=1) for mask in valid
        ]
        mins = np.fmin(
            mins,
            np.transpose([np.fmin.reduce(v, 1, initial=np.nan) for v in pair_values]),
        )
        maxs = np.fmax(
            maxs,
            np.transpose([np.fmax.reduce(v, 1, initial=np.nan) for v in pair_values]),
        )
    if np.ndim(moments):
        counts, sums, squares, products = moments
        i, j = np.nonzero(np.triu(counts))

        def build_column_stats(col_idx: np.ndarray, other_idx: np.ndarray) -> pa.Array:
            stats = [
                centre[col_idx],
                *(matrix[col_idx, other_idx] for matrix in (sums, squares, mins, maxs)),
            ]
            return pa.StructArray.from_arrays(
                stats, ["centre", "sum", "squares", "low", "high"]
            )

        pairs = {
            "i": i,
            "j": j,
            "n": counts[i, j].astype(np.int64),
            "products": products[i, j],
        }
        yield pa.record_batch(
            {**pairs, "x": build_column_stats(i, j), "y": build_column_stats(j, i)}
        )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Combine within- and between-partition co-moments into ``rows`` and ``corr`` per pair."""
    pair_window = Window.partitionBy("i", "j")
    n = F.col("n")
    for side in "xy":
        centre = F.col(f"{side}.centre")
        mean = F.col(f"{side}_mean")
        partition_mean = (
            centre - F.min(centre).over(pair_window) + F.col(f"{side}.sum") / n
        )
        moments = moments.withColumn(f"{side}_mean", partition_mean).withColumn(
            f"{side}_apart",
            mean - F.sum(mean * n).over(pair_window) / F.sum(n).over(pair_window),
        )

    def comoment(a: str, b: str, products_col: str) -> Column:
        within_partition = (
            F.col(products_col) - F.col(f"{a}.sum") * F.col(f"{b}.sum") / n
        )
        return F.sum(within_partition + n * F.col(f"{a}_apart") * F.col(f"{b}_apart"))

    denominator = F.sqrt(
        comoment("x", "x", "x.squares") * comoment("y", "y", "y.squares")
    )
    corr = F.try_divide(comoment("x", "y", "products"), denominator)
    clamped = F.when(F.col("i") == F.col("j"), 1.0).when(
        F.abs(corr) > 1, F.signum(corr)
    )
    has_variance = (F.min("x.low") < F.max("x.high")) & (
        F.min("y.low") < F.max("y.high")
    )
    return moments.groupBy("i", "j").agg(
        F.sum(n).alias("rows"),
        F.when(has_variance, clamped.otherwise(corr)).alias("corr"),
    )


def compute_correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``corr`` for each ordered pair of ``features``.

    ``corr`` is null where a feature is constant over the pair's rows. In a single scan, each task
    computes the upper triangle of moments by matrix multiplication. Only those moments are
    shuffled, and the lower triangle is filled in by symmetry.
    """
    feature_cols = (
        as_numeric(df, name).cast("double").alias(str(i))
        for i, name in enumerate(features)
    )
    upper_triangle = _merge_moments(
        df.select(*feature_cols).mapInArrow(_compute_pairwise_moments, _MOMENTS_SCHEMA)
    )

    size, names = len(features), F.lit(list(features))
    a = integer_divide(F.col("id"), F.lit(size)).cast("int")
    b = (F.col("id") % size).cast("int")
    all_pairs = df.sparkSession.range(size * size, numPartitions=1)
    join_condition = (F.col("i") == F.least(a, b)) & (F.col("j") == F.greatest(a, b))
    return all_pairs.join(upper_triangle, join_condition, "left").select(
        names[a].alias("feature_a"),
        names[b].alias("feature_b"),
        F.coalesce("rows", F.lit(0)).alias("pair_count"),
        "corr",
    )


def pivot_correlation_matrix(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot ``compute_correlation_matrix`` output to one row and column per feature for display."""
    by_feature = matrix.groupBy(F.col("feature_a").alias("feature"))
    return by_feature.pivot("feature_b", list(features)).agg(F.first("corr"))
