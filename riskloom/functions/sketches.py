"""Settings and expressions for approximate aggregates with bounded memory usage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2 ** 14 registers give distinct counts a standard error of 0.8 percent.
DISTINCT_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate: build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first to support all data types, and empty strings, which the sketch ignores.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_PRECISION
    )
